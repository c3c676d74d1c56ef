"""Load monthly files as the provider delivers them.

A delivery is one Parquet file.  Its month stands in its name, or else in its
``source_month`` column.  A month may come in several files, together or long
after each other, months may come in any order, and a file may come again.  Each
file's name, row count and checksum are kept with its load, which tells a file
that comes again from a further part, even one with equal rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.model import MONTH, TRIP_SCHEMA
from tripstar.operators.numbering import hold, staging_scope
from tripstar.plans.warehouse import CORRECTED, PART, Warehouse
from tripstar.sources.columns import spelt_like, stack_tables
from tripstar.sources.trips import conformed, is_drifted, month_in_name, month_rows, months_of, rejected, with_file_month

#: Where rows without a month are kept, by the name of their file.
NO_MONTH = "no_month"
#: Parts of Spark's messages about files that are damaged, not just out of reach.
DAMAGED = ("is not a Parquet file", "UNABLE_TO_INFER_SCHEMA", "corrupted footer")


@dataclass
class Delivered:
    """What became of one file: loaded, repeated, changed or unreadable."""

    path: str
    month: str | None
    status: str


def _converted(rows: DataFrame) -> DataFrame:
    """Rows in the model's types.  Text is converted once and held, as a load reads its rows several times."""
    drifted = is_drifted(spelt_like(rows, TRIP_SCHEMA.names))
    return hold(conformed(rows)) if drifted else conformed(rows)


def load_conformed(wh: Warehouse, rows: DataFrame, month: str):
    """Load a month of raw rows, keeping those that cannot convert in the warehouse's quarantine."""
    if month not in wh.finished_months():
        wh.write_quarantine(rejected(rows), month)
    with staging_scope(wh.spark):
        return wh.load_month(_converted(rows), month)


def _checksum(rows: DataFrame) -> tuple[int, str]:
    """Number of rows and the sum of their hashes, whatever their order."""
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in TRIP_SCHEMA.fieldNames()]
    found = conformed(rows).agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return found[0], str(found[1])


def _holds(wh: Warehouse, rows: DataFrame, loads: list[str]) -> bool:
    """Whether every row of a file is among the trips of these loads, as often as in the file."""
    columns = [c for c in TRIP_SCHEMA.fieldNames() if c != MONTH]
    new = conformed(rows).select(columns).exceptAll(wh.fact(loads).select(columns))
    return rejected(rows).isEmpty() and new.isEmpty()


def _file_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _read(wh: Warehouse, path: str) -> list[tuple[str, DataFrame]]:
    """The months of a file with their rows; none if it cannot be read or is empty."""
    try:
        rows = wh.spark.read.parquet(path)
        if rows.isEmpty():
            return []
    except (PySparkException, Py4JJavaError) as error:
        if any(sign in str(error) for sign in DAMAGED):
            return []
        raise
    rows = with_file_month(rows, path)
    named = month_in_name(path)
    if named:
        return [(named, rows)]
    homeless = rows.where(F.col(MONTH).isNull())
    if not homeless.isEmpty():
        wh.write_quarantine(homeless.withColumn("reason", F.lit(NO_MONTH)), f"{NO_MONTH}-{_file_name(path)}")
    return [(month, month_rows(rows, month)) for month in months_of(rows)]


def _load_parts(wh: Warehouse, month: str, parts: list[tuple[str, DataFrame]]) -> list[Delivered]:
    """Load those files of a month that the warehouse does not have yet."""
    found: list[Delivered] = []
    loads = wh.loads_of(month)
    listed = {load: wh.delivered_parts(load) for load in loads}
    known = set().union(*listed.values())
    names = {name for name, _, _ in known}
    unlisted = [load for load, files in listed.items() if not files]
    new = []
    for path, rows in parts:
        trips = _converted(rows)
        checksum = _checksum(trips)
        part = (_file_name(path), *checksum)
        if part in known or (None, *checksum) in known or (unlisted and _holds(wh, rows, unlisted)):
            found.append(Delivered(path, month, "repeated"))
        elif part[0] in names:
            found.append(Delivered(path, month, "changed"))
        else:
            known.add(part)
            new.append((path, rows, trips, part))
    if not new:
        return found
    load = f"{month}-{PART}-{len(loads)}" if loads else month
    wh.write_delivered_parts(load, [part for *_, part in new])
    wh.write_quarantine(stack_tables([rejected(rows) for _, rows, _, _ in new]), load)
    wh.load_month(stack_tables([trips for _, _, trips, _ in new]), load)
    return found + [Delivered(path, month, "loaded") for path, *_ in new]


def load_deliveries(wh: Warehouse, paths: list[str]) -> list[Delivered]:
    """Load files in the order of their arrival, those of each month together.

    A month is loaded when its first file arrives, with every other part in
    ``paths``.  Parts that come later are added to the month, with IDs after all
    others; the dimensions take in their members first.  A file that comes again,
    with its name and its rows, adds nothing.  A file with the name of an earlier
    one but other rows is reported as changed and not loaded, since it may correct the
    month: :func:`replace_month` loads it in place of the old rows.  Loads made
    without files have no names; a file repeats them if they have all its rows.  A file
    that cannot be read, or holds no rows, is reported and leaves its month open, and
    rows without a month go to the quarantine.
    """
    found: list[Delivered] = []
    months: dict[str, list[tuple[str, DataFrame]]] = {}
    for path in paths:
        parts = _read(wh, path)
        if not parts:
            found.append(Delivered(path, None, "unreadable"))
        for month, rows in parts:
            months.setdefault(month, []).append((path, rows))
    for month, parts in months.items():
        with staging_scope(wh.spark):
            found += _load_parts(wh, month, parts)
    return found


def load_range(wh: Warehouse, paths: list[str], first: str, last: str) -> list[Delivered]:
    """Load the files whose names hold a month from ``first`` to ``last``, one month after the other."""
    months: dict[str, list[str]] = {}
    for path in paths:
        month = month_in_name(path)
        if month and first <= month <= last:
            months.setdefault(month, []).append(path)
    return [delivered for month in sorted(months) for delivered in load_deliveries(wh, months[month])]


def replace_month(wh: Warehouse, rows: DataFrame, month: str) -> str:
    """Let the rows of a corrected file take the place of a month that is already loaded.

    The file is a load of its own, with IDs after all others.  Once that load is
    recorded, the fact shows it in place of the month's earlier ones; until then,
    and if it stops part-way, the earlier ones stay.  Dimensions keep all members.
    Returns ``repeated`` if the month already holds this file, else ``replaced``.
    """
    loads = wh.loads_of(month)
    if not loads:
        raise ValueError(f"{month} is not loaded")
    rows = rows.withColumn(MONTH, F.lit(month))
    part = (None, *_checksum(rows))
    if wh.delivered_parts(loads[-1]) == {part}:
        return "repeated"
    load = f"{month}-{CORRECTED}-{len(loads)}"
    wh.write_delivered_parts(load, [part])
    load_conformed(wh, rows, load)
    return "replaced"
