"""The warehouse: six Parquet tables kept in one folder and loaded month by month.

Layout below ``root``::

    rate_code_dim/loaded=YYYY-MM/        whole dimension as of that load
    trip_distance_dim/loaded=YYYY-MM/    (same for each value dimension)
    passenger_count_dim/loaded=YYYY-MM/
    payment_type_dim/loaded=YYYY-MM/
    datetime_dim/source_month=YYYY-MM/   members added by that load
    fact_table/source_month=YYYY-MM/     trips of that monthly file
    load_log/source_month=YYYY-MM/       one row per finished load
    quarantine/source_month=YYYY-MM/     rows that could not convert, with the reason
    delivery_log/source_month=YYYY-MM/   name, row count and checksum of each file of a load

A load writes the four value dimensions (each a new version next to the old
one, so the stored dimension stays readable until the merged one exists),
then the datetime members, then the fact partition, and last its
``load_log`` row.  That row is the commit: readers see only finished months,
a month with a row is skipped when loaded again, and a month without one is
redone from the last finished state, overwriting whatever partial output it
left.  Each partition folder is written whole, so a repeat replaces it and
never appends to it.  Each fact row also stores the ``datetime_id`` of its
pair, resolved when its month is loaded (members never change their IDs),
so the star view needs no datetime join.  One writer at a time is assumed.

A month can have several loads, each with IDs and a partition of its own.  A
load named ``YYYY-MM-part-K`` adds rows to the month, and one named
``YYYY-MM-corrected-K`` takes the place of all earlier ones.

Monthly files may bring columns beyond the model's, and store them differently
from month to month.  Each load's row in the log keeps the schema of its fact
partition, so the fact is read without opening files to learn their columns,
and each column gets a type that fits all months.

:meth:`Warehouse.rebuild` builds the same tables from many months in one
pass (one numbering per table instead of one per month); monthly loads can
continue from its result.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.model import (
    DATETIME_COLUMNS,
    DATETIME_ID,
    DATETIME_TABLE,
    DROPOFF,
    FACT_TABLE,
    LOAD_LOG,
    MONTH,
    PICKUP,
    STAR_VIEW_NAME,
    TRIP_ID,
    VALUE_DIMENSIONS,
    ValueDimension,
)
from tripstar.operators.dimensions import (
    build_dimension,
    build_value_dimensions,
    first_found,
    new_datetime_members_counted,
    number_pairs,
    pickup_months_filter,
    with_calendar,
)
from tripstar.operators.fact import new_fact_rows_counted
from tripstar.operators.numbering import staging_scope
from tripstar.operators.star import labelled_star_view, resolve_datetime, star_view
from tripstar.sources import fs
from tripstar.sources.columns import common_schema, spelt_like, stack_tables
from tripstar.sources.trips import months_of

VERSION = "loaded"
QUARANTINE = "quarantine"
DELIVERY_LOG = "delivery_log"
MAX_ROWS_PER_FILE = 500_000
#: A load is named by its month, YYYY-MM; later loads of the month have more behind it.
MONTH_LENGTH = 7
PART, CORRECTED = "part", "corrected"
DELIVERY_SCHEMA = "name string, trips long, checksum string"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_order", T.IntegerType()),
        T.StructField("trips", T.LongType()),
        T.StructField("first_trip_id", T.LongType()),
        T.StructField("last_trip_id", T.LongType()),
        T.StructField("new_datetime_members", T.LongType()),
        T.StructField("last_datetime_id", T.LongType()),
        T.StructField("rate_members", T.LongType()),
        T.StructField("payment_members", T.LongType()),
        T.StructField("passenger_members", T.LongType()),
        T.StructField("distance_members", T.LongType()),
        T.StructField("fact_schema", T.StringType()),
        T.StructField(MONTH, T.StringType()),
    ]
)
_MEMBER_COLUMNS = {
    "rate_code": "rate_members",
    "payment_type": "payment_members",
    "passenger_count": "passenger_members",
    "trip_distance": "distance_members",
}


@dataclass
class LoadResult:
    source_month: str
    status: str  # 'loaded' or 'skipped'
    load_order: int | None = None
    trips: int = 0
    first_trip_id: int | None = None
    last_trip_id: int | None = None
    new_datetime_members: int = 0


class DimensionStore:
    """Versions of one value dimension below ``root``/<table>/loaded=<version>/.

    A merge writes a new version next to the stored one and never replaces
    it in place, so the stored dimension stays readable until the merged one
    is completely written; the caller decides which version is current.
    """

    def __init__(self, spark: SparkSession, root: str, spec: ValueDimension):
        self.spark = spark
        self.spec = spec
        self.base = f"{root.rstrip('/')}/{spec.table}"

    def version_path(self, version: str) -> str:
        return f"{self.base}/{VERSION}={version}"

    def read(self, version: str) -> DataFrame:
        """A stored version; raises when it is missing or unreadable."""
        return self.spark.read.parquet(self.version_path(version)).select(*self.spec.columns)

    def write(self, dim: DataFrame, version: str) -> None:
        """Write (or rewrite) one version; an empty dimension still gets its folder and schema."""
        dim.write.mode("overwrite").parquet(self.version_path(version))

    def merge(self, rows: DataFrame, version: str, previous: str | None) -> DataFrame:
        """Unite ``rows``' members with version ``previous`` (none: first load), write and return ``version``."""
        stored = self.read(previous) if previous is not None else None
        with staging_scope(self.spark):
            self.write(build_dimension(rows, self.spec, stored), version)
        return self.read(version)


class Warehouse:
    """The star schema stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_rows_per_file: int = MAX_ROWS_PER_FILE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_rows_per_file = max_rows_per_file

    # ----------------------------------------------------------------- paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _partition_path(self, table: str, column: str, value: str) -> str:
        return f"{self.path(table)}/{column}={value}"

    # --------------------------------------------------------------- writing
    def _write_partition(self, df: DataFrame, table: str, column: str, value: str, max_rows: int | None = None):
        """Replace one partition folder of ``table`` with ``df``; other partitions stay.

        The folder is written directly, so a repeat replaces it and never
        appends, and an empty load still leaves a readable (empty) partition.
        """
        writer = df.drop(column).write.mode("overwrite")
        if max_rows:
            writer = writer.option("maxRecordsPerFile", max_rows)
        writer.parquet(self._partition_path(table, column, value))

    def _read_partitions(
        self, table: str, column: str, values: list[str], schema: T.StructType | None = None
    ) -> DataFrame | None:
        """The given partitions of ``table``, all of one schema, with the partition column as text."""
        paths = [self._partition_path(table, column, v) for v in values]
        if not paths:
            return None
        fields = (schema or self.spark.read.parquet(paths[-1]).schema).fields
        schema = T.StructType(fields + [T.StructField(column, T.StringType())])
        return self.spark.read.option("basePath", self.path(table)).schema(schema).parquet(*paths)

    # ------------------------------------------------------------ load log
    def load_log(self) -> DataFrame | None:
        """One row per finished load; ``None`` before the first load."""
        if not fs.has_data_files(self.spark, self.path(LOAD_LOG)):
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.path(LOAD_LOG))

    def log_rows(self) -> list:
        """The load log on the driver: one small row per monthly load."""
        log = self.load_log()
        return [] if log is None else log.orderBy("load_order").collect()

    def finished_months(self) -> list[str]:
        return [r[MONTH] for r in self.log_rows()]

    # ------------------------------------------------- rejected and delivered rows
    def write_quarantine(self, rows: DataFrame, month: str) -> None:
        """Keep the rows of ``month`` that could not convert, each with its reason."""
        self._write_partition(rows, QUARANTINE, MONTH, month)

    def write_delivered_parts(self, load: str, parts: list[tuple[str | None, int, str]]) -> None:
        """Note name, row count and checksum of the files that ``load`` is made from."""
        rows = self.spark.createDataFrame(parts, DELIVERY_SCHEMA)
        self._write_partition(rows.coalesce(1), DELIVERY_LOG, MONTH, load)

    def delivered_parts(self, load: str) -> set[tuple[str | None, int, str]]:
        """Names, row counts and checksums of the files of a load; none if it was not made from files."""
        path = self._partition_path(DELIVERY_LOG, MONTH, load)
        if not fs.exists(self.spark, path):
            return set()
        return {tuple(row) for row in self.spark.read.schema(DELIVERY_SCHEMA).parquet(path).collect()}

    def loads_of(self, month: str) -> list[str]:
        """The finished loads of a month, in order."""
        return [load for load in self.finished_months() if load[:MONTH_LENGTH] == month]

    # ------------------------------------------------------------- readers
    def dimension(self, spec: ValueDimension, as_of: str | None = None) -> DataFrame | None:
        """The value dimension as of load ``as_of`` (default: the last finished load).

        ``None`` when no load has finished yet.  A finished load whose
        version cannot be read raises: the warehouse is damaged, and a new
        numbering from 1 would be wrong.
        """
        if as_of is None:
            months = self.finished_months()
            if not months:
                return None
            as_of = months[-1]
        return DimensionStore(self.spark, self.root, spec).read(as_of)

    def dimensions(self) -> dict[str, DataFrame]:
        months = self.finished_months()
        if not months:
            raise ValueError(f"no finished load in {self.root}")
        return {spec.name: self.dimension(spec, months[-1]) for spec in VALUE_DIMENSIONS}

    def dimension_versions(self, spec: ValueDimension) -> DataFrame | None:
        """Every stored version of a value dimension, tagged with the load that wrote it."""
        months = [m for m in self.finished_months() if fs.exists(self.spark, self._partition_path(spec.table, VERSION, m))]
        df = self._read_partitions(spec.table, VERSION, months)
        return None if df is None else df.withColumnRenamed(VERSION, MONTH)

    def datetime_dim(self, months: list[str] | None = None) -> DataFrame | None:
        """Members of the datetime dimension added by the given (default: all finished) loads."""
        months = self.finished_months() if months is None else months
        df = self._read_partitions(DATETIME_TABLE, MONTH, months)
        return None if df is None else df.select(*DATETIME_COLUMNS, MONTH)

    def fact(self, loads: list[str] | None = None, with_datetime_id: bool = False) -> DataFrame | None:
        """Fact rows of the given loads (default: all that no corrected month has replaced).

        Every source column and ``tripID``; ``with_datetime_id`` adds the
        datetime member each row was resolved to when its month was loaded.
        Loads with equal columns are read together, and there are few different sets of columns.
        """
        stored = {row[MONTH]: row["fact_schema"] for row in self.log_rows()}
        loads = current_loads(list(stored)) if loads is None else loads
        alike: dict[str | None, list[str]] = {}
        for load in loads:
            alike.setdefault(stored.get(load), []).append(load)
        if not alike:
            return None
        df = stack_tables(
            [
                self._read_partitions(FACT_TABLE, MONTH, names, schema and T.StructType.fromJson(json.loads(schema)))
                for schema, names in alike.items()
            ]
        )
        if any(len(load) > MONTH_LENGTH for load in loads):
            df = df.withColumn(MONTH, F.substring(MONTH, 1, MONTH_LENGTH))
        data = [c for c in df.columns if c not in (MONTH, TRIP_ID, DATETIME_ID)]
        return df.select(*data, MONTH, TRIP_ID, *([DATETIME_ID] if with_datetime_id else []))

    def star(self, columns: list[str] | None = None) -> DataFrame:
        """The star view (or the given columns of it, ``source_month`` included) over finished loads."""
        return star_view(self.fact(with_datetime_id=True), self.dimensions(), columns=columns)

    def star_view(self, name: str | None = STAR_VIEW_NAME) -> DataFrame:
        """The 17-column star view over finished loads, registered as a temporary view."""
        view = self.star()
        if name:
            view.createOrReplaceTempView(name)
        return view

    def labelled_star_view(self) -> DataFrame:
        return labelled_star_view(self.fact(with_datetime_id=True), self.dimensions())

    # --------------------------------------------------------- monthly load
    def load_month(self, rows: DataFrame, month: str) -> LoadResult:
        """Load one monthly file (in the model's types) into the warehouse.

        Steps, in order: merge and replace the rate, distance, passenger and
        payment dimensions; append new datetime pairs; append the fact
        partition, each row with the datetime member of its pair; record the
        load.  A month already recorded is skipped; an unfinished one is
        redone from the last finished state.
        """
        log = self.log_rows()
        done = [r[MONTH] for r in log]
        if month in done:
            return LoadResult(month, "skipped")
        with staging_scope(self.spark):
            return self._load(rows, month, log, done)

    def _load(self, rows: DataFrame, month: str, log: list, done: list[str]) -> LoadResult:
        prev = done[-1] if done else None
        stores = {spec.name: DimensionStore(self.spark, self.root, spec) for spec in VALUE_DIMENSIONS}
        stored = {name: store.read(prev) for name, store in stores.items()} if prev else None
        dims, members = build_value_dimensions(rows, VALUE_DIMENSIONS, stored)
        for spec in VALUE_DIMENSIONS:
            stores[spec.name].write(dims[spec.name], month)

        dt_after = max([r["last_datetime_id"] or 0 for r in log], default=0)
        months_filter = pickup_months_filter(rows)
        stored_pairs = self.datetime_dim(done) if done else None
        members_df, new_pairs = new_datetime_members_counted(rows, stored_pairs, dt_after, months_filter)
        self._write_partition(members_df, DATETIME_TABLE, MONTH, month)

        # Members of this load and of earlier loads whose pickups share a
        # month with this load's: the only ones its trips can match.
        candidates = self.datetime_dim(done + [month]).where(months_filter)
        # A column that earlier months have under another spelling is the same column.
        known = common_schema(T.StructType.fromJson(json.loads(r["fact_schema"])) for r in log if r["fact_schema"])
        tagged = spelt_like(rows.drop(MONTH), known.names).withColumn(MONTH, F.lit(month))
        resolved = resolve_datetime(tagged, candidates)
        trip_after = max([r["last_trip_id"] or 0 for r in log], default=0)
        fact_rows, trips = new_fact_rows_counted(resolved, trip_after, exclude=[DATETIME_ID], counted=rows)
        fact_rows = fact_rows.drop(MONTH)
        self._write_partition(fact_rows, FACT_TABLE, MONTH, month, self.max_rows_per_file)

        result = LoadResult(
            month,
            "loaded",
            len(done) + 1,
            trips,
            trip_after + 1 if trips else None,
            trip_after + trips if trips else None,
            new_pairs,
        )
        entry = {
            "load_order": result.load_order,
            "trips": trips,
            "first_trip_id": result.first_trip_id,
            "last_trip_id": result.last_trip_id,
            "new_datetime_members": new_pairs,
            "last_datetime_id": dt_after + new_pairs,
            **{_MEMBER_COLUMNS[name]: n for name, n in members.items()},
            "fact_schema": nullable(fact_rows.schema).json(),
        }
        row = self.spark.createDataFrame([tuple(entry[f.name] for f in LOG_SCHEMA.fields[:-1])], T.StructType(LOG_SCHEMA.fields[:-1]))
        self._write_partition(row.coalesce(1), LOAD_LOG, MONTH, month)
        return result

    def added_fact_rows(self, month: str) -> DataFrame:
        """The fact rows a load of ``month`` appended."""
        return self.fact([month])

    # ------------------------------------------------------------ bulk build
    def rebuild(self, trips: DataFrame) -> list[str]:
        """Build an empty warehouse from many monthly files at once.

        The tables equal those of loading each source month in ascending
        order with :meth:`load_month`: value dimensions are numbered over all
        members, each datetime pair belongs to the first month that holds it,
        and trips are numbered by month, then the load order.  Returns the
        loaded months.
        """
        if self.finished_months():
            raise ValueError(f"{self.root} already holds loads")
        months = months_of(trips)
        if not months:
            return []
        with staging_scope(self.spark):
            self._rebuild(trips, months)
        return months

    def _rebuild(self, trips: DataFrame, months: list[str]) -> None:
        last = months[-1]
        # Months are compared by their place in the list: Spark aggregates whole numbers faster than text.
        names = F.array(*map(F.lit, months))
        place = F.array_position(names, F.col(MONTH))
        month_list = self.spark.createDataFrame(list(enumerate(months, 1)), f"place bigint, {MONTH} string")
        ordered = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, 0)

        dims, _ = build_value_dimensions(trips, VALUE_DIMENSIONS)
        for spec in VALUE_DIMENSIONS:
            DimensionStore(self.spark, self.root, spec).write(dims[spec.name], last)
        counts = month_list.join(first_found(trips, VALUE_DIMENSIONS, place, _MEMBER_COLUMNS), "place", "left").select(
            MONTH,
            F.col("place").cast("int").alias("load_order"),
            *(F.sum(F.coalesce(n, F.lit(0))).over(ordered).alias(n) for n in _MEMBER_COLUMNS.values()),
        )

        pairs = trips.where(F.col(PICKUP).isNotNull()).groupBy(PICKUP, DROPOFF).agg(F.min(place).alias("place"))
        numbered, _ = number_pairs(pairs.select(PICKUP, DROPOFF, F.element_at(names, F.col("place").cast("int")).alias(MONTH)), 0, [MONTH])
        (
            with_calendar(numbered)
            .select(*DATETIME_COLUMNS, MONTH)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(self.path(DATETIME_TABLE))
        )
        members = self._read_partitions(DATETIME_TABLE, MONTH, months)
        fact, _ = new_fact_rows_counted(resolve_datetime(trips, members), 0, [MONTH], [DATETIME_ID], counted=trips)
        schema = nullable(fact.drop(MONTH).schema)
        (
            fact.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", self.max_rows_per_file)
            .partitionBy(MONTH)
            .parquet(self.path(FACT_TABLE))
        )
        fact = self._read_partitions(FACT_TABLE, MONTH, months, schema)
        fact_stats = fact.groupBy(MONTH).agg(
            F.count(F.lit(1)).alias("trips"),
            F.min(TRIP_ID).alias("first_trip_id"),
            F.max(TRIP_ID).alias("last_trip_id"),
        )
        dt = self._read_partitions(DATETIME_TABLE, MONTH, months)
        dt_stats = dt.groupBy(MONTH).agg(F.count(F.lit(1)).alias("new_datetime_members"))
        log = (
            counts.join(fact_stats, MONTH, "left")
            .join(dt_stats, MONTH, "left")
            .withColumn("new_datetime_members", F.coalesce("new_datetime_members", F.lit(0)).cast("bigint"))
            .withColumn("last_datetime_id", F.sum("new_datetime_members").over(ordered).cast("bigint"))
            .withColumn("trips", F.coalesce("trips", F.lit(0)).cast("bigint"))
            .withColumn("fact_schema", F.lit(schema.json()))
        )
        (
            log.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields])
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(self.path(LOAD_LOG))
        )

    # ------------------------------------------------------------- checks
    def table_states(self) -> DataFrame:
        """Row count and largest ID of each stored table (0 for an empty one)."""
        spark = self.spark
        parts = []
        for spec in VALUE_DIMENSIONS:
            dim = self.dimension(spec)
            parts.append(_state(spark, spec.table, dim, spec.id_col))
        parts.append(_state(spark, DATETIME_TABLE, self.datetime_dim(), DATETIME_ID))
        parts.append(_state(spark, FACT_TABLE, self.fact(), TRIP_ID))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def current_loads(loads: list[str]) -> list[str]:
    """The loads that make up the fact: for each month the last whole one, and the parts after it."""
    months: dict[str, list[str]] = {}
    for load in loads:
        parts = months.setdefault(load[:MONTH_LENGTH], [])
        if not load[MONTH_LENGTH:].startswith(f"-{PART}"):
            parts.clear()
        parts.append(load)
    return [load for parts in months.values() for load in parts]


def nullable(schema: T.StructType) -> T.StructType:
    """The schema as a reader sees it: any column of a stored table may hold NULL."""
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])


def _state(spark: SparkSession, name: str, df: DataFrame | None, id_col: str) -> DataFrame:
    if df is None:
        return spark.createDataFrame([(name, 0, 0)], "table_name string, n_rows bigint, max_id bigint")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("max_id"),
    )
