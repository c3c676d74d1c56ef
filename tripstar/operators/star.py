"""The star view: fact rows with dimension IDs in place of natural values.

Every lookup is a left outer join on plain equality, so a NULL key matches
no member and the trip keeps a NULL ID; the datetime lookup needs both
pickup and dropoff.  Spark folds -0.0 into 0.0 and NaN into one value in
join keys, so those distances find their members.

The four value dimensions are small stored tables that Spark broadcasts when
their files are under ``spark.sql.autoBroadcastJoinThreshold`` and joins by
shuffle otherwise.  The datetime dimension grows with the fact; its IDs never
change, so a load resolves them once for its own month and stores them
beside the fact rows, and the view then needs no datetime join.  For a fact
without them the lookup is a shuffle join, with AQE splitting skewed
partitions (such as NULL keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions.calendar import calendar_parts
from tripstar.model import (
    DATETIME_ID,
    DROPOFF,
    PAYMENT_TYPE,
    PICKUP,
    RATE_CODE,
    STAR_COLUMNS,
    TRIP_ID,
    VALUE_DIMENSIONS,
    ValueDimension,
)


def lookup(fact: DataFrame, dim: DataFrame, spec: ValueDimension, extra: list[str] | None = None) -> DataFrame:
    cols = [spec.key, spec.id_col] + (extra or [])
    return fact.join(dim.select(*cols), on=spec.key, how="left")


def resolve_datetime(rows: DataFrame, datetime_dim: DataFrame) -> DataFrame:
    """``rows`` plus the ``datetime_id`` of the member equal to their (pickup, dropoff) pair.

    Plain equality on both timestamps: a NULL pickup or dropoff gets NULL.
    Members are never renumbered, so the ID can be resolved once, when a
    month is loaded, and kept beside the fact row.
    """
    dt = datetime_dim.select(PICKUP, DROPOFF, DATETIME_ID)
    return rows.join(dt, on=[PICKUP, DROPOFF], how="left").select(*rows.columns, DATETIME_ID)


def star_view(
    fact: DataFrame,
    dimensions: dict[str, DataFrame],
    datetime_dim: DataFrame | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Resolve every fact row's IDs; one output row per fact row.

    ``dimensions`` maps each value dimension's name ('rate_code', ...) to its
    stored table.  When the fact already carries ``datetime_id`` (resolved
    at load time) no datetime lookup is needed, so the view is one scan of
    the fact with broadcast lookups and no shuffle of fact rows.  The result
    has the 17 star columns unless ``columns`` names others.
    """
    joined = fact
    for spec in VALUE_DIMENSIONS:
        joined = lookup(joined, dimensions[spec.name], spec)
    if DATETIME_ID not in fact.columns:
        joined = resolve_datetime(joined, datetime_dim)
    return joined.select(*(columns or STAR_COLUMNS))


def labelled_star_view(
    fact: DataFrame, dimensions: dict[str, DataFrame], datetime_dim: DataFrame | None = None
) -> DataFrame:
    """Trip IDs with pickup calendar parts, payment and rate labels and the total.

    The calendar parts are those of the trip's datetime member, which has
    the trip's own pickup; they are NULL when the trip has no member.
    """
    joined = fact.select(TRIP_ID, PICKUP, DROPOFF, RATE_CODE.key, PAYMENT_TYPE.key, "total_amount",
                         *([DATETIME_ID] if DATETIME_ID in fact.columns else []))
    if DATETIME_ID not in joined.columns:
        joined = resolve_datetime(joined, datetime_dim)
    joined = lookup(joined, dimensions[PAYMENT_TYPE.name], PAYMENT_TYPE, [PAYMENT_TYPE.label_col])
    joined = lookup(joined, dimensions[RATE_CODE.name], RATE_CODE, [RATE_CODE.label_col])
    has_member = F.col(DATETIME_ID).isNotNull()
    parts = [F.when(has_member, c).alias(name) for name, c in calendar_parts(PICKUP, "pick").items()]
    return joined.select(
        TRIP_ID,
        DATETIME_ID,
        *parts,
        PAYMENT_TYPE.label_col,
        RATE_CODE.label_col,
        F.col("total_amount"),
    )
