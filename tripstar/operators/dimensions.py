"""Dimension builders: value dimensions and the datetime dimension.

A value dimension has one member per distinct non-NULL value of its key,
numbered 1..N by ascending value; merging a load into a stored dimension
unites both member sets and numbers them again, so a new small value shifts
the IDs of larger ones (the fact keeps natural values, so views stay right).

The datetime dimension has one member per distinct (pickup, dropoff) pair
with a non-NULL pickup; a NULL dropoff is part of the pair.  It only grows:
each load appends the pairs not stored yet, numbered after the stored
maximum by ascending pickup, then dropoff with NULL last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.calendar import calendar_parts, hour_number
from tripstar.functions.labels import label
from tripstar.functions.values import normalized_double
from tripstar.model import DATETIME_COLUMNS, DATETIME_ID, DROPOFF, PICKUP, ValueDimension
from tripstar.operators.numbering import hold, number_in_buckets, number_rows, number_within_groups


def key_value(df: DataFrame, key: str):
    """The key column as stored in a dimension: doubles with -0.0 folded into 0.0."""
    if isinstance(df.schema[key].dataType, (T.DoubleType, T.FloatType)):
        return normalized_double(key).alias(key)
    return F.col(key)


def value_members(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` (one NaN member at most)."""
    return df.select(key_value(df, key)).where(F.col(key).isNotNull()).distinct()


def number_members(members: DataFrame, spec: ValueDimension) -> DataFrame:
    """Members numbered 1..N by ascending value (NaN last), labelled if the dimension has labels."""
    numbered = number_rows(members, [F.col(spec.key).asc_nulls_last()], spec.id_col)
    cols = [F.col(spec.key), F.col(spec.id_col)]
    if spec.label_col:
        cols.append(label(spec.key, spec.labels).alias(spec.label_col))
    return numbered.select(*cols)


def build_dimension(df: DataFrame, spec: ValueDimension, stored: DataFrame | None = None) -> DataFrame:
    """Dimension of the values in ``df``, united with the ``stored`` members if given.

    Only the stored natural keys are used; their old IDs and labels are
    recomputed, so the result equals a build from all loads at once.
    """
    members = value_members(df, spec.key)
    if stored is not None:
        members = members.unionByName(value_members(stored, spec.key)).distinct()
    return number_members(members, spec)


def datetime_pairs(df: DataFrame) -> DataFrame:
    """Distinct (pickup, dropoff) pairs with a non-NULL pickup."""
    return df.select(PICKUP, DROPOFF).where(F.col(PICKUP).isNotNull()).distinct()


def with_calendar(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns({**calendar_parts(PICKUP, "pick"), **calendar_parts(DROPOFF, "drop")})


def new_datetime_members(
    df: DataFrame,
    stored: DataFrame | None = None,
    after: int = 0,
) -> DataFrame:
    """Pairs of ``df`` not in ``stored``, numbered after ``after``, with ten calendar parts."""
    return new_datetime_members_counted(df, stored, after)[0]


def pickup_months_filter(df: DataFrame):
    """A filter on stored members that keeps those whose pickup falls in a month the load has.

    Only those members can equal one of the load's pairs.  It compares the
    stored year and month, whole numbers whose Parquet statistics let a scan skip
    the rest of the history; those of wall-clock timestamps are not used.  The list
    has one entry per calendar month present in the load, so it stays small.
    """
    months = (
        df.where(F.col(PICKUP).isNotNull())
        .select(F.year(PICKUP).alias("year"), F.month(PICKUP).alias("month"))
        .distinct()
        .collect()
    )
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("pick_year") == year) & (F.col("pick_month") == month))
    return cond


def new_datetime_members_counted(
    df: DataFrame,
    stored: DataFrame | None = None,
    after: int = 0,
    stored_filter=None,
) -> tuple[DataFrame, int]:
    """Pairs of ``df`` not in ``stored``, numbered after ``after``, with ten calendar parts.

    Pass ``stored=None`` to add every pair of the load, as a per-load
    dimension does.  Pairs compare NULL-safely on the dropoff.
    """
    pairs = datetime_pairs(df)
    if stored is not None:
        keep = pickup_months_filter(df) if stored_filter is None else stored_filter
        old = stored.where(keep).select(F.col(PICKUP).alias("__p"), F.col(DROPOFF).alias("__d"))
        cond = (F.col(PICKUP) == F.col("__p")) & F.col(DROPOFF).eqNullSafe(F.col("__d"))
        pairs = pairs.join(old, cond, "left_anti")
    numbered, n = number_pairs(pairs, after)
    return with_calendar(numbered).select(*DATETIME_COLUMNS), n


def number_pairs(pairs: DataFrame, after: int, leading: list[str] | None = None) -> tuple[DataFrame, int]:
    """Distinct pairs numbered after ``after`` by the ``leading`` columns, pickup and dropoff, and their number.

    The pairs are found once and held, as they are counted by hour of pickup before they are numbered.
    """
    pairs, leading = hold(pairs), leading or []
    order = [F.col(name).asc_nulls_last() for name in [*leading, PICKUP, DROPOFF]]
    buckets = {**{name: F.col(name) for name in leading}, "hour": hour_number(PICKUP)}
    return number_in_buckets(pairs, order, DATETIME_ID, after, buckets, pairs, leading)


_GROUP, _LONG, _DOUBLE = "__dim", "__long", "__double"
#: Members of one dimension that one task sorts.
MAX_SORTED_MEMBERS = 2_000_000


def _is_double(df: DataFrame, key: str) -> bool:
    return isinstance(df.schema[key].dataType, (T.DoubleType, T.FloatType))


def _members(df: DataFrame, specs: list[ValueDimension], *also: Column) -> DataFrame:
    """The non-NULL keys of several dimensions, each tagged with its dimension, from one scan; ``also`` come first."""
    rows = []
    for spec in specs:
        is_double = _is_double(df, spec.key)
        value = key_value(df, spec.key)
        long, double = (F.lit(None), value) if is_double else (value, F.lit(None))
        rows.append(F.struct(F.lit(spec.name).alias(_GROUP), long.cast("bigint").alias(_LONG), double.cast("double").alias(_DOUBLE)))
    return df.select(*also, F.inline(F.array(*rows))).where(F.coalesce(F.col(_LONG), F.col(_DOUBLE)).isNotNull())


def build_value_dimensions(
    df: DataFrame,
    specs: list[ValueDimension],
    stored: dict[str, DataFrame] | None = None,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Several numeric value dimensions of one load, numbered in a single pass.

    Returns each dimension (as :func:`build_dimension` would) and its member
    count.  The members of all dimensions are tagged with the dimension's
    name and numbered together with IDs restarting per dimension.
    """
    members = _members(df, specs)
    for spec in specs:
        if stored and stored.get(spec.name) is not None:
            members = members.unionByName(_members(stored[spec.name], [spec]))
    # Members are the distinct values of keys, far fewer than trips; they are numbered per dimension.
    members = hold(members.distinct())
    counts = {row[_GROUP]: row["count"] for row in members.groupBy(_GROUP).count().collect()}
    order = [F.col(_LONG).asc_nulls_last(), F.col(_DOUBLE).asc_nulls_last()]
    if max(counts.values(), default=0) <= MAX_SORTED_MEMBERS:
        numbered = members.withColumn("__id", F.row_number().over(Window.partitionBy(_GROUP).orderBy(*order)).cast("bigint"))
    else:
        numbered, _ = number_within_groups(members, _GROUP, order, "__id")
    dims = {}
    for spec in specs:
        dtype = df.schema[spec.key].dataType
        source = _DOUBLE if _is_double(df, spec.key) else _LONG
        cols = [F.col(source).cast(dtype).alias(spec.key), F.col("__id").alias(spec.id_col)]
        if spec.label_col:
            cols.append(label(F.col(source), spec.labels).alias(spec.label_col))
        dims[spec.name] = numbered.where(F.col(_GROUP) == spec.name).select(*cols)
    return dims, {spec.name: counts.get(spec.name, 0) for spec in specs}


def first_found(df: DataFrame, specs: list[ValueDimension], place: Column, names: dict[str, str]) -> DataFrame:
    """For each value of ``place``, how many members of each dimension have it as their smallest.

    The result has the columns ``place`` and, for each dimension, the one that ``names`` gives.
    """
    firsts = _members(df, specs, place.alias("place")).groupBy(_GROUP, _LONG, _DOUBLE).agg(F.min("place").alias("place"))
    return firsts.groupBy("place").agg(*(F.count_if(F.col(_GROUP) == spec.name).alias(names[spec.name]) for spec in specs))
