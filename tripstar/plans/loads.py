"""Load jobs: maintaining dimensions, appending the fact and serving the star view.

Jobs that describe warehouse maintenance run the monthly loads one month at
a time, in ascending order, through :class:`~tripstar.plans.warehouse.Warehouse`
or :class:`~tripstar.plans.warehouse.DimensionStore`, storing every table
after every load.  Jobs that only need the warehouse as it stands after a set
of months build it with :meth:`Warehouse.rebuild`, which writes the same
tables in one pass.  Every job writes below ``root`` (default: a fresh folder
below the session's checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions.values import monthly_file_name
from tripstar.model import (
    DATETIME_COLUMNS,
    DATETIME_ID,
    DIMENSIONS_BY_NAME,
    DROPOFF,
    MONTH,
    PAYMENT_TYPE,
    PICKUP,
    RATE_CODE,
    STAR_COLUMNS,
    TRIP_COLUMNS,
    TRIP_ID,
    VALUE_DIMENSIONS,
    ValueDimension,
)
from tripstar.operators.dimensions import (
    build_dimension,
    build_value_dimensions,
    key_value,
    new_datetime_members_counted,
    with_calendar,
)
from tripstar.operators.numbering import batch_of, last_id, number_rows, staging_scope
from tripstar.plans.ingest import CONFORM_TRIP_TEXT_SQL
from tripstar.plans.deliveries import load_conformed
from tripstar.plans.snapshot import Snapshot
from tripstar.plans.warehouse import DimensionStore, Warehouse
from tripstar.session import work_dir
from tripstar.sources.tables import trip_records, trip_text_rows
from tripstar.sources.trips import month_rows, months_of

DRIFTED_MONTH = "2025-01"
DIMENSIONS_BY_KEY = {d.key: d for d in VALUE_DIMENSIONS}


def dimension_spec(key: str, labelled: bool = True) -> ValueDimension:
    """The model's dimension for ``key``, or a plain one named after the column."""
    if labelled and key in DIMENSIONS_BY_KEY:
        return DIMENSIONS_BY_KEY[key]
    return ValueDimension(key, key, f"{key}_id", f"{key}_dim")


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return root or work_dir(spark, label)


# ----------------------------------------------------------- warehouses
def bulk_warehouse(spark: SparkSession, trips: DataFrame, root: str | None = None) -> Warehouse:
    """A warehouse holding every month of ``trips``, built in one pass."""
    wh = Warehouse(spark, _root(spark, root, "warehouse"))
    wh.rebuild(trips)
    return wh


def backfill(wh: Warehouse, trips: DataFrame, months: list[str] | None = None) -> list:
    """Load the given months (default: all of ``trips``) one at a time, in ascending order."""
    months = months_of(trips) if months is None else sorted(months)
    return [wh.load_month(month_rows(trips, m), m) for m in months]


# ----------------------------------------------------- value dimensions
def maintain_value_dimensions(
    spark: SparkSession, trips: DataFrame, specs: list[ValueDimension], root: str
) -> list[str]:
    """Merge each month of ``trips`` into the stored dimensions, in ascending order.

    Before each load the stored versions are read; the merged versions are
    written next to them and become the stored ones only once written.  All
    dimensions of a load are numbered in one pass.  Returns the loaded months.
    """
    stores = {spec.name: DimensionStore(spark, root, spec) for spec in specs}
    previous = None
    months = months_of(trips)
    for month in months:
        stored = {name: store.read(previous) for name, store in stores.items()} if previous else None
        with staging_scope(spark):
            dims, _ = build_value_dimensions(month_rows(trips, month), specs, stored)
            for spec in specs:
                stores[spec.name].write(dims[spec.name], month)
        previous = month
    return months


def maintain_dimension(spark: SparkSession, trips: DataFrame, spec: ValueDimension, root: str) -> DataFrame:
    """The dimension after merging each month of ``trips`` in ascending order."""
    months = maintain_value_dimensions(spark, trips, [spec], root)
    if not months:
        return build_dimension(trips, spec)
    return DimensionStore(spark, root, spec).read(months[-1])


def _dim_job(spark: SparkSession, data_dir: str, name: str, root: str | None) -> DataFrame:
    spec = DIMENSIONS_BY_NAME[name]
    return maintain_dimension(spark, trip_records(spark, data_dir), spec, _root(spark, root, spec.table))


def dim_rate_code(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The labelled rate-code dimension after loading every month in order."""
    return _dim_job(spark, data_dir, "rate_code", root)


def dim_payment_type(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The labelled payment-type dimension after loading every month in order."""
    return _dim_job(spark, data_dir, "payment_type", root)


def dim_passenger_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The passenger-count dimension after loading every month in order."""
    return _dim_job(spark, data_dir, "passenger_count", root)


def dim_trip_distance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The trip-distance dimension (one member per exact distance) after every month."""
    return _dim_job(spark, data_dir, "trip_distance", root)


def dimension_create(
    spark: SparkSession, data_dir: str, key: str = "PULocationID", month: str = "2024-01"
) -> DataFrame:
    """A value dimension of any key column from one monthly load: values numbered 1..N."""
    trips = trip_records(spark, data_dir)
    return build_dimension(month_rows(trips, month), dimension_spec(key, labelled=False))


def dimension_merge(
    spark: SparkSession,
    data_dir: str,
    key: str = "payment_type",
    stored: str = "2024-01",
    new: str = "2024-02",
    root: str | None = None,
) -> DataFrame:
    """Merge the load ``new`` into the dimension stored from load ``stored``; all members renumbered."""
    trips = trip_records(spark, data_dir)
    store = DimensionStore(spark, _root(spark, root, "dimension"), dimension_spec(key))
    store.merge(month_rows(trips, stored), stored, None)
    return store.merge(month_rows(trips, new), new, stored)


# --------------------------------------------------- datetime dimension
def maintain_datetime(spark: SparkSession, trips: DataFrame, root: str, skip_stored_pairs: bool = True) -> DataFrame:
    """Append each month's new (pickup, dropoff) pairs to the stored datetime dimension.

    Each load compares its pairs with the members of all stored months and
    numbers the new ones after the stored maximum (0 when empty).
    """
    base = f"{root.rstrip('/')}/datetime_dim"
    wh = Warehouse(spark, root)
    done: list[str] = []
    for month in months_of(trips):
        stored = wh._read_partitions("datetime_dim", MONTH, done)
        after = _stored_max_datetime_id(wh, done)
        with staging_scope(spark):
            members, _ = new_datetime_members_counted(
                month_rows(trips, month), stored if skip_stored_pairs else None, after
            )
            members.write.mode("overwrite").parquet(f"{base}/{MONTH}={month}")
        done.append(month)
    out = wh._read_partitions("datetime_dim", MONTH, done)
    return out.select(*DATETIME_COLUMNS)


def _stored_max_datetime_id(wh: Warehouse, done: list[str]) -> int:
    """The stored maximum datetime_id, 0 when empty.

    IDs grow with the load order, so the maximum lies in the latest load
    that added members; only that partition's ID column is read, not the
    whole history.
    """
    for month in reversed(done):
        top = last_id(wh._read_partitions("datetime_dim", MONTH, [month]), DATETIME_ID)
        if top:
            return top
    return 0


def dim_datetime(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The datetime dimension after loading every month in order; stored pairs are not repeated."""
    return maintain_datetime(spark, trip_records(spark, data_dir), _root(spark, root, "datetime"))


def per_load_datetime_members(trips: DataFrame) -> DataFrame:
    """The datetime dimension as a loader that adds every pair of every load builds it.

    A pair found in k monthly loads has k members.  One numbering over
    (month, pickup, dropoff) gives the same IDs as appending load by load.
    """
    pairs = trips.where(F.col(PICKUP).isNotNull()).select(MONTH, PICKUP, DROPOFF).distinct()
    numbered = number_rows(
        pairs,
        [F.col(MONTH).asc(), F.col(PICKUP).asc_nulls_last(), F.col(DROPOFF).asc_nulls_last()],
        DATETIME_ID,
    )
    return with_calendar(numbered).select(*DATETIME_COLUMNS, MONTH)


def dim_datetime_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return per_load_datetime_members(trip_records(spark, data_dir)).select(*DATETIME_COLUMNS)


# ------------------------------------------------------------- the fact
def fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*TRIP_COLUMNS, TRIP_ID)


def fact_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The fact after loading every month in order, one partition per month."""
    wh = Warehouse(spark, _root(spark, root, "warehouse"))
    backfill(wh, trip_records(spark, data_dir))
    return fact_columns(wh.fact())


def star_view(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The 17-column star view over every month, registered as the temporary view ``star_view``."""
    return bulk_warehouse(spark, trip_records(spark, data_dir), root).star_view()


def labelled_star_view(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Trip IDs with pickup calendar parts, payment and rate labels and the total."""
    return bulk_warehouse(spark, trip_records(spark, data_dir), root).labelled_star_view()


def load_month(spark: SparkSession, data_dir: str, month: str = "2024-12", root: str | None = None) -> DataFrame:
    """Load one month into the warehouse holding every earlier month; return the rows it appends."""
    trips = trip_records(spark, data_dir)
    wh = bulk_warehouse(spark, trips.where(F.col(MONTH) < month), root)
    wh.load_month(month_rows(trips, month), month)
    return fact_columns(wh.added_fact_rows(month))


def backfill_months(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all typed months, then the drifted month, into an empty warehouse; one report row per load."""
    trips = trip_records(spark, data_dir)
    wh = Warehouse(spark, _root(spark, root, "warehouse"))
    backfill(wh, trips)
    text = trip_text_rows(spark, data_dir)
    for month in months_of(text):
        load_conformed(wh, month_rows(text, month), month)
    return wh.load_log().select(
        MONTH,
        "load_order",
        "trips",
        "first_trip_id",
        "last_trip_id",
        "new_datetime_members",
        "rate_members",
        "payment_members",
        "passenger_members",
        "distance_members",
    )


def rerun_loaded_month(spark: SparkSession, data_dir: str, month: str = "2024-06", root: str | None = None) -> DataFrame:
    """Load a month that is already loaded again; every table keeps its rows and IDs."""
    trips = trip_records(spark, data_dir)
    wh = bulk_warehouse(spark, trips, root)
    before = wh.table_states().collect()
    result = wh.load_month(month_rows(trips, month), month)
    after = wh.table_states()
    if result.status != "skipped" or sorted(before) != sorted(after.collect()):
        raise RuntimeError(f"reloading {month} changed the warehouse")
    return after


def load_drifted_month(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Convert the drifted month, quarantine rows that cannot convert, and load the rest."""
    trips = trip_records(spark, data_dir)
    root = _root(spark, root, "warehouse")
    wh = bulk_warehouse(spark, trips, f"{root}/star")
    text = trip_text_rows(spark, data_dir)
    for month in months_of(text):
        load_conformed(wh, month_rows(text, month), month)
    return fact_columns(wh.fact(months_of(text)))


def star_table_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A stored copy of the star view, rebuilt whole after every monthly load.

    Merges renumber dimension members, so no row may keep an ID of an
    earlier numbering: each load writes a complete new copy, which then takes
    the place of the old one.  ``Snapshot(spark, f"{root}/star_snapshot")``
    reads the current copy in any session.
    """
    root = _root(spark, root, "warehouse")
    wh = Warehouse(spark, f"{root}/star")
    trips = trip_records(spark, data_dir)
    snapshot = Snapshot(spark, f"{root}/star_snapshot")
    for month in months_of(trips):
        wh.load_month(month_rows(trips, month), month)
        snapshot.replace(wh.star_view(name=None))
    view = snapshot.read()
    view.createOrReplaceTempView("star_table_snapshot")
    return view


# ------------------------------------------------------- warehouse checks
def high_water_marks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Largest stored ID of each table, from which the next load continues (0 when empty)."""
    wh = bulk_warehouse(spark, trip_records(spark, data_dir), root)
    return wh.table_states().select("table_name", "max_id")


def upload_batches(spark: SparkSession, data_dir: str, size: int = 500_000, root: str | None = None) -> DataFrame:
    """Split each monthly fact load into consecutive batches of at most ``size`` rows by tripID.

    Each batch is written as its own folder (``source_month=/batch=``), so an
    uploader can ship one batch at a time; a load of n rows has
    ceil(n / size) batches and no empty one.
    """
    root = _root(spark, root, "warehouse")
    wh = bulk_warehouse(spark, trip_records(spark, data_dir), f"{root}/star")
    log = F.broadcast(wh.load_log().select(MONTH, "first_trip_id"))
    fact = wh.fact().join(log, MONTH)
    batched = fact.withColumn("batch", batch_of(F.col(TRIP_ID), F.col("first_trip_id"), size)).drop("first_trip_id")
    out = f"{root}/upload"
    batched.write.mode("overwrite").partitionBy(MONTH, "batch").parquet(out)
    schema = T.StructType(
        [T.StructField(TRIP_ID, T.LongType()), T.StructField(MONTH, T.StringType()), T.StructField("batch", T.LongType())]
    )
    written = spark.read.schema(schema).parquet(out)
    return written.groupBy(MONTH, "batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.min(TRIP_ID).alias("first_trip_id"),
        F.max(TRIP_ID).alias("last_trip_id"),
    )


def trip_lineage(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every fact row with the name of the monthly file it was loaded from."""
    fact = bulk_warehouse(spark, trip_records(spark, data_dir), root).fact()
    return fact.select(TRIP_ID, monthly_file_name(MONTH).alias("file_name"))


def month_reconciliation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per month: source, fact and star row counts, unresolved datetime rows and amount totals."""
    trips = trip_records(spark, data_dir)
    wh = bulk_warehouse(spark, trips, root)
    source = trips.groupBy(MONTH).agg(
        F.count(F.lit(1)).cast("bigint").alias("source_rows"), F.sum("total_amount").alias("source_total")
    )
    fact = wh.fact().groupBy(MONTH).agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"), F.sum("total_amount").alias("fact_total")
    )
    star = wh.star(STAR_COLUMNS + [MONTH])
    star_counts = star.groupBy(MONTH).agg(
        F.count(F.lit(1)).cast("bigint").alias("star_rows"),
        F.count(F.when(F.col(DATETIME_ID).isNull(), 1)).cast("bigint").alias("null_datetime_rows"),
    )
    return (
        source.join(fact, MONTH, "full")
        .join(star_counts, MONTH, "full")
        .select(MONTH, "source_rows", "fact_rows", "star_rows", "null_datetime_rows", "source_total", "fact_total")
    )


ID_COLUMNS = [DATETIME_ID, "passenger_count_id", "trip_distance_id", "rate_code_id", "payment_type_id"]


def unmatched_star_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per month and ID column, the star rows whose ID could not be resolved (zeros included)."""
    wh = bulk_warehouse(spark, trip_records(spark, data_dir), root)
    star = wh.star(STAR_COLUMNS + [MONTH])
    counts = star.groupBy(MONTH).agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).cast("bigint").alias(c) for c in ID_COLUMNS]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in ID_COLUMNS)
    return counts.selectExpr(MONTH, f"stack({len(ID_COLUMNS)}, {pairs}) AS (id_column, n_rows)")


def orphan_datetime_members(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Datetime members no star row references, with the load that added them and their trips.

    These are the members stored with a NULL dropoff: the star lookup needs
    both timestamps, so it never reaches them.
    """
    trips = trip_records(spark, data_dir)
    wh = bulk_warehouse(spark, trips, root)
    dims = wh.datetime_dim()
    used = wh.star([DATETIME_ID]).where(F.col(DATETIME_ID).isNotNull()).distinct()
    orphans = dims.join(used, DATETIME_ID, "left_anti").select(DATETIME_ID, PICKUP, DROPOFF, MONTH)
    open_trips = (
        trips.where(F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNull())
        .groupBy(PICKUP)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    )
    return (
        orphans.join(open_trips, PICKUP, "left")
        .select(DATETIME_ID, PICKUP, MONTH, F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"))
    )


def star_fanout_check(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per month, star rows under the skip-stored and under the per-load datetime dimension.

    With the per-load dimension a trip matches one member per load that held
    its pair, so trips of recurring pairs multiply; the count of those
    members per pair is joined instead of the members themselves.
    """
    trips = trip_records(spark, data_dir)
    wh = bulk_warehouse(spark, trips, root)
    fact = wh.fact()
    star = wh.star([TRIP_ID, MONTH])
    star_counts = star.groupBy(MONTH).agg(F.count(F.lit(1)).cast("bigint").alias("star_rows"))
    per_load = (
        per_load_datetime_members(trips)
        .where(F.col(DROPOFF).isNotNull())
        .groupBy(PICKUP, DROPOFF)
        .agg(F.count(F.lit(1)).alias("__k"))
    )
    fanout = (
        fact.select(MONTH, PICKUP, DROPOFF)
        .join(per_load, [PICKUP, DROPOFF], "left")
        .groupBy(MONTH)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
            F.sum(F.coalesce("__k", F.lit(1))).cast("bigint").alias("star_rows_per_load"),
        )
    )
    return (
        fanout.join(star_counts, MONTH, "full")
        .select(
            MONTH,
            "fact_rows",
            "star_rows",
            "star_rows_per_load",
            (F.col("star_rows_per_load") - F.col("fact_rows")).alias("extra_rows"),
        )
    )


# ------------------------------------------------------ member history
def member_renumbering(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Members whose ID changed at a load because the merge renumbers all members by value.

    Runs the monthly merges of the four value dimensions and compares each
    stored version with the one before it.
    """
    trips = trip_records(spark, data_dir)
    root = _root(spark, root, "dimensions")
    months = months_of(trips)
    parts = []
    maintain_value_dimensions(spark, trips, VALUE_DIMENSIONS, root)
    for spec in VALUE_DIMENSIONS:
        store = DimensionStore(spark, root, spec)
        versions = [
            store.read(m).select(key_value(store.read(m), spec.key).cast("double").alias("value"), spec.id_col)
            .withColumn(MONTH, F.lit(m))
            for m in months
        ]
        history = versions[0]
        for v in versions[1:]:
            history = history.unionByName(v)
        prev_month = F.broadcast(
            spark.createDataFrame(list(zip(months[1:], months[:-1])), f"{MONTH} string, __prev string")
        )
        new = history.join(prev_month, MONTH)
        old = history.select(
            F.col(MONTH).alias("__prev"), F.col("value").alias("__value"), F.col(spec.id_col).alias("old_id")
        )
        changed = (
            new.join(old, (new["__prev"] == old["__prev"]) & new["value"].eqNullSafe(old["__value"]))
            .where(F.col(spec.id_col) != F.col("old_id"))
            .select(
                MONTH,
                F.lit(spec.name).alias("dimension"),
                "value",
                F.col("old_id").cast("bigint"),
                F.col(spec.id_col).cast("bigint").alias("new_id"),
            )
        )
        parts.append(changed)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_new_members(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each load and value dimension, the ``k`` smallest incoming values (repeatable preview)."""
    trips = trip_records(spark, data_dir)
    parts = []
    for spec in VALUE_DIMENSIONS:
        parts.append(
            trips.select(MONTH, key_value(trips, spec.key).cast("double").alias("value"))
            .where(F.col("value").isNotNull())
            .distinct()
            .withColumn("dimension", F.lit(spec.name))
        )
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    w = Window.partitionBy(MONTH, "dimension").orderBy(F.col("value").asc())
    return (
        values.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(MONTH, "dimension", "rank", "value")
    )



# ------------------------------------------- DuckDB statements of the results
# DuckDB statements of the same results over views trip_records,
# trip_text_rows and file_manifest.  Building blocks first.
_FACT_ORDER_SQL = ", ".join(
    [
        "tpep_pickup_datetime NULLS LAST",
        "tpep_dropoff_datetime NULLS LAST",
        "VendorID NULLS LAST",
        "passenger_count NULLS LAST",
        "CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END NULLS LAST",
        "RatecodeID NULLS LAST",
        "store_and_fwd_flag NULLS LAST",
        "PULocationID NULLS LAST",
        "DOLocationID NULLS LAST",
        "payment_type NULLS LAST",
    ]
    + [
        f"CASE WHEN {c} = 0 THEN 0.0 ELSE {c} END NULLS LAST"
        for c in (
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "total_amount",
            "congestion_surcharge",
        )
    ]
)
FACT_TABLE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY source_month, {_FACT_ORDER_SQL}) AS tripID FROM trip_records
"""


def _value_dim_sql(key: str, id_col: str, labels: dict[int, str] | None = None, name: str | None = None) -> str:
    value = f"CASE WHEN {key} = 0 THEN 0.0 ELSE {key} END" if key == "trip_distance" else key
    label_sql = ""
    if labels:
        cases = " ".join(f"WHEN {key} = {code} THEN '{text}'" for code, text in labels.items())
        label_sql = f", CASE {cases} ELSE 'Other' END AS {name}"
    return (
        f"SELECT {key}, row_number() OVER (ORDER BY {key}) AS {id_col}{label_sql} "
        f"FROM (SELECT DISTINCT {value} AS {key} FROM trip_records WHERE {key} IS NOT NULL)"
    )


RATE_CODE_DIM_SQL = _value_dim_sql("RatecodeID", "rate_code_id", RATE_CODE.labels, "rate_code_name")
PAYMENT_TYPE_DIM_SQL = _value_dim_sql("payment_type", "payment_type_id", PAYMENT_TYPE.labels, "payment_type_name")
PASSENGER_COUNT_DIM_SQL = _value_dim_sql("passenger_count", "passenger_count_id")
TRIP_DISTANCE_DIM_SQL = _value_dim_sql("trip_distance", "trip_distance_id")

_CALENDAR_SQL = ", ".join(
    f"CAST({fn}({col}){plus} AS INTEGER) AS {prefix}_{part}"
    for prefix, col in (("pick", "tpep_pickup_datetime"), ("drop", "tpep_dropoff_datetime"))
    for part, fn, plus in (
        ("year", "year", ""),
        ("month", "month", ""),
        ("day", "day", ""),
        ("hour", "hour", ""),
        ("weekday", "dayofweek", " + 1"),
    )
)
DATETIME_DIM_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       row_number() OVER (ORDER BY first_month, tpep_pickup_datetime, tpep_dropoff_datetime NULLS LAST) AS datetime_id,
       {_CALENDAR_SQL}, first_month AS source_month
FROM (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, min(source_month) AS first_month
      FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
"""
DATETIME_PER_LOAD_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       row_number() OVER (ORDER BY source_month, tpep_pickup_datetime, tpep_dropoff_datetime NULLS LAST) AS datetime_id,
       {_CALENDAR_SQL}
FROM (SELECT DISTINCT source_month, tpep_pickup_datetime, tpep_dropoff_datetime
      FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL)
"""
_DT_COLUMNS_SQL = "tpep_pickup_datetime, tpep_dropoff_datetime, datetime_id, " + ", ".join(
    f"{p}_{c}" for p in ("pick", "drop") for c in ("year", "month", "day", "hour", "weekday")
)
DIM_DATETIME_SQL = f"SELECT {_DT_COLUMNS_SQL} FROM ({DATETIME_DIM_SQL})"
DIM_DATETIME_PER_LOAD_SQL = f"SELECT {_DT_COLUMNS_SQL} FROM ({DATETIME_PER_LOAD_SQL})"

_TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)
FACT_LOAD_SQL = f"SELECT {_TRIP_COLUMNS_SQL}, tripID FROM ({FACT_TABLE_SQL})"
LOAD_MONTH_SQL = f"SELECT {_TRIP_COLUMNS_SQL}, tripID FROM ({FACT_TABLE_SQL}) WHERE source_month = '2024-12'"

_STAR_WITH_SQL = f"""
WITH fact AS ({FACT_TABLE_SQL}),
pc AS ({PASSENGER_COUNT_DIM_SQL}),
td AS ({TRIP_DISTANCE_DIM_SQL}),
rc AS ({RATE_CODE_DIM_SQL}),
pt AS ({PAYMENT_TYPE_DIM_SQL}),
dt AS ({DATETIME_DIM_SQL}),
star AS (
  SELECT f.tripID, f.VendorID, dt.datetime_id, pc.passenger_count_id, td.trip_distance_id, rc.rate_code_id,
         f.store_and_fwd_flag, f.PULocationID, f.DOLocationID, pt.payment_type_id, f.fare_amount, f.extra,
         f.mta_tax, f.tip_amount, f.tolls_amount, f.improvement_surcharge, f.total_amount,
         f.source_month, dt.pick_year, dt.pick_month, dt.pick_day, dt.pick_hour, dt.pick_weekday,
         pt.payment_type_name, rc.rate_code_name
  FROM fact f
  LEFT JOIN pc ON f.passenger_count = pc.passenger_count
  LEFT JOIN dt ON f.tpep_pickup_datetime = dt.tpep_pickup_datetime
              AND f.tpep_dropoff_datetime = dt.tpep_dropoff_datetime
  LEFT JOIN pt ON f.payment_type = pt.payment_type
  LEFT JOIN rc ON f.RatecodeID = rc.RatecodeID
  LEFT JOIN td ON f.trip_distance = td.trip_distance)
"""
STAR_VIEW_SQL = _STAR_WITH_SQL + "SELECT " + ", ".join(STAR_COLUMNS) + " FROM star"
STAR_TABLE_SNAPSHOT_SQL = STAR_VIEW_SQL
LABELLED_STAR_VIEW_SQL = (
    _STAR_WITH_SQL
    + "SELECT tripID, datetime_id, pick_year, pick_month, pick_day, pick_hour, pick_weekday, "
    "payment_type_name, rate_code_name, total_amount FROM star"
)
MONTH_RECONCILIATION_SQL = (
    _STAR_WITH_SQL
    + """
, src AS (SELECT source_month, count(*) AS n, sum(total_amount) AS total FROM trip_records GROUP BY 1),
fc AS (SELECT source_month, count(*) AS n, sum(total_amount) AS total FROM fact GROUP BY 1),
sc AS (SELECT source_month, count(*) AS n, count(*) FILTER (WHERE datetime_id IS NULL) AS nd FROM star GROUP BY 1)
SELECT src.source_month, src.n AS source_rows, fc.n AS fact_rows, sc.n AS star_rows,
       sc.nd AS null_datetime_rows, src.total AS source_total, fc.total AS fact_total
FROM src JOIN fc USING (source_month) JOIN sc USING (source_month)
"""
)
UNMATCHED_STAR_ROWS_SQL = (
    _STAR_WITH_SQL
    + " UNION ALL ".join(
        f"SELECT source_month, '{c}' AS id_column, count(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM star GROUP BY 1"
        for c in ID_COLUMNS
    )
)
TRIP_LINEAGE_SQL = f"SELECT tripID, 'yellow_tripdata_' || source_month || '.parquet' AS file_name FROM ({FACT_TABLE_SQL})"
HIGH_WATER_MARKS_SQL = f"""
SELECT 'fact_table' AS table_name, count(*) AS max_id FROM trip_records
UNION ALL SELECT 'datetime_dim', count(*) FROM ({DATETIME_DIM_SQL})
UNION ALL SELECT 'rate_code_dim', count(*) FROM ({RATE_CODE_DIM_SQL})
UNION ALL SELECT 'payment_type_dim', count(*) FROM ({PAYMENT_TYPE_DIM_SQL})
UNION ALL SELECT 'passenger_count_dim', count(*) FROM ({PASSENGER_COUNT_DIM_SQL})
UNION ALL SELECT 'trip_distance_dim', count(*) FROM ({TRIP_DISTANCE_DIM_SQL})
"""
RERUN_LOADED_MONTH_SQL = f"""
SELECT table_name, max_id AS n_rows, max_id FROM ({HIGH_WATER_MARKS_SQL})
"""
UPLOAD_BATCHES_SQL = f"""
SELECT source_month, batch, count(*) AS n_rows, min(tripID) AS first_trip_id, max(tripID) AS last_trip_id
FROM (SELECT source_month, tripID,
             CAST(floor((tripID - min(tripID) OVER (PARTITION BY source_month)) / 500000) AS BIGINT) AS batch
      FROM ({FACT_TABLE_SQL}))
GROUP BY 1, 2
"""
ORPHAN_DATETIME_MEMBERS_SQL = f"""
SELECT d.datetime_id, d.tpep_pickup_datetime, d.source_month,
       (SELECT count(*) FROM trip_records t
        WHERE t.tpep_pickup_datetime = d.tpep_pickup_datetime AND t.tpep_dropoff_datetime IS NULL) AS n_trips
FROM ({DATETIME_DIM_SQL}) d WHERE d.tpep_dropoff_datetime IS NULL
"""
STAR_FANOUT_CHECK_SQL = f"""
WITH per_load AS (SELECT tpep_pickup_datetime, tpep_dropoff_datetime, count(*) AS k
                  FROM (SELECT DISTINCT source_month, tpep_pickup_datetime, tpep_dropoff_datetime FROM trip_records
                        WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)
                  GROUP BY 1, 2)
SELECT t.source_month, count(*) AS fact_rows, count(*) AS star_rows, sum(coalesce(p.k, 1)) AS star_rows_per_load,
       sum(coalesce(p.k, 1)) - count(*) AS extra_rows
FROM trip_records t LEFT JOIN per_load p
  ON t.tpep_pickup_datetime = p.tpep_pickup_datetime AND t.tpep_dropoff_datetime = p.tpep_dropoff_datetime
GROUP BY 1
"""
PREVIEW_NEW_MEMBERS_SQL = """
SELECT source_month, dimension, CAST(rank AS INTEGER) AS rank, value FROM (
  SELECT source_month, dimension, value,
         row_number() OVER (PARTITION BY source_month, dimension ORDER BY value) AS rank
  FROM (SELECT DISTINCT source_month, 'rate_code' AS dimension, CAST(RatecodeID AS DOUBLE) AS value
        FROM trip_records WHERE RatecodeID IS NOT NULL
        UNION SELECT DISTINCT source_month, 'payment_type', CAST(payment_type AS DOUBLE)
        FROM trip_records WHERE payment_type IS NOT NULL
        UNION SELECT DISTINCT source_month, 'passenger_count', CAST(passenger_count AS DOUBLE)
        FROM trip_records WHERE passenger_count IS NOT NULL
        UNION SELECT DISTINCT source_month, 'trip_distance', CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END
        FROM trip_records WHERE trip_distance IS NOT NULL))
WHERE rank <= 5
"""
DIMENSION_CREATE_SQL = """
SELECT PULocationID, row_number() OVER (ORDER BY PULocationID) AS PULocationID_id
FROM (SELECT DISTINCT PULocationID FROM trip_records WHERE source_month = '2024-01' AND PULocationID IS NOT NULL)
"""
DIMENSION_MERGE_SQL = _value_dim_sql("payment_type", "payment_type_id", PAYMENT_TYPE.labels, "payment_type_name").replace(
    "WHERE payment_type IS NOT NULL", "WHERE payment_type IS NOT NULL AND source_month IN ('2024-01', '2024-02')"
)
MEMBER_RENUMBERING_SQL = " UNION ALL ".join(
    f"""
SELECT m.source_month, '{name}' AS dimension, CAST(f.v AS DOUBLE) AS value,
       (SELECT count(*) FROM ({first}) g WHERE g.first_month < m.source_month AND g.v <= f.v) AS old_id,
       (SELECT count(*) FROM ({first}) g WHERE g.first_month <= m.source_month AND g.v <= f.v) AS new_id
FROM ({first}) f JOIN (SELECT DISTINCT source_month FROM trip_records) m ON f.first_month < m.source_month
WHERE (SELECT count(*) FROM ({first}) g WHERE g.first_month = m.source_month AND g.v < f.v) > 0
"""
    for name, first in (
        (spec.name, f"SELECT {val} AS v, min(source_month) AS first_month FROM trip_records WHERE {spec.key} IS NOT NULL GROUP BY 1")
        for spec, val in (
            (RATE_CODE, "RatecodeID"),
            (PAYMENT_TYPE, "payment_type"),
            (DIMENSIONS_BY_NAME["passenger_count"], "passenger_count"),
            (DIMENSIONS_BY_NAME["trip_distance"], "CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END"),
        )
    )
)

LOAD_DRIFTED_MONTH_SQL = f"""
SELECT {_TRIP_COLUMNS_SQL},
       (SELECT count(*) FROM trip_records) + row_number() OVER (ORDER BY {_FACT_ORDER_SQL}) AS tripID
FROM ({CONFORM_TRIP_TEXT_SQL})
"""


def _first_month_counts_sql(expr: str, key: str) -> str:
    return (
        f"SELECT first_month AS source_month, count(*) AS n FROM (SELECT {expr} AS v, min(source_month) AS first_month "
        f"FROM allrows WHERE {key} IS NOT NULL GROUP BY 1) GROUP BY 1"
    )


BACKFILL_MONTHS_SQL = f"""
WITH allrows AS (SELECT {_TRIP_COLUMNS_SQL} FROM trip_records UNION ALL SELECT * FROM ({CONFORM_TRIP_TEXT_SQL})),
loads AS (SELECT source_month, count(*) AS trips FROM allrows GROUP BY 1),
dt AS (SELECT first_month AS source_month, count(*) AS n
       FROM (SELECT min(source_month) AS first_month FROM allrows WHERE tpep_pickup_datetime IS NOT NULL
             GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime) GROUP BY 1),
rate AS ({_first_month_counts_sql("RatecodeID", "RatecodeID")}),
pay AS ({_first_month_counts_sql("payment_type", "payment_type")}),
pas AS ({_first_month_counts_sql("passenger_count", "passenger_count")}),
dis AS ({_first_month_counts_sql("CASE WHEN trip_distance = 0 THEN 0.0 ELSE trip_distance END", "trip_distance")})
SELECT l.source_month,
       CAST(row_number() OVER (ORDER BY l.source_month) AS INTEGER) AS load_order,
       l.trips,
       sum(l.trips) OVER (ORDER BY l.source_month) - l.trips + 1 AS first_trip_id,
       sum(l.trips) OVER (ORDER BY l.source_month) AS last_trip_id,
       coalesce(dt.n, 0) AS new_datetime_members,
       sum(coalesce(rate.n, 0)) OVER (ORDER BY l.source_month) AS rate_members,
       sum(coalesce(pay.n, 0)) OVER (ORDER BY l.source_month) AS payment_members,
       sum(coalesce(pas.n, 0)) OVER (ORDER BY l.source_month) AS passenger_members,
       sum(coalesce(dis.n, 0)) OVER (ORDER BY l.source_month) AS distance_members
FROM loads l
LEFT JOIN dt USING (source_month) LEFT JOIN rate USING (source_month) LEFT JOIN pay USING (source_month)
LEFT JOIN pas USING (source_month) LEFT JOIN dis USING (source_month)
"""
