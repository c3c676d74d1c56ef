"""The trip star model: source columns, dimension specifications and table names.

A monthly trip file is a flat table of the columns below.  The warehouse built
from it holds four value dimensions (one member per distinct non-NULL value of
a key column, numbered 1..N by value), one datetime dimension (one member per
distinct (pickup, dropoff) pair, numbered in load order) and one fact table
(every source row with a gapless ``tripID``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MONTH = "source_month"
TRIP_ID = "tripID"

# Columns of a monthly trip file, in file order, with the types the model uses.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField(MONTH, T.StringType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Money columns that make up a charged total (congestion_surcharge is also money).
FARE_COMPONENTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
]
MONEY_COLUMNS = FARE_COMPONENTS + ["total_amount", "congestion_surcharge"]

# Payment codes and their names; any other code is labelled "Other".
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
# Rate codes and their names; any other code is labelled "Other".
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}
OTHER_LABEL = "Other"


@dataclass(frozen=True)
class ValueDimension:
    """A dimension with one member per distinct non-NULL value of ``key``.

    ``name`` is the short name used in reports ('rate_code'), ``table`` the
    stored table, ``id_col`` the surrogate ID column, and ``labels`` an
    optional code-to-name map written to ``label_col``.
    """

    name: str
    key: str
    id_col: str
    table: str
    label_col: str | None = None
    labels: dict[int, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        cols = [self.key, self.id_col]
        if self.label_col:
            cols.append(self.label_col)
        return cols


RATE_CODE = ValueDimension(
    "rate_code", "RatecodeID", "rate_code_id", "rate_code_dim", "rate_code_name", RATE_CODE_LABELS
)
TRIP_DISTANCE = ValueDimension(
    "trip_distance", "trip_distance", "trip_distance_id", "trip_distance_dim"
)
PASSENGER_COUNT = ValueDimension(
    "passenger_count", "passenger_count", "passenger_count_id", "passenger_count_dim"
)
PAYMENT_TYPE = ValueDimension(
    "payment_type",
    "payment_type",
    "payment_type_id",
    "payment_type_dim",
    "payment_type_name",
    PAYMENT_TYPE_LABELS,
)

# The value dimensions in the order a monthly load merges them.
VALUE_DIMENSIONS = [RATE_CODE, TRIP_DISTANCE, PASSENGER_COUNT, PAYMENT_TYPE]
DIMENSIONS_BY_NAME = {d.name: d for d in VALUE_DIMENSIONS}

DATETIME_TABLE = "datetime_dim"
DATETIME_ID = "datetime_id"
FACT_TABLE = "fact_table"
LOAD_LOG = "load_log"
STAR_VIEW_NAME = "star_view"

# Columns of the star view, in order: IDs in place of the dimension keys.
STAR_COLUMNS = [
    TRIP_ID,
    "VendorID",
    DATETIME_ID,
    "passenger_count_id",
    "trip_distance_id",
    "rate_code_id",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type_id",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
]

CALENDAR_PARTS = ["year", "month", "day", "hour", "weekday"]
DATETIME_COLUMNS = (
    [PICKUP, DROPOFF, DATETIME_ID]
    + [f"pick_{p}" for p in CALENDAR_PARTS]
    + [f"drop_{p}" for p in CALENDAR_PARTS]
)

# ID column of every warehouse table, for high-water marks.
TABLE_ID_COLUMNS = {
    FACT_TABLE: TRIP_ID,
    DATETIME_TABLE: DATETIME_ID,
    **{d.table: d.id_col for d in VALUE_DIMENSIONS},
}

# Name of the monthly file a month's trips are delivered in.
FILE_NAME_PREFIX = "yellow_tripdata_"
FILE_NAME_SUFFIX = ".parquet"
