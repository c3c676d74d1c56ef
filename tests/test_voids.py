"""Voids against charges, on made-up trips."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tripstar.operators import copies
from tripstar.operators.voids import net_voided_trips

SCHEMA = "VendorID int, trip_distance double, fare_amount double, congestion_surcharge double, total_amount double"


def test_pairs_cancel_and_the_rest_stays(spark):
    charge, void = (1, 2.0, 10.0, None, 12.0), (1, 2.0, -10.0, None, -12.0)
    odd, odd_void = (None, float("nan"), 0.0, 1.0, 5.0), (None, float("nan"), 0.0, -1.0, -5.0)
    rows = [charge] * 3 + [void] * 2 + [odd, odd_void, odd_void] + [(2, 2.0, -10.0, None, -12.0), (1, 0.0, 3.0, None, 0.0), (1, 0.0, 3.0, None, None)]
    left = net_voided_trips(spark.createDataFrame(rows, SCHEMA))
    found = Counter(tuple(str(v + 0.0) if isinstance(v, float) else v for v in row) for row in left.collect())
    assert found == Counter(
        {
            (1, "2.0", "10.0", None, "12.0"): 1,
            (None, "nan", "0.0", "-1.0", "-5.0"): 1,
            (2, "2.0", "-10.0", None, "-12.0"): 1,
            (1, "0.0", "3.0", None, "0.0"): 1,
            (1, "0.0", "3.0", None, None): 1,
        }
    )
    assert left.columns == ["VendorID", "trip_distance", "fare_amount", "congestion_surcharge", "total_amount"]
    assert net_voided_trips(left.limit(0)).collect() == []


def test_more_trips_take_more_tasks(spark, monkeypatch):
    """Trips without a void, all from one task, are counted in parts; one trip has very many copies."""
    monkeypatch.setattr(copies, "ROWS_PER_TASK", 100)
    trips = spark.range(0, 3000, 1, 1).selectExpr("if(id < 2000, id, -1) AS VendorID", "1D AS total_amount")
    left = net_voided_trips(trips)
    assert left.groupBy("VendorID").count().where("count > 1").collect() == [(-1, 1000)]
    sizes = left.where("VendorID >= 0").groupBy(F.spark_partition_id()).count()
    assert left.count() == 3000 and sizes.agg(F.max("count")).first()[0] < 200
