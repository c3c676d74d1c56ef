"""A corrected file replaces its month in the fact and leaves all others as they are."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tripstar.plans.deliveries import replace_month
from tripstar.plans.warehouse import Warehouse
from tripstar.session import work_dir
from tripstar.sources.tables import trip_records
from tripstar.sources.trips import month_rows


def stored_trips(wh):
    """Month and text of every fact row by its ID; as text, NaN equals NaN."""
    return {r["tripID"]: (r["source_month"], str(r)) for r in wh.fact().collect()}


def test_corrected_month(spark):
    trips = trip_records(spark, data_dir("sf0.001")).where(F.col("source_month") <= "2024-03")
    wh = Warehouse(spark, work_dir(spark, "corrected"))
    wh.rebuild(trips)
    before = stored_trips(wh)
    last = max(before)
    file = month_rows(trips, "2024-02").where("total_amount >= 0")
    with pytest.raises(ValueError):
        replace_month(wh, file, "2023-02")

    assert replace_month(wh, file, "2024-02") == "replaced"
    after = stored_trips(wh)
    others = {i: r for i, r in before.items() if r[0] != "2024-02"}
    assert {i: r for i, r in after.items() if i <= last} == others
    new = {i: r for i, r in after.items() if i > last}
    assert sorted(new) == list(range(last + 1, last + 1 + file.count()))
    assert {r[0] for r in new.values()} == {"2024-02"}
    assert wh.star_view(name=None).count() == len(after)

    assert replace_month(wh, file, "2024-02") == "repeated"
    assert stored_trips(wh) == after
