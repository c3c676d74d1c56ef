"""The command line drives the same jobs: load a month, skip it when repeated, snapshot the view."""

from __future__ import annotations

from conftest import data_dir

from tripstar.__main__ import main
from tripstar.plans.warehouse import Warehouse
from tripstar.session import work_dir


def test_load_month_then_snapshot(spark, capsys):
    path = data_dir("sf0.001")
    root = work_dir(spark, "cli")
    assert main(["load-month", path, f"{root}/wh", "2024-01"]) == 0
    assert "status='loaded'" in capsys.readouterr().out
    assert main(["load-month", path, f"{root}/wh", "2024-01"]) == 0
    assert "status='skipped'" in capsys.readouterr().out
    assert main(["load-month", path, f"{root}/wh", "2025-01"]) == 0
    assert Warehouse(spark, f"{root}/wh").finished_months() == ["2024-01", "2025-01"]
    assert main(["snapshot", f"{root}/wh", f"{root}/snap"]) == 0
    assert spark.read.parquet(f"{root}/snap").count() == Warehouse(spark, f"{root}/wh").fact().count()
    assert main(["report", "monthly_kpis", path, f"{root}/kpis"]) == 0
    assert spark.read.parquet(f"{root}/kpis").count() == 12
