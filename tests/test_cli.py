"""The command line runs a query into a new folder and the report chain."""

from __future__ import annotations

from collections import Counter

from pricepulse import jobs
from pricepulse.__main__ import main
from pricepulse.plans.report_chain import TEXT_SEPARATORS
from pricepulse.sources import latest_version
from tests import fixture
from tests.conftest import data_dir


def test_query_to_parquet(spark, tmp_path):
    out = str(tmp_path / "stats")
    main(["query", "price_stats_decimal", data_dir("sf0.01"), "--out", out])
    written = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == Counter(tuple(r) for r in jobs.price_stats_decimal(spark, data_dir("sf0.01")).collect())


def test_reports_command(spark, tmp_path, capsys):
    out = str(tmp_path / "reports")
    main(["reports", data_dir("sf0.01"), out])
    for name in ("price_stats", "city_demographics", "city_price_extremes"):
        assert latest_version(spark, f"{out}/{name}") is not None
    assert "recomputed" in capsys.readouterr().out
