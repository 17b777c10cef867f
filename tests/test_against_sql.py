"""Check that each report with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from tradelake import closing
from tradelake.analytics import sql as analytics
from tradelake.cli import REPORTS
from tradelake.markets import sql as markets
from tradelake.metrics import sql as metrics
from tradelake.plans import sql as plans
from tradelake.quality import sql as quality
from tradelake.sources import sql as sources

SQL_STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in (plans, sources, markets, metrics, quality, analytics)
    for name in REPORTS
    if hasattr(module, f"{name.upper()}_SQL")
}

ORDERED_REPORTS = {
    "best_quotes_between",
    "candle_series",
    "candles_between",
    "cohort_retention",
    "fill_tape",
    "long_short_notional",
    "market_volume",
    "pnl_distribution",
    "retention_curve",
    "spot_activity",
    "spread_by_coin",
    "traders_by_pnl_cohort",
    "traders_by_volume_tier",
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Map each selected test case to a future holding the report and reference SQL results.

    On small tables, reports mostly wait on tiny Spark jobs, so they run concurrently in separate sessions.
    """

    def run_report_and_sql(name, folder):
        report = getattr(closing, name, REPORTS[name])
        return report(spark.newSession(), folder).toArrow(), run_sql(
            folder, SQL_STATEMENTS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_report_and_sql, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables"])
def test_report_matches_reference_sql(outcomes, folder, name):
    actual, expected = outcomes[name, folder].result()
    assert expected.num_rows, "two empty results would prove nothing"
    assert_tables_equal(actual, expected, ordered=name in ORDERED_REPORTS)
