"""Test the catalog queries against their reference SQL."""

import pytest

from panewise.plans import sql_parts as sql
from panewise.plans.catalog import QUERIES, get_reference_sql
from tests.odd_data import write_empty_tables, write_odd_tables
from tests.support import assert_same_rows, run_sql

# No window in these small tables reaches sketch capacity, so the estimates are exact.
EXACT_SQL_FOR_APPROX_QUERIES = {
    "approx_duration_percentiles": f"""
        SELECT date, count(*), quantile_disc(duration, 0.5), quantile_disc(duration, 0.95),
            quantile_disc(duration, 0.99)
        FROM {sql.explode_windows(sql.filter_timed_events(sql.STORED_EVENTS))} GROUP BY date""",
    "approx_distinct_activity": f"""
        SELECT date, count(*), count(DISTINCT client_name), count(DISTINCT translation_id)
        FROM {sql.explode_windows(sql.STORED_EVENTS, 3600, 300)} GROUP BY date""",
    "stream_approx_client_speed": f"""
        SELECT client_name, date, count(*), quantile_disc(nr_words / duration, 0.05),
            quantile_disc(nr_words / duration, 0.5)
        FROM {sql.explode_windows(sql.filter_deliveries(sql.STORED_EVENTS), 3600, 3600)} GROUP BY ALL""",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.01")
    write_tables = write_odd_tables if request.param == "odd" else write_empty_tables
    return str(write_tables(tmp_path_factory.mktemp(request.param)))


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_sql(folder, get_reference_sql(name))
    result = QUERIES[name](spark, folder)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
    assert not spark.streams.active


@pytest.mark.parametrize("name", EXACT_SQL_FOR_APPROX_QUERIES)
def test_approx_query_is_exact_on_small_tables(spark, folder, name):
    assert_same_rows(
        QUERIES[name](spark, folder),
        run_sql(folder, EXACT_SQL_FOR_APPROX_QUERIES[name]),
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_reference_sql_handles_empty_tables(spark, tmp_path, name):
    rows = QUERIES[name](spark, str(write_empty_tables(tmp_path))).collect()
    assert len(rows) == (48 if name == "forecast_hourly_volume" else 0)
