"""Test the query plan properties and helpers that let jobs scale to a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from panewise.operators import checks, joins
from panewise.operators.ordering import with_sort_position
from panewise.plans.catalog import QUERIES
from panewise.session import SHARED_DIR_CONFIG_KEY, new_shared_path
from panewise.sources.quarantine import filter_valid
from panewise.sources.tables import read_table
from panewise.streaming.copies import deduplicate_within_arrow_batches
from tests.support import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_client_metrics_use_pushdown_column_pruning_and_partial_aggregation(
    spark, samples, plan_of
):
    df = QUERIES["client_sliding_metrics"](spark, str(samples / "sf0.001"))
    formatted_plan = plan_of(df, "formatted")
    assert "EqualTo(event_name,translation_delivered)" in formatted_plan
    assert (
        "translation_id" not in formatted_plan and "publish_time" not in formatted_plan
    )
    before_first_shuffle = plan_of(df).rpartition("Exchange")[2]
    assert (
        "HashAggregate" in before_first_shuffle
        and "Generate" not in before_first_shuffle
    )


@pytest.mark.parametrize(
    "name",
    [
        "batch_stream_reconciliation",
        "client_duration_spread",
        "client_vs_others_delivery",
        "day_long_moving_average",
        "gap_filled_moving_average",
        "metrics_hourly_rollup",
        "multi_horizon_client_average",
        "slow_delivery_episodes",
        "slowest_clients_per_window",
        "smoothed_client_delivery_time",
        "validate_event_files",
    ],
)
def test_report_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, samples, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, str(samples / "sf0.001")))
    assert not re.findall(
        "SinglePartition|Cartesian|NestedLoop|Python|collect_list", plan
    )


def test_rank_limit_is_applied_before_final_shuffle(spark, samples, plan_of):
    plan = plan_of(
        QUERIES["slowest_clients_per_window"](spark, str(samples / "sf0.001"))
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_filters_do_not_reparse_json(spark, samples, plan_of):
    lines_df = read_table(spark, str(samples / "sf0.001"), "event_lines")
    valid_df = filter_valid(checks.check_deliveries(lines_df, "raw_line")).filter(
        "duration > 1"
    )
    assert plan_of(valid_df).count("from_json") == 1


@pytest.mark.parametrize(
    "broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0], ids=["small", "too large"]
)
def test_lookup_join_preserves_rows_with_and_without_broadcast(spark, broadcast_bytes):
    keys = [*[None] * 300, *[-1] * 200, *[5] * 100, *range(60)]
    values_by_key = {None: "of null", **{key: f"of {key}" for key in range(50)}}
    df = spark.createDataFrame(list(enumerate(keys)), "number int, key int")
    lookup_df = spark.createDataFrame(
        list(values_by_key.items()), "key int, value string"
    )
    result = joins.lookup_join(df, lookup_df, "key", broadcast_bytes, hot_keys=3)
    assert_same_rows(
        result,
        [(number, key, values_by_key.get(key)) for number, key in enumerate(keys)],
    )


@pytest.mark.parametrize(
    "keys",
    [[], [None] * 3, ["b", "", *[None] * 20, *["hot"] * 200, *map(str, range(300))]],
    ids=["empty", "only nulls", "many ranges"],
)
def test_sort_position_materializes_only_one_table(spark, many_tasks, keys):
    duplicated_rows = list(enumerate(keys)) * 2
    df = spark.createDataFrame(duplicated_rows, "number int, key string")
    shared_dir = Path(spark.conf.get(SHARED_DIR_CONFIG_KEY))
    nr_tables = len(list(shared_dir.iterdir()))
    result = with_sort_position(df, "key")
    sorted_keys = sorted(keys * 2, key=lambda key: (key is None, key or ""))
    assert_same_rows(
        result, [(n, key, sorted_keys.index(key) + 1) for n, key in duplicated_rows]
    )
    assert len(list(shared_dir.iterdir())) == nr_tables + 1


def test_deduplicates_within_batches_without_shuffle(spark, plan_of):
    key = F.when(F.col("id") % 1000 == 0, F.col("id"))
    deduped_df = deduplicate_within_arrow_batches(
        spark.range(0, 80_000, 1, 4).select(key.alias("key")), ["key"]
    )
    assert "Exchange" not in plan_of(deduped_df)
    keys = [row.key for row in deduped_df.collect()]
    assert set(keys) == {None, *range(0, 80_000, 1000)} and keys.count(None) <= 8


def test_intermediate_results_use_shared_dir(spark):
    assert new_shared_path(spark, "test").startswith(
        spark.conf.get(SHARED_DIR_CONFIG_KEY)
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_DIR_CONFIG_KEY):
        new_shared_path(SimpleNamespace(conf={}, sparkContext=context), "test")


@pytest.mark.parametrize(
    ("total_bytes", "widths"), [(0, []), (50, [1]), (70, [1, 9, 9])]
)
def test_selects_smallest_rows_within_total_byte_budget(spark, total_bytes, widths):
    df = spark.createDataFrame(
        [("x" * width,) for width in (9, 500, 1, 9)], "value string"
    )
    selected_rows = joins.select_smallest_rows(df, total_bytes).collect()
    assert sorted(len(row.value) for row in selected_rows) == widths


def test_lookup_join_handles_hot_key_row_too_large_to_broadcast(spark):
    df = spark.range(90).selectExpr("id", "if(id < 40, 0, id % 9) AS key")
    lookup_df = spark.range(7).selectExpr(
        "id AS key", "repeat('x', if(id = 0, 5000, 3)) AS value"
    )
    result = joins.lookup_join(
        df, lookup_df, "key", broadcast_bytes=0, hot_keys=4, hot_bytes=200
    )
    expected = df.join(lookup_df, "key", "left").select(result.columns)
    assert sorted(result.collect()) == sorted(expected.collect())
