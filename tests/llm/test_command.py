"""Tests for the command-line interface of the corpus operators."""

from panewise.llm import queries
from panewise.llm.__main__ import QUERIES
from panewise.llm.command import run_command


def test_named_query_uses_key_from_conf(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    key_conf = f"{queries.KEY_SETTING}=made up for the test"
    run_command([queries.pseudonymised_texts], "", [data_dir, f"{tmp_path}/public"])
    try:
        run_command(
            QUERIES,
            "",
            ["pseudonymised_texts", data_dir, f"{tmp_path}/own", "--conf", key_conf],
        )
    finally:
        spark.conf.unset(queries.KEY_SETTING)
    default_key_df, custom_key_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("public", "own")
    )
    assert (
        custom_key_df.exceptAll(default_key_df).count()
        == custom_key_df.filter("n_replaced > 0").count()
        > 0
    )
