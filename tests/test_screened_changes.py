"""Pre-filtered joins apply changes exactly, without shuffling full rows of the stored table."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, column, run_sql
from touchledger.definitions import sql_definition
from touchledger.operators import screening
from touchledger.operators.joins import anti_join
from touchledger.plans.queries import campaign_touchpoints_refresh
from touchledger.session import session_settings
from touchledger.sources.sinks import stage


@pytest.fixture(autouse=True)
def always_screened(monkeypatch):
    monkeypatch.setattr(screening, "MIN_SCREENED_ROWS", 1)


def test_bitmap_anti_join_does_not_shuffle_payload_columns(spark, capsys):
    key = F.nullif(F.col("id") % 7000, F.lit(3)).cast("string").alias("key")
    stored_df = stage(
        spark.range(0, 20_000, 1, 2).select(key, F.col("id").alias("load")), "rows"
    )
    excluded_keys_df = spark.range(0, 9000, 3).select(key)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = screening.bitmap_anti_join(stored_df, excluded_keys_df, ["key"])
        result_df.explain("formatted")
        assert_same_table(result_df, anti_join(stored_df, excluded_keys_df, ["key"]))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any("load" in columns for columns in shuffle_inputs)


def test_bloom_semi_join_matches_keys_of_narrower_type(spark):
    keys_df = spark.range(2, 4).select(F.col("id").cast("int"))
    assert column(
        screening.bloom_semi_join(spark.range(9), keys_df, ["id"]), "id", "id"
    ) == [2, 3]


def test_refreshed_touchpoints_match_sql_definition(spark, awkward_data):
    expected = run_sql(sql_definition("campaign_touchpoints_refresh"), awkward_data)
    assert_same_table(campaign_touchpoints_refresh(spark, str(awkward_data)), expected)
