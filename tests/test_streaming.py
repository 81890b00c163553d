"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_same_table,
    column,
    make_df,
    make_impressions_with_ids,
    run_sql,
)
from touchledger.catalog import get_topic_queries
from touchledger.definitions import sql_definition
from touchledger.session import session_settings
from touchledger.sources.revised import UpsertTable
from touchledger.sources.sinks import write_table
from touchledger.sources.tables import stream_input
from touchledger.streaming import runtime
from touchledger.streaming.monitor import monitor_quality
from touchledger.streaming.orders import BucketedUserStore
from touchledger.streaming.queries import stream_order_last_click, stream_raw_to_silver

STREAMING_QUERIES = get_topic_queries("streaming")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def write_micro_batch(data_dir, batch_index: int) -> None:
    """Write a third of each table, with out-of-order rows and duplicates spread across batches."""
    for name, rows in generate_edge_case_tables(seed=2, size=300).items():
        add_parquet_file(data_dir, name, rows[batch_index::3])


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_restarts_and_batch_replay_are_idempotent(spark, tmp_path, monkeypatch, name):
    data_dir = tmp_path / "data"
    original_append = UpsertTable.append
    monkeypatch.setattr(runtime, "COMPACT_EVERY", 2)

    def run_stream():
        return STREAMING_QUERIES[name](spark, str(data_dir), str(tmp_path / "stream"))

    def fail_before_commit(table, changes):
        original_append(table, changes)
        raise RuntimeError("made-up crash")

    write_micro_batch(data_dir, 0)
    run_stream()
    write_micro_batch(data_dir, 1)
    if name != "stream_raw_to_silver":
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(UpsertTable, "append", fail_before_commit)
            run_stream()
    run_stream()
    write_micro_batch(data_dir, 2)

    assert_same_table(run_stream(), run_sql(sql_definition(name), data_dir))


@pytest.mark.parametrize(
    "name", [name for name in STREAMING_QUERIES if name != "stream_raw_to_silver"]
)
def test_overwritten_bronze_table_is_streamed_once(spark, tmp_path, name):
    tables = generate_edge_case_tables(seed=2, size=100)
    add_parquet_file(tmp_path, "conversion_orders", tables["conversion_orders"])
    for rows in (tables["impressions"][:10], tables["impressions"]):
        write_table(
            make_df(spark, "impressions", rows), str(tmp_path / "impressions.parquet")
        )
    expected = run_sql(sql_definition(name), tmp_path)
    assert expected.num_rows > 0
    assert_same_table(STREAMING_QUERIES[name](spark, str(tmp_path)), expected)


def test_malformed_lines_are_quarantined_exactly_once(spark, awkward_data, tmp_path):
    for _ in range(2):
        stream_raw_to_silver(spark, str(awkward_data), str(tmp_path))
    rejects_sql = (
        f"select * exclude line_no from ({sql_definition('raw_line_rejects')})"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_table(quarantine_df, run_sql(rejects_sql, awkward_data))


def test_late_arriving_click_updates_order_match(spark, tmp_path):
    data_dir = tmp_path / "data"
    simultaneous_click, earlier_click = make_impressions_with_ids(
        {"click": 1, "timestamp": ts} for ts in (100, 40)
    )
    order = {"conversion_id": "o", "uid": "u", "order_timestamp": 100, "revenue": 5.0}
    add_parquet_file(data_dir, "conversion_orders", [order, order])

    def ingest_and_get_delays(click):
        add_parquet_file(data_dir, "impressions", [click])
        matched_df = stream_order_last_click(
            spark, str(data_dir), str(tmp_path / "stream")
        )
        return column(matched_df, "delay_seconds")

    assert ingest_and_get_delays(simultaneous_click) == [None]
    assert ingest_and_get_delays(earlier_click) == [60]


def test_small_late_batch_reads_fraction_of_user_stores(spark, tmp_path, monkeypatch):
    users = list(map(str, range(400)))
    original_read = BucketedUserStore.read
    row_counts = []
    *clicks, late_click = make_impressions_with_ids(
        {"uid": uid, "click": 1} for uid in [*users, "7"]
    )
    orders = [
        {"conversion_id": uid, "uid": uid, "order_timestamp": 100} for uid in users
    ]
    add_parquet_file(tmp_path, "conversion_orders", orders)
    add_parquet_file(tmp_path, "impressions", clicks)
    stream_order_last_click(spark, str(tmp_path), str(tmp_path / "stream"))

    def read_and_count(*args):
        row_counts.append((df := original_read(*args)).count())
        return df

    monkeypatch.setattr(BucketedUserStore, "read", read_and_count)
    add_parquet_file(tmp_path, "impressions", [{**late_click, "timestamp": 99}])
    matched_df = stream_order_last_click(spark, str(tmp_path), str(tmp_path / "stream"))
    assert column(matched_df.where("delay_seconds = 1"), "uid") == ["7"]
    assert len(row_counts) == 2 and max(row_counts) < len(users) / 4


def test_running_stream_is_readable_between_batches(spark, tmp_path):
    add_parquet_file(
        tmp_path, "impressions", make_impressions_with_ids([{"timestamp": 2_000_000}])
    )
    bronze_df = stream_input(spark, str(tmp_path), "impressions", bytes_per_batch=1)
    destination = runtime.Destination(str(tmp_path / "stream"), "100 milliseconds")
    stream = monitor_quality(bronze_df, destination)
    try:
        stream.queries[0].processAllAvailable()
        assert column(stream.read(), "meets_expectations") == [True]
        add_parquet_file(
            tmp_path,
            "impressions",
            make_impressions_with_ids([{"timestamp": 0, "uid": None}]),
        )
        stream.queries[0].processAllAvailable()
        assert column(stream.read(), "meets_expectations", "hour_start") == [
            False,
            True,
        ]
    finally:
        stream.stop()
