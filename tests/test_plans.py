"""Tests for building and resuming the ETL pipeline, corrections, the summary report and the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.awkward import HEADER
from tests.support import (
    add_parquet_file,
    assert_same_table,
    column,
    make_impression,
    make_log_line,
    records,
    run_sql,
    write_files,
)
from touchledger import catalog, cli
from touchledger.definitions import sql_definition
from touchledger.plans import corrections, etl
from touchledger.plans.queries import eda_summary_report
from touchledger.plans.warehouse import GOLD_LAYERS, GoldLayer, Warehouse
from touchledger.sources.sinks import read_table
from touchledger.sources.tables import read_input

LAYERS = ("bronze", "silver", "user_journeys", "campaign_touchpoints")


@pytest.fixture
def source(tmp_path):
    lines = [
        make_log_line(uid="a", conversion=1, conversion_id="7", attribution=1, cpo=-1),
        make_log_line(
            uid="a", campaign="B", timestamp=50_000, conversion=1, conversion_id="7"
        ),
        make_log_line(uid=None),
        make_log_line(uid="b", cost=-1),
        "a made-up malformed line",
    ]
    return write_files(tmp_path / "raw", {"day_0/log.tsv": [HEADER, *lines]})


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "warehouse")


class TestBuild:
    def test_rerun_overwrites_previous_output(self, spark, source, output):
        initial_totals = records(
            etl.control_totals(etl.run_etl(spark, source, output).warehouse)
        )
        run = etl.run_etl(spark, source, output)
        assert records(etl.control_totals(run.warehouse)) == initial_totals
        assert list(initial_totals[0].values())[-7:] == [0.5, 3, 3.0, 2, 1, 3, 1]
        assert run.rebuilt == LAYERS
        assert [pq.read_table(run.locations[layer]).num_rows for layer in LAYERS] == [
            4,
            3,
            2,
            3,
        ]
        assert run.ingestion == {
            "source": source,
            "logs": [f"file:{source}/day_0/log.tsv"],
            "rows": 4,
            "malformed_lines": 1,
            "deliveries_without_log": [],
        }

        saved_report = json.loads(Path(run.locations["quality_report"]).read_text())
        assert {**saved_report, "attributed_share": 0.5} == run.report
        assert list(saved_report.values()) == [
            1,
            1,
            1,
            4,
            2,
            2,
            2,
            1,
            1,
            0,
            50_000,
            50_000,
        ]

    def test_resume_recovers_from_failed_write(
        self, spark, source, output, monkeypatch
    ):
        failing_layer = GoldLayer(
            ("uid",), lambda silver_df: silver_df.where(F.raise_error("crash").isNull())
        )
        with monkeypatch.context() as patch, pytest.raises(
            SparkRuntimeException, match="crash"
        ):
            patch.setitem(GOLD_LAYERS, "user_journeys", failing_layer)
            etl.run_etl(spark, source, output)
        mtimes = {
            path: path.stat().st_mtime_ns for path in Path(output).glob("[bs]*/**/*")
        }

        run = etl.resume_etl(spark, output)

        assert run.rebuilt == ("user_journeys",)
        assert {path: path.stat().st_mtime_ns for path in mtimes} == mtimes
        assert column(etl.reconcile(run), "impressions_covered") == [4, 3, 3, 3]
        assert etl.resume_etl(spark, output).rebuilt == ()

    def test_rebuilds_corrupt_and_stale_layers(self, spark, source, output):
        warehouse = etl.run_etl(spark, source, output).warehouse
        # Simulate corruption by deleting one of the table's data files.
        next(Path(warehouse.path("user_journeys")).glob("*.parquet")).unlink()
        assert etl.build_layers(warehouse) == ("user_journeys",)

        assert etl.build_layers(warehouse, gold=(), bucketing="floor") == ("silver",)
        assert etl.build_layers(warehouse, bucketing="floor") == LAYERS[2:]

    def test_report_write_failure_does_not_block_layers(self, spark, source, output):
        warehouse = Warehouse(spark, output)
        Path(warehouse.report_path).mkdir(parents=True)
        with pytest.raises(Py4JJavaError):
            etl.run_etl(spark, source, output, gold=())
        assert warehouse.read("silver").count() == 3

    def test_resume_requires_complete_bronze_layer(self, spark, output):
        with pytest.raises(FileNotFoundError):
            etl.resume_etl(spark, output)


class TestCorrections:
    @pytest.fixture
    def warehouse(self, spark, awkward, output):
        warehouse = Warehouse(spark, output)
        warehouse.store("silver", awkward.silver)
        return warehouse

    @pytest.fixture
    def updates(self, spark, awkward_data):
        return read_input(spark, str(awkward_data), "impression_updates")

    def test_upsert_is_idempotent_and_order_independent(
        self, warehouse, updates, awkward_data
    ):
        silver_table = warehouse.table("silver")
        corrections.merge_updates(silver_table, updates.where("batch_no = 3"))
        silver_table.compact()
        for batch_filter in (
            "batch_no = 1 and click = 1",
            "batch_no = 1",
            "batch_no >= 2",
        ):
            corrections.merge_updates(silver_table, updates.where(batch_filter))
        expected = run_sql(sql_definition("silver_upsert"), awkward_data)
        assert_same_table(silver_table.read_with_revision(), expected)

    def test_incremental_refresh_matches_rebuild_and_skips_unaffected_users(
        self, warehouse, updates, awkward
    ):
        gold_layers = ("user_journeys", "journey_segments")
        for layer in gold_layers:
            warehouse.store(layer, GOLD_LAYERS[layer].build(warehouse.read("silver")))
        corrections.merge_updates(warehouse.table("silver"), updates)
        corrections.refresh_gold(warehouse, updates, gold_layers[:1])
        corrections.refresh_gold(warehouse, updates, gold_layers)

        for layer in gold_layers:
            rebuilt_df = GOLD_LAYERS[layer].build(warehouse.read("silver"))
            assert_same_table(warehouse.read(layer), rebuilt_df)
        updated_ids = set(column(updates, "impression_id"))
        original_uids = {
            row["uid"] for row in awkward.rows if row["impression_id"] in updated_ids
        }
        journeys_df = warehouse.table("user_journeys").read_with_revision()
        rewritten_uids = set(column(journeys_df.where("revision is not null"), "uid"))
        assert rewritten_uids <= original_uids | set(column(updates, "uid"))
        assert 0 < len(rewritten_uids) < journeys_df.count()


class TestResumingAfterCorrections:
    @pytest.fixture
    def warehouse(self, spark, source, output):
        return etl.run_etl(spark, source, output, bucketing="floor").warehouse

    @pytest.fixture
    def updates(self, tmp_path):
        late_record = make_impression(
            update_id=1, batch_no=1, impression_id=9, timestamp=50_000, cost=5.0
        )
        add_parquet_file(tmp_path, "impression_updates", [late_record])
        return str(tmp_path / "impression_updates.parquet")

    def test_reuses_time_bucketing_from_original_build(
        self, spark, warehouse, updates, output
    ):
        cli.main(["correct", updates, output])
        assert etl.resume_etl(spark, output).rebuilt == ()
        with pytest.raises(SystemExit, match="would drop its corrections"):
            cli.main(["resume", output, "--bucketing", "nearest"])
        for layer in ("silver", "campaign_touchpoints"):
            stored_df = spark.read.parquet(warehouse.path(layer))
            assert column(stored_df, "day_number", "impression_id") == [0, 0, 0, 0]

    def test_recovers_from_interruption_between_merge_and_refresh(
        self, spark, warehouse, updates, output
    ):
        corrections.merge_updates(
            warehouse.table("silver"), spark.read.parquet(updates), "floor"
        )
        run = etl.resume_etl(spark, output)
        assert run.rebuilt == LAYERS[2:]
        assert column(etl.reconcile(run), "total_cost")[1:] == [8.0] * 3
        assert pq.read_table(run.locations["silver"]).num_rows == 4


def test_writes_summary_as_single_nested_json_document(spark, sample_data, tmp_path):
    path = tmp_path / "summary.json"
    path.write_text("an earlier summary")
    metrics_df = eda_summary_report(spark, str(sample_data / "sf0.01"), str(path))
    document = json.loads(path.read_text())
    assert len(document) == 7
    for row in records(metrics_df):
        section = document[row["section"]]
        section = section[row["campaign_rank"] - 1] if row["campaign_rank"] else section
        assert row["metric_value"] == (
            section[row["metric"]] if isinstance(section, dict) else section
        )


class TestCommandLine:
    def test_build_correct_and_query(self, spark, source, output, tmp_path, capsys):
        cli.main(["build", source, output, "--gold", "user_journeys"])
        assert json.loads(capsys.readouterr().out)["rebuilt"] == list(LAYERS[:3])

        update = make_impression(update_id=1, batch_no=1, impression_id=3, uid="c")
        add_parquet_file(tmp_path, "impression_updates", [update])
        updates_path = str(tmp_path / "impression_updates.parquet")
        cli.main(
            ["correct", updates_path, output, "--compact", "--gold", "user_journeys"]
        )
        cli.main(["resume", output, "--analyses"])
        summary_path, leaderboard_path, sample_path = json.loads(
            capsys.readouterr().out
        )["analyses"]
        assert (
            json.loads(Path(summary_path).read_text())["dataset_overview"][
                "unique_users"
            ]
            == 2
        )
        assert [
            pq.read_table(path).num_rows for path in (leaderboard_path, sample_path)
        ] == [0, 1]
        warehouse = Warehouse(spark, output)
        assert column(warehouse.read("user_journeys"), "uid", "uid") == ["a", "c"]
        assert column(warehouse.read("campaign_touchpoints"), "uid", "uid") == [
            "a",
            "a",
            "c",
        ]

        result_path = tmp_path / "days"
        cli.main(
            [
                "query",
                "daily_performance",
                f"{output}/bronze",
                "--output",
                str(result_path),
            ]
        )
        assert column(
            read_table(spark, str(result_path)), "impressions", "day_number"
        ) == [2, 1]

    def test_nonexistent_path_exits_with_clear_message(self, spark, output):
        with pytest.raises(SystemExit, match="nowhere does not exist"):
            cli.main(["build", "nowhere", output])

    def test_lists_all_queries_with_descriptions(self, capsys):
        cli.main(["list"])
        entries = [
            line.split()
            for line in capsys.readouterr().out.splitlines()
            if line[0] == " "
        ]
        assert [words[0] for words in entries] == list(catalog.all_queries())
        assert all(len(words) > 4 for words in entries)
