from datetime import datetime
from decimal import Decimal

import pytest

from icelane import cli
from icelane.duckdb_sql import load_duckdb_sql
from icelane.plans.dashboard.published import register_datasets
from icelane.sources.catalog import CORRIDOR_METRICS, ICE_EXTENT
from icelane.sources.database import Database
from icelane.sources.store import Store
from tests.support import assert_matches_sql


@pytest.fixture
def icelane(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_downstream_commands_need_only_the_store_after_load(
    spark, icelane, small_sample, tmp_path
):
    store_args = ("--store", tmp_path / "store")
    run_time_args = ("--run-time", "2025-04-01")
    assert "route_economics" in icelane(
        "load", "--input", small_sample, *store_args, *run_time_args
    )
    icelane("compact", *store_args)
    icelane("score", *store_args, *run_time_args)
    icelane(
        "sql",
        "SELECT * EXCEPT (metric_id) FROM v_dashboard_main",
        *store_args,
        "--output",
        tmp_path / "view",
    )
    dashboard_df = spark.read.parquet(str(tmp_path / "view"))
    assert_matches_sql(dashboard_df, small_sample, load_duckdb_sql("raw_to_dashboard"))

    assert "key_findings" in icelane(
        "analyse", *store_args, "--output", tmp_path / "charts"
    )
    assert "corridor_metrics/00000001-full" in icelane("superseded", *store_args)
    database = Database("jdbc:derby:memory:dashboards;create=true")
    icelane("publish", *store_args, "--jdbc-url", database.url)
    assert (
        database.read(spark, "v_dashboard_main", "year").count() == dashboard_df.count()
    )
    assert database.count(spark, "corridor_metrics") > dashboard_df.count()

    icelane("publish", *store_args)
    reader_session = spark.newSession()
    assert len(register_datasets(reader_session, tmp_path / "store")) == 3
    assert reader_session.table("v_dashboard_main").count() == dashboard_df.count()


def test_refresh_and_score_over_jdbc_without_file_store(spark, icelane, tables):
    database = Database("jdbc:derby:memory:scored;create=true")
    source_dir = tables(corridors=[{"corridor_id": 1}])
    icelane("refresh", "--input", source_dir, "--jdbc-url", database.url)
    icelane("score", "--jdbc-url", database.url, "--years", "2024-2025")
    scores_df = database.read(spark, "corridor_metrics", "year").select(
        "year", "potential"
    )
    assert sorted(scores_df.collect()) == [
        (year, Decimal("0.5")) for year in range(2014, 2026)
    ]


def test_refresh_from_landing_csv_with_custom_years_and_weights(
    spark, icelane, tables, tmp_path
):
    csv_path = tmp_path / "landing" / "basin" / "N_09_extent_v4.0.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("year,extent\n2030,5\n2031,4\n")
    source_dir = tables(corridors=[{"corridor_id": 1, "region": "basin"}])
    path_args = (
        "--input",
        source_dir,
        "--store",
        tmp_path / "store",
        "--ice-folder",
        tmp_path / "landing",
    )
    icelane(
        "refresh",
        *path_args,
        "--years",
        "2030-2031",
        "--weights",
        "1,0,0,0",
        "--run-time",
        "2032-01-01",
    )
    snapshot = Store(spark, tmp_path / "store").snapshot([ICE_EXTENT, CORRIDOR_METRICS])
    assert {row.loaded_at for row in snapshot["ice_extent"].collect()} == {
        datetime(2032, 1, 1)
    }
    assert dict(snapshot["corridor_metrics"].select("year", "potential").collect()) == {
        2030: 0,
        2031: Decimal(1),
    }


def test_refresh_scores_only_corridors_from_current_input(
    spark, icelane, tables, tmp_path
):
    icelane(
        "setup", "--input", tables(corridors=[{"corridor_id": 1}]), "--store", tmp_path
    )
    icelane(
        "refresh",
        "--input",
        tables(corridors=[{"corridor_id": 2}]),
        "--store",
        tmp_path,
    )
    scores_df = Store(spark, tmp_path).table(CORRIDOR_METRICS).read()
    assert {row.corridor_id for row in scores_df.collect()} == {2}


def test_repair_migrates_legacy_metrics_schema_first(spark, icelane, tmp_path):
    table = Store(spark, tmp_path).table(CORRIDOR_METRICS)
    table.replace(
        spark.range(2).selectExpr(
            "id AS metric_id", "1L AS corridor_id", "2020 AS year"
        )
    )
    icelane("repair", "--store", tmp_path)
    assert [(row.metric_id, row.w_ice) for row in table.read().collect()] == [
        (1, Decimal("0.3"))
    ]


def test_csv_report_does_not_overwrite_existing_output(
    spark, icelane, small_sample, tmp_path
):
    command = (
        "report",
        "ice_profile",
        "--input",
        small_sample,
        "--format",
        "csv",
        "--output",
        tmp_path / "out",
    )
    icelane(*command)
    assert spark.read.csv(str(tmp_path / "out"), header=True).columns[:2] == [
        "region",
        "n_rows",
    ]
    with pytest.raises(Exception, match="already exists"):
        icelane(*command)


def test_stream_processes_available_data_and_stops(icelane, small_sample, tmp_path):
    assert "deliveries" in icelane(
        "stream", "feed-health", "--input", small_sample, "--store", tmp_path
    )


@pytest.mark.parametrize(
    "words",
    [
        "report ice_profile",
        "score --input i",
        "score --store s --weights 1,2",
        "score --store s --weights 0.3334,0.3333,0.3333,0",
        "score --store s --years 2024-2014",
    ],
)
def test_rejects_invalid_arguments(icelane, words):
    with pytest.raises(SystemExit):
        icelane(*words.split())
