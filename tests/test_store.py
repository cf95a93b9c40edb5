from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from icelane.functions.literals import create_seed_table
from icelane.sources import filesystem
from icelane.sources import store as store_module
from icelane.sources.catalog import INT
from icelane.sources.csv_files import read_csv, write_csv
from icelane.sources.database import Database
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.sources.tables import MissingTableError
from tests.support import assert_same_rows

KEY_VALUE_SPEC = TableSpec(
    "pairs", (Field("k", INT), Field("v", INT, between=(0, 99))), key=("k",)
)


@pytest.fixture
def table(spark, tmp_path):
    return Store(spark, tmp_path).table(KEY_VALUE_SPEC)


@pytest.fixture
def pairs(spark):
    return lambda values: create_seed_table(
        spark, ({"k": k, "v": v} for k, v in values.items()), KEY_VALUE_SPEC.schema
    )


def test_reading_missing_table_raises(table):
    with pytest.raises(MissingTableError):
        table.read()
    assert table.read_or_empty().count() == 0


def test_failed_write_preserves_existing_rows(spark, table, pairs):
    table.replace(pairs({1: 1}))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "int(id) AS k", "IF(id = 7, raise_error('power cut'), 0) AS v"
    )
    with pytest.raises(Exception, match="power cut"):
        table.replace(failing_df)
    assert dict(table.read().collect()) == {1: 1}
    table.replace(pairs({2: 2}))
    assert dict(table.read().collect()) == {2: 2}


def test_read_ignores_files_without_commit_marker(table, pairs):
    table.replace(pairs({1: 1}))
    no_marker_writer = pairs({2: 2}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{table.location}/00000002-full")
    assert dict(table.read().collect()) == {1: 1}


def test_read_snapshot_is_isolated_from_later_writes(table, pairs):
    table.replace(pairs({1: 1}))
    snapshot_df = table.read()
    table.replace(table.read().withColumn("v", F.lit(2)))
    assert dict(snapshot_df.collect()) == {1: 1}
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "00000001-full"
    ]


def test_add_upserts_rows_and_skips_replayed_batch(table, pairs, monkeypatch):
    monkeypatch.setattr(store_module, "MIN_ADDITIONS_TO_COMPACT", 3)
    table.add(pairs({1: 0, 2: 0, None: 0}), batch_id=0)
    table.add(pairs({2: 1, None: 1}), batch_id=1)
    table.add(pairs({None: None, 3: 2}), batch_id=2)
    expected = [(1, 0), (2, 1), (3, 2), (None, None)]
    assert table.has_additions()
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(
        table.read(pairs({1: 0, 3: 0}).select("k")).collect(), [(1, 0), (3, 2)]
    )

    table.add(pairs({4: 3}), batch_id=3)
    table.add(pairs({9: 9}), batch_id=3)
    assert not table.has_additions()
    assert_same_rows(table.read().collect(), [*expected, (4, 3)])


def test_add_rejects_stale_batch_id_after_checkpoint_loss(table, pairs):
    table.add(pairs({1: 1}), batch_id=5)
    with pytest.raises(ValueError, match="checkpoint"):
        table.add(pairs({1: 1}), batch_id=0)


def test_compaction_removes_dependency_on_initial_table(spark, tmp_path, table, pairs):
    seeded_table = Store(spark, tmp_path, {"pairs": pairs({1: 1})}).table(
        KEY_VALUE_SPEC
    )
    seeded_table.add(pairs({2: 2}))
    assert not table.stands_alone()
    seeded_table.compact()
    assert dict(table.read().collect()) == {1: 1, 2: 2}


def test_working_folders_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first_dir, second_dir = (
        filesystem.new_working_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'say "x", y',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
        "#1",
        "ø→",
    ]
    df = create_seed_table(
        spark,
        ({"text": t, "x": t and 1 / 3 or None} for t in texts),
        "text string, x double",
    )
    for _ in range(2):
        write_csv(df, tmp_path / "export")
    assert_same_rows(
        read_csv(spark, tmp_path / "export", df.schema).collect(), df.collect()
    )


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.tex").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), tmp_path)
    assert (tmp_path / "thesis.tex").exists()


def test_database_replace_overwrites_without_duplicates(spark, pairs):
    database = Database("jdbc:derby:memory:pairs;create=true")
    database.replace("pairs", pairs({1: 1, 2: 2}))
    database.replace("pairs", pairs({2: 3, 50: None, None: 4}))
    assert dict(database.read(spark, "pairs", "k").collect()) == {
        2: 3,
        50: None,
        None: 4,
    }


def test_database_write_retries_after_duplicate_task_commit(spark, pairs, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice_on_first_call(writer, mode):
        monkeypatch.setattr(DataFrameWriter, "save", original_save)
        original_save(writer, mode=mode)
        original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    database = Database("jdbc:derby:memory:retried;create=true")
    database.replace("pairs", pairs({1: 1, 2: 2}))
    assert database.count(spark, "pairs") == 2


def test_failed_database_write_preserves_rows_and_drops_staging_table(spark):
    database = Database("jdbc:derby:memory:failing;create=true")

    def make_notes_df(note_expr):
        return spark.range(8).selectExpr(
            "id", f"IF(id = 7, {note_expr}, 'new') AS note"
        )

    database.replace(
        "notes", spark.range(1).selectExpr("id", "'old' AS note"), ["note"]
    )
    for note_expr, error in (
        ("raise_error('power cut')", "power cut"),
        ("space(9999) || 'x'", "trunc"),
    ):
        with pytest.raises(Exception, match=error):
            database.replace("notes", make_notes_df(note_expr))
        assert database.read(spark, "notes", "id").collect() == [(0, "old")]
    assert not database.has(spark, "notes_%")
