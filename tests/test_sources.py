"""Tables survive being written, replaced and read back."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from depotflow.sources import scratch
from depotflow.sources.files import Journal
from depotflow.sources.folders import MissingTable, TableFolder
from depotflow.sources.schemas import Table
from depotflow.sources.versioned import DerivedTable, VersionedTable
from tests.awkward import EDGE_CASE_NAMES
from tests.support import assert_same_rows, day, make_df, to_value_map, write_tables

NOTES = Table("notes", "id int, text string, price decimal(18,2), due date")
LEDGER_SCHEMA = "month int, amount bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return TableFolder(spark, tmp_path)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path / "ledger"), LEDGER_SCHEMA, F.col("month")
    )


def test_csv_round_trip_preserves_special_characters(folder):
    texts = [
        None,
        *EDGE_CASE_NAMES,
        "\r",
        "\n",
        " ",
        "#hash",
        "end\\",
        '\\"',
        '""',
        "\ttab",
        "null",
    ]
    df = make_df(
        NOTES, [(n, text, n / 4 or None, day(n)) for n, text in enumerate(texts)]
    )
    reordered_df = df.select("text", "id", "due", "price").coalesce(1)
    assert_same_rows(
        folder.write_csv("notes", reordered_df).collect(), reordered_df.collect()
    )
    assert_same_rows(folder.read(NOTES).collect(), df.collect())


def test_empty_table_round_trip(folder):
    assert folder.write_csv("notes", make_df(NOTES, [])).collect() == []
    assert folder.write("dated", make_df(NOTES, []), by_month_of="due").collect() == []


def test_csv_read_rejects_missing_columns(folder, tmp_path):
    (tmp_path / "notes.csv").write_text("id,text,due\n1,a,2025-01-01\n")
    with pytest.raises(ValueError, match="price"):
        folder.read(NOTES)


def test_check_columns_rejects_missing_parquet_columns(folder, tmp_path):
    write_tables(tmp_path, {Table("notes", "id int, text string"): [(1, "a")]})
    with pytest.raises(ValueError, match="price"):
        folder.check_columns(NOTES)


def test_read_rejects_missing_and_partially_written_tables(folder, tmp_path):
    with pytest.raises(MissingTable):
        folder.read(NOTES)
    (tmp_path / "notes.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(OSError, match="being written"):
        folder.read(NOTES)


def test_write_partition_overwrites_only_target_partition(folder):
    def write_partition(offset, *ids):
        df = make_df(NOTES, [(n, "x", 1, day(offset)) for n in ids])
        folder.write_partition("notes", df, "due", day(offset))

    write_partition(0, 1, 2)
    write_partition(1, 3)
    write_partition(2, 4)
    write_partition(0, 5)
    write_partition(2)
    assert to_value_map(folder.read(NOTES), "id", "due") == {5: day(0), 3: day(1)}


def test_full_overwrite_drops_old_partitions_even_in_dynamic_mode(folder, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for offset in (0, 40):
        folder.write(
            "notes", make_df(NOTES, [(offset, "x", 1, day(offset))]), by_month_of="due"
        )
    assert to_value_map(folder.read(NOTES), "id", "due") == {40: day(40)}


def make_fake_session(master, **settings):
    """Return a fake session with no checkpoint directory and a list of paths passed to setCheckpointDir."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), recorded_dirs


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.ensure_checkpoint_dir(spark)
    paths = scratch.stage(spark.range(3), "numbers").inputFiles()
    assert paths and all(checkpoint_dir.removeprefix("file:") in path for path in paths)
    assert TableFolder.for_output(spark, None).path.startswith(checkpoint_dir)


def test_checkpoint_dir_is_required_on_a_cluster():
    session, recorded_dirs = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert (
        [scratch.ensure_checkpoint_dir(session)] == recorded_dirs == ["hdfs:///scratch"]
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.ensure_checkpoint_dir(make_fake_session("yarn")[0])


def test_checkpoint_dir_is_optional_in_local_mode():
    session, recorded_dirs = make_fake_session("local[8]")
    assert [scratch.ensure_checkpoint_dir(session)] == recorded_dirs and Path(
        recorded_dirs[0]
    ).is_dir()


def test_checkpoint_log_rejects_concurrent_writer(spark, tmp_path):
    first = Journal(spark, str(tmp_path))
    second = Journal(spark, str(tmp_path))
    first.commit({"done": 1})
    with pytest.raises(OSError, match="another job"):
        second.commit({"done": 2})
    assert Journal(spark, str(tmp_path)).state == {"done": 1}


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(open_table):
    table = open_table()
    table.replace(0, make_df(LEDGER_SCHEMA, [(1, 10), (2, 20)]))
    january_files = table.read(["1"]).inputFiles()
    for _ in range(2):
        table.merge(
            1, make_df(LEDGER_SCHEMA, [(2, 5)]), lambda old, new: old.unionByName(new)
        )

    reopened = open_table()
    assert_same_rows(reopened.read().collect(), [(1, 10), (2, 20), (2, 5)])
    assert reopened.read(["1"]).inputFiles() == january_files
    assert [Path(p).parts[-2:] for p in reopened.superseded_folders()] == [
        ("batch-0", "part=2")
    ]


def test_uncommitted_batch_is_not_visible_to_readers(open_table, monkeypatch):
    table = open_table()
    table.replace(0, make_df(LEDGER_SCHEMA, [(1, 10)]))

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "commit", fail_commit)
        table.replace(1, make_df(LEDGER_SCHEMA, [(1, 99), (3, 99)]))
    assert_same_rows(open_table().read().collect(), [(1, 10)])

    open_table().replace(1, make_df(LEDGER_SCHEMA, [(2, 20)]), ["2"])
    assert_same_rows(open_table().read().collect(), [(1, 10), (2, 20)])


def test_derived_table_refreshes_incrementally_across_multiple_batches(
    open_table, tmp_path
):
    source = open_table()
    monthly_totals = DerivedTable(
        str(tmp_path / "sums"),
        source,
        lambda df: df.groupBy("month").agg(F.sum("amount").alias("total")),
    )
    source.replace(0, make_df(LEDGER_SCHEMA, [(1, 1), (1, 2), (2, 4), (3, 8)]))
    monthly_totals.catch_up()
    source.replace(1, make_df(LEDGER_SCHEMA, []), ["2"])
    source.replace(2, make_df(LEDGER_SCHEMA, [(3, 9)]), ["3"])
    monthly_totals.catch_up()
    assert to_value_map(monthly_totals.read(), "month", "total") == {1: 3, 3: 9}
    assert monthly_totals.versions["1"] == 0
