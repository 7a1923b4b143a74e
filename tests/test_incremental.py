"""Streams and merges give the batch result however their input is split or they are stopped."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from depotflow import statements
from depotflow.plans import merging
from depotflow.sources import schemas
from depotflow.sources.deliveries import Deliveries
from depotflow.sources.files import Journal
from depotflow.sources.folders import TableFolder
from depotflow.sources.versioned import VersionedTable
from depotflow.streaming import demand_feed, order_changes, stock_counts
from depotflow.streaming.runner import Pace
from tests.awkward import days_ago
from tests.support import (
    assert_matches_statement,
    day,
    to_value_map,
    run_sql,
    write_tables,
)

# Each stream, and the table whose files it reads.
STREAMS = {
    demand_feed.stream_demand_upsert: schemas.DAILY_DEMAND,
    demand_feed.stream_daily_warehouse_demand: schemas.DAILY_DEMAND,
    demand_feed.stream_feed_quality: schemas.DAILY_DEMAND,
    stock_counts.stream_reorder_alerts: schemas.STOCK_COUNTS,
    order_changes.stream_supplier_otd: schemas.PO_UPDATES,
}


def read_table_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table.name}.parquet").to_pylist()


@pytest.fixture
def files_read(monkeypatch):
    """The files of every read of a versioned table."""
    read, paths = VersionedTable.read, []

    def recording(table, partitions=None):
        rows = read(table, partitions)
        paths.extend(rows.inputFiles())
        return rows

    monkeypatch.setattr(VersionedTable, "read", recording)
    return paths


def get_partitions_from_paths(paths, table):
    return {
        Path(path).parent.name.removeprefix("part=")
        for path in paths
        if f"/{table}/" in path
    }


@contextmanager
def stopped_after_commits(count):
    """Expect the body to be stopped just after its ``count``-th journal entry."""
    commit, made = Journal.commit, []

    def commit_then_stop(journal, state):
        commit(journal, state)
        made.append(state)
        if len(made) == count:
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Journal, "commit", commit_then_stop)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="by the test"
        ):
            yield


@pytest.mark.parametrize("stream", STREAMS)
def test_a_stream_takes_shuffled_files_across_runs_and_a_stop(
    spark, awkward_dir, tmp_path, stream
):
    table = STREAMS[stream]
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    rows = read_table_rows(awkward_dir, table)
    Random(5).shuffle(rows)

    def run():
        return stream(spark, [inbox, awkward_dir], output, pace=Pace(files_per_batch=1))

    write_tables(inbox, {table: rows[0::3]}, part="first")
    run()
    write_tables(inbox, {table: rows[1::3]}, part="second")
    write_tables(inbox, {table: rows[2::3]}, part="third")
    # The batch is then in the stored table, but Spark does not know it and will send it again.
    with stopped_after_commits(1):
        run()
    assert_matches_statement(run(), stream.__name__, awkward_dir)


def test_a_later_demand_merge_takes_what_has_arrived_since(
    spark, awkward_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    rows = read_table_rows(awkward_dir, schemas.DAILY_DEMAND)
    for is_late in (False, True):
        part = [
            row for row in rows if (row["received_at"].date() > days_ago(5)) == is_late
        ]
        write_tables(inbox, {schemas.DAILY_DEMAND: part}, part=f"late-{is_late}")
        log = merging.demand_incremental_merge(
            spark, [inbox, awkward_dir], output, boundaries=[]
        )

    first, second = log.collect()
    assert first.rows_read + second.rows_read == len(rows)
    totals = (
        f"SELECT count(*), sum(demand_units) FROM ({statements.load('latest_demand')})"
    )
    assert [second[-2:]] == run_sql(awkward_dir, totals).fetchall()


def test_a_replaced_file_leaves_its_delivery_and_waits_for_the_next(
    spark, awkward_dir, tmp_path
):
    inbox = TableFolder(spark, tmp_path / "inbox")
    table = schemas.DAILY_DEMAND
    rows = read_table_rows(awkward_dir, table)
    journal = str(tmp_path / "_taken")
    write_tables(tmp_path / "inbox", {table: rows[:3]}, part="steady")
    write_tables(tmp_path / "inbox", {table: rows[3:5]}, part="resent")
    first = Deliveries(inbox, table, journal)
    assert first.latest is None
    first.take(first.waiting(), {"night": 1})
    assert (first.latest_rows().count(), first.waiting()) == (5, [])

    write_tables(tmp_path / "inbox", {table: rows[3:50]}, part="resent")
    second = Deliveries(inbox, table, journal)
    assert (second.latest, second.latest_rows().count()) == ({"night": 1}, 3)
    assert second.read(second.waiting()).count() == 47
    with pytest.raises(ValueError, match="at least one file"):
        Deliveries(inbox, table, journal, max_files=0)


def test_a_one_day_batch_rewrites_only_that_day(spark, awkward_dir, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    stamp = datetime(2025, 9, 29)
    deliveries = {
        "first": [
            (n, days_ago(n // 2), f"K{n % 2}", "W1", 1, 1, stamp) for n in range(6)
        ],
        "correction": [(9, days_ago(1), "K0", "W1", 5, 1, stamp)],
    }
    for name, part in deliveries.items():
        write_tables(inbox, {schemas.DAILY_DEMAND: part}, part=name)
        live = demand_feed.stream_demand_upsert(spark, [inbox, awkward_dir], output)
    assert to_value_map(live, "demand_id", "demand_units") == {
        0: 1,
        1: 1,
        9: 5,
        3: 1,
        4: 1,
        5: 1,
    }
    versions = TableFolder(spark, output).versioned(schemas.LIVE_DEMAND).versions
    assert versions == {str(days_ago(0)): 1, str(days_ago(1)): 2, str(days_ago(2)): 1}


def test_the_scorecard_reads_only_the_months_that_changed(
    spark, awkward_dir, tmp_path, files_read
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    placed = [
        ("P1", "A", "W", "V0", day(0), day(9), 1),
        ("P2", "A", "W", "V0", day(31), None, 1),
    ]
    delivery = (
        1,
        "P2",
        "upsert",
        datetime(2025, 4, 1),
        "A",
        "W",
        "V0",
        day(31),
        day(33),
        1,
        None,
    )
    write_tables(
        inbox, {schemas.PURCHASE_ORDERS: placed, schemas.PO_UPDATES: []}, part="first"
    )
    order_changes.stream_supplier_otd(spark, [inbox, awkward_dir], output)

    files_read.clear()
    write_tables(inbox, {schemas.PO_UPDATES: [delivery]}, part="second")
    scores = order_changes.stream_supplier_otd(spark, [inbox, awkward_dir], output)
    assert scores.collect() == [("V0", 0, 0, 2, 1, 5.5, 0.5)]
    assert get_partitions_from_paths(files_read, "order_book") == {"2025-02-01"}


def test_alerts_carry_on_from_recent_counts_and_admit_new_nodes(
    spark, awkward_dir, tmp_path, files_read
):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "out")
    stamp = datetime(2025, 9, 29)

    def run(name, sold, counted):
        feed = [(n, days_ago(n), sku, "W1", units, 1, stamp) for n, sku, units in sold]
        counts = [
            (days_ago(ago), sku, "W1", units, 0, 0) for ago, sku, units in counted
        ]
        write_tables(
            inbox, {schemas.DAILY_DEMAND: feed, schemas.STOCK_COUNTS: counts}, part=name
        )
        files_read.clear()
        alerts = stock_counts.stream_reorder_alerts(spark, [inbox, awkward_dir], output)
        return {(row.sku_id, *row[2:]) for row in alerts.collect()}

    # Both SKUs come in exactly 9 days, so steady demand gives a reorder point of 9 days' worth.
    run(
        "a",
        [(1, "K10", 2), (2, "K10", 2)],
        [(28, "K10", 3), (21, "K10", 9), (28, "K13", 0)],
    )
    assert run("b", [], [(7, "K10", 18)]) == {("K10", days_ago(28), None, 3, 3, 18)}
    assert get_partitions_from_paths(files_read, "counts_seen") == {str(days_ago(7))}

    more_sales = [(3, "K10", 50), (4, "K13", 1), (5, "K13", 1)]
    assert run("c", more_sales, [(14, "K10", 19)]) == {
        ("K10", days_ago(28), days_ago(14), 2, 3, 18),
        ("K10", days_ago(7), None, 1, 18, 18),
        ("K13", days_ago(28), None, 1, 0, 9),
    }


def test_applying_order_updates_twice_changes_nothing(spark, awkward_dir, tmp_path):
    merging.po_updates_merge(spark, awkward_dir, str(tmp_path))
    again = merging.po_updates_merge(spark, awkward_dir, str(tmp_path))
    assert_matches_statement(again, "po_updates_merge", awkward_dir)
    with pytest.raises(ValueError, match="belongs to po_updates_merge"):
        order_changes.stream_supplier_otd(spark, awkward_dir, str(tmp_path))


def test_a_change_rewrites_only_the_months_its_order_leaves_and_enters(spark, tmp_path):
    placed = [
        ("P1", "A", "W", "V", day(0), None, 1),
        ("P2", "A", "W", "V", day(31), None, 1),
    ]
    moved = (
        1,
        "P2",
        "upsert",
        datetime(2025, 4, 1),
        "A",
        "W",
        "V",
        day(62),
        None,
        1,
        None,
    )
    inputs = write_tables(
        tmp_path, {schemas.PURCHASE_ORDERS: placed, schemas.PO_UPDATES: [moved]}
    )
    result = merging.po_updates_merge(spark, inputs, str(tmp_path))
    assert to_value_map(result, "po_id", "order_date") == {"P1": day(0), "P2": day(62)}
    book = TableFolder(spark, tmp_path).versioned(schemas.ORDER_BOOK)
    assert book.versions == {"2025-01-01": 0, "2025-02-01": 1, "2025-03-01": 1}
