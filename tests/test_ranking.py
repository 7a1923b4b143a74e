"""Global rankings are correct when rows span multiple range partitions."""

from decimal import Decimal
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from depotflow.operators import ranking
from tests.support import make_df, to_value_map

SCHEMA = "id int, team string, amount decimal(18,2)"


@pytest.fixture(params=["many ranges", "one range"])
def rows(configure, request):
    """Return skewed rows, a third of which share the same amount."""
    if request.param == "many ranges":
        request.getfixturevalue("as_if_large")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    amounts = [
        Decimal(rng.randrange(-50, 400) if n % 3 else 100) / 4 for n in range(900)
    ]
    return [(n, rng.choice("aaab"), amount) for n, amount in enumerate(amounts)]


def sort_by_amount_desc(rows):
    return sorted(rows, key=lambda row: (-row[2], row[0]))


def test_running_total(rows):
    result_df = ranking.with_running_total(
        make_df(SCHEMA, rows),
        F.col("amount"),
        [F.desc("amount"), "id"],
        "so_far",
        "all",
    )
    ids, _, amounts = zip(*sort_by_amount_desc(rows), strict=True)
    assert to_value_map(result_df, "id", "so_far") == dict(
        zip(ids, accumulate(amounts), strict=True)
    )
    assert {row.all for row in result_df.collect()} == {sum(amounts)}


def test_repeated_sort_value_is_spread_across_partitions(rows, as_if_large):
    tied_df = make_df(SCHEMA, [(n, team, 1) for n, team, _ in rows])
    result_df = ranking.with_row_number(tied_df, ["amount", "id"], "place")
    assert to_value_map(result_df, "id", "place") == {
        n: n + 1 for n in range(len(rows))
    }
    partition_sizes = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("place"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < len(rows) / 2


def test_row_numbers_restart_in_each_group(rows):
    order_by = [F.desc("amount"), "id"]
    result_df = ranking.with_group_row_number(
        make_df(SCHEMA, rows), "team", order_by, "place", "size"
    )
    teams = [
        sort_by_amount_desc(row for row in rows if row[1] == team) for team in "ab"
    ]
    assert {row.id: (row.place, row.size) for row in result_df.collect()} == {
        row[0]: (row_number, len(team))
        for team in teams
        for row_number, row in enumerate(team, start=1)
    }


def test_dense_rank(rows):
    result_df = ranking.with_dense_rank(
        make_df(SCHEMA, rows), ["amount"], ["amount"], "place"
    )
    distinct = sorted({amount for _, _, amount in rows})
    assert to_value_map(result_df, "id", "place") == {
        n: distinct.index(amount) + 1 for n, _, amount in rows
    }


def test_row_number_handles_empty_input(rows):
    assert ranking.with_row_number(make_df(SCHEMA, []), ["id"], "place").collect() == []
