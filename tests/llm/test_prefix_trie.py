"""Test the prefix trie against an in-memory reference. All chat turns are synthetic."""

import hashlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotflow.llm import count_min, prefix_trie
from depotflow.llm.count_min import CountMin
from depotflow.llm.prefix_trie import build_trie, nodes_with_ending_digests
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_text
from tests.support import assert_same_rows, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NODE_COLUMNS = (
    """conv_id depth parent_conv_id n_convs n_ends n_children n_leaves saved_tokens
    ends_sha256""".split()
)


def reference_trie_nodes(conversations):
    ids_by_prefix = defaultdict(list)
    ending_ids = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        ending_ids[path].append(conv_id)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = Counter(path[:-1] for path in ids_by_prefix if path)
    for path, conv_ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(path)] == path]
        yield (
            conv_ids[0],
            len(path),
            ids_by_prefix[path[:-1]][0] if path else None,
            len(conv_ids),
            len(ending_ids[path]),
            child_counts[path],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hashlib.sha256(",".join(map(str, ending_ids[path])).encode()).hexdigest(),
        )


def make_turns_df(conversations):
    rows = [
        (conv_id, 3 * position or None, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    return make_df(TURNS_SCHEMA, Random(0).sample(rows, len(rows))).repartition(3)


def collect_trie_nodes(trie):
    return nodes_with_ending_digests(trie).select(NODE_COLUMNS).collect()


@pytest.fixture(scope="module")
def conversations():
    """Generate branching, truncated and empty conversations; a third are duplicates of one."""
    rng, paths = Random(1), [[]]
    for _ in range(160):
        base_path = rng.choice(paths)
        new_turns = [
            (
                rng.choice(["user", "assistant", "", None]),
                rng.choice([*EDGE_CASE_TEXTS, generate_random_text(rng, 2)]),
            )
            for _ in range(rng.randrange(5))
        ]
        paths.append(base_path[: rng.randint(0, len(base_path) + 2)] + new_turns)
    paths += [max(paths, key=len)] * 80 + [[("user", str(n)) for n in range(300)]]
    return dict(zip(rng.sample(range(-300, 300), len(paths)), paths))


@pytest.mark.parametrize("max_counters", [3, 1500, count_min.MAX_COUNTERS])
def test_trie_matches_reference_for_any_sketch_size(conversations, max_counters):
    conv_ids = make_df("conv_id bigint", [(conv_id,) for conv_id in conversations])
    trie = build_trie(make_turns_df(conversations), conv_ids, max_counters)
    assert_same_rows(collect_trie_nodes(trie), reference_trie_nodes(conversations))
    assert sorted(row.conv_id for row in trie.endings.collect()) == sorted(
        conversations
    )


def test_paths_and_id_lists_can_span_batches(
    conversations, configure, monkeypatch, as_if_large
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(prefix_trie, "_IDS_PER_PIECE", 16)
    non_empty = {conv_id: turns for conv_id, turns in conversations.items() if turns}
    trie = build_trie(make_turns_df(non_empty), max_counters=3000)
    assert_same_rows(collect_trie_nodes(trie), reference_trie_nodes(non_empty))


def test_sketch_never_reports_duplicate_digest_as_unique():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(30_000)]
    with_duplicates = digests + digests[:1000] + digests[:1] * 15_000
    sketch = CountMin.of(
        make_df("digest binary", [(digest,) for digest in with_duplicates]).repartition(
            5
        )
    )
    estimates = sketch.estimates(pa.array(digests))
    assert (estimates[:1000] == 2).all()
    assert np.mean(estimates[1000:] == 1) > 0.98


def test_most_unique_prefixes_skip_aggregation():
    rng = Random(2)
    turns_by_id = {
        n: [("system", "Be brief."), *[("user", generate_random_text(rng, 3))] * 9]
        for n in range(300)
    }
    prefixes = prefix_trie._build_prefixes(make_turns_df(turns_by_id), None)
    marked_df = prefix_trie._mark_unique_prefixes(
        prefixes, CountMin.of(prefixes.select("node"))
    )
    assert 2 * 300 <= marked_df.filter("tail_step IS NULL").count() < 2 * 300 + 15


def test_handles_ties_duplicates_null_ids_and_column_name_collisions():
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 5, "a", "y"), (2, 5, "a", "x")]
    rows += [
        (3, 0, "a:b", "c"),
        (3, 0, "a:b", "c"),
        (4, 0, "a", "b:c"),
        (None, 0, "a", "x"),
    ]
    colliding_cols = {
        name: F.lit("own") for name in ("node", "depth", "content", "length")
    }
    shared_turns = [("a", "x"), ("a", "y")]
    expected = reference_trie_nodes(
        {1: shared_turns, 2: shared_turns, 3: [("a:b", "c")] * 2, 4: [("a", "b:c")]}
    )
    assert_same_rows(
        collect_trie_nodes(
            build_trie(make_df(TURNS_SCHEMA, rows).withColumns(colliding_cols))
        ),
        expected,
    )


def test_empty_input_returns_no_nodes():
    assert collect_trie_nodes(build_trie(make_df(TURNS_SCHEMA, []))) == []
