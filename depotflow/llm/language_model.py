"""An interpolated, modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for perplexity.

Training takes one shuffle for the vocabulary and one per order, from the highest down, with no
joins or pruning. Each task writes a shard of aggregated n-grams as sorted hash arrays and emits two
records per n-gram: one adds to its suffix's continuation count, the other to its context's totals.
The tables store these counts, and probabilities are computed at scoring time.

Scoring needs no shuffle. Workers memory-map the tables, so the model must fit on a machine's disk
but need not fit in memory. A trigram model is somewhat smaller than its training text.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.corpus import text_bytes
from depotflow.llm.counting import (
    PackedSumAggregator,
    Records,
    RecordExtractor,
    RowSumAggregator,
    key_hashes,
)
from depotflow.llm.hash_arrays import HashTable
from depotflow.llm.words import NON_SPACE, TokenizedBatch
from depotflow.sources import files

ORDER = 3
# Bytes of training text per shard; bounds how much data a task holds in memory at once.
SHARD_TEXT_BYTES = 8 << 20
# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN, _BEGIN, _FIRST_WORD = range(3)
_END_HASH = 0


@dataclass(frozen=True)
class LanguageModel:
    """Table location and global statistics of a trained model.

    ``tokens`` and ``types`` are the total and distinct training token counts. ``discounts`` holds
    each order's discounts for counts of 1, 2 and 3+. ``root`` holds the empty context's statistics.
    """

    folder_uri: str
    version: str
    order: int
    shards: int
    tokens: int = 0
    types: int = 0
    discounts: tuple = ()
    root: tuple = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by ``train_language_model``."""
        metadata = files.read_json(spark, files.join_path(folder, "model.json"))
        return cls(**metadata | {"folder_uri": files.to_uri(spark, folder)})

    @property
    def vocabulary(self) -> HashTable:
        """The table mapping each word's hash to its count and id."""
        return HashTable(f"{self.folder_uri}/{self.version}", "words", self.shards, 2)

    def ngrams(self, order: int) -> HashTable:
        """Return the table mapping n-gram hashes to counts (continuation counts for lower orders).

        Lower-order rows also hold the total count of the n-grams that have this one as their
        context, and how many of those have a count of 1, 2 and 3+.
        """
        width = 1 if order == self.order else 5
        return HashTable(
            f"{self.folder_uri}/{self.version}", f"order{order}", self.shards, width
        )

    def log10_probabilities(self, tokens: "TokenStream") -> np.ndarray:
        """Return log10 P(token | context), interpolating from the uniform distribution upward."""
        num_tokens = len(tokens.ids)
        probability = np.full(num_tokens, 1 / (self.types + 1))
        total = np.full(num_tokens, float(self.root[0]))
        backoff_mass = np.full(num_tokens, np.dot(self.root[1:], self.discounts[0]))
        hashes = np.zeros(num_tokens, np.uint64)
        seen = tokens.ids != _UNKNOWN

        for order in range(1, self.order + 1):
            bos_hash = key_hashes([np.full(1, _BEGIN, np.uint64)] * order)
            hashes = arrays.combine_hashes(hashes, tokens.ids)
            # An n-gram can only be in the table if both its suffix and its context were seen.
            eligible = np.flatnonzero(seen & (total > 0))
            rows, idx = _lookup_hashes(
                self.ngrams(order), np.append(hashes[eligible], bos_hash)
            )

            def scatter(values: np.ndarray) -> np.ndarray:
                per_token = np.zeros(num_tokens, values.dtype)
                per_token[eligible] = values[idx[:-1]]
                return per_token

            count = rows[:, 0]
            mass = scatter(
                count - np.array([0, *self.discounts[order - 1]])[np.minimum(count, 3)]
            )
            np.divide(
                mass + backoff_mass * probability,
                total,
                out=probability,
                where=total > 0,
            )
            if order < self.order:
                seen = scatter(count > 0)
                total, backoff_mass = (
                    tokens.previous(scatter(values), values[idx[-1]])
                    for values in (
                        rows[:, 1],
                        rows[:, 2:] @ np.array(self.discounts[order]),
                    )
                )
                hashes = tokens.previous(hashes, bos_hash)
        return np.log10(probability)


class TokenStream:
    """The tokens of a batch of texts: each text's words followed by an end-of-text token."""

    def __init__(self, texts: pa.Array, vocabulary: HashTable):
        hashes, self.lengths = _token_hashes(texts)
        rows, idx = _lookup_hashes(vocabulary, key_hashes([hashes]))
        self.counts = rows[:, 0][idx]
        self.ids = rows[:, 1].astype(np.uint64)[idx]

    def previous(self, values: np.ndarray, fill_value: object) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for the first."""
        shifted = np.roll(values, 1)
        shifted[arrays.offsets(self.lengths)[:-1]] = fill_value
        return shifted


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    packed: bool = False,
) -> LanguageModel:
    """Count all n-grams in every ``text``, without truncation, and write the model to ``folder``.

    Texts are ASCII-lowercased, split on ASCII whitespace and given an end-of-text token; a null or
    empty text has only that token. Rows are not deduplicated. A model trained on no rows has only
    the unknown token, with probability 1. Raises ``FileExistsError`` if ``folder`` has a model.

    By default Spark aggregates the n-grams as rows. With ``packed`` they are shuffled in compressed
    blocks, which produces the same model with a fraction of the shuffle volume.
    """
    spark = docs.sparkSession
    metadata_path = files.join_path(folder, "model.json")
    if files.exists(spark, metadata_path):
        raise FileExistsError(f"{folder} already holds a model")
    texts = docs.select("text")
    num_shards = max(math.ceil(text_bytes(texts) / shard_text_bytes), 1)
    model = LanguageModel(
        files.to_uri(spark, folder), uuid.uuid4().hex, order, num_shards
    )

    agg_cls = PackedSumAggregator if packed else RowSumAggregator
    _store_vocabulary(texts, model, agg_cls(1, 1, num_shards))
    _store_ngrams(texts, model, agg_cls)

    model = _with_totals(spark, model)
    files.write_json(spark, metadata_path, asdict(model))
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``log10_probability`` and ``perplexity`` columns for each text.

    Also adds ``n_tokens``, the in-vocabulary token count ``n_known``, and a baseline
    ``unigram_log10_probability`` with add-0.5 smoothing. A null or empty text is scored as a single
    end-of-text token, and long texts are not truncated. All rows are preserved, and each score
    depends only on that row's text.
    """

    def score_batch(texts: pa.Array) -> list:
        tokens = TokenStream(texts, model.vocabulary)
        unigram_log_probs = np.log10(
            (tokens.counts + 0.5) / (model.tokens + 0.5 * (model.types + 1))
        )
        num_known, baseline, log_prob = (
            arrays.reduce_rows(np.add, values, tokens.lengths)
            for values in (
                tokens.counts > 0,
                unigram_log_probs,
                model.log10_probabilities(tokens),
            )
        )
        return [
            tokens.lengths,
            num_known,
            baseline,
            log_prob,
            10 ** (-log_prob / tokens.lengths),
        ]

    counts_ddl = "n_tokens long, n_known long"
    scores_ddl = (
        "unigram_log10_probability double, log10_probability double, perplexity double"
    )
    return batches.annotate(docs, score_batch, f"{counts_ddl}, {scores_ddl}")


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBatch(texts, NON_SPACE)
    return np.insert(words.hashes, words.bounds[1:], _END_HASH), words.counts + 1


def _lookup_hashes(
    table: HashTable, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each distinct hash once; return the rows and each input hash's row index."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    return table.get(unique_hashes), inverse


def _store_vocabulary(
    texts: DataFrame, model: LanguageModel, agg: RowSumAggregator
) -> None:
    def count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches.slice_batches(rows):
            yield np.unique(_token_hashes(batch["text"])[0], return_counts=True)

    def assign_ids(shard: int, records: Records) -> Records:
        # Frequent words get small ids, which compress well in the shuffles that follow.
        rank = np.argsort(np.argsort(~records[1], kind="stable"))
        return [records[1], _FIRST_WORD + rank * model.shards + shard]

    _run_table_write(
        *_prepare_table_write(
            agg.send(texts, count_words), agg, model.vocabulary, assign_ids
        )
    )


def _store_ngrams(
    texts: DataFrame, model: LanguageModel, agg_cls: type[RowSumAggregator]
) -> None:
    def extract_top_order_ngrams(rows: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches.slice_batches(rows):
            tokens = TokenStream(batch["text"], model.vocabulary)
            records = [tokens.ids, np.ones(len(tokens.ids), np.uint8)]
            for _ in range(model.order - 1):
                records.insert(0, tokens.previous(records[0], _BEGIN))
            yield records

    rows, extract_ngrams = texts, extract_top_order_ngrams
    for order in range(model.order, 0, -1):
        table = model.ngrams(order)
        agg = agg_cls(order, table.width, model.shards)
        rows, write_shards = _prepare_table_write(
            agg.send(rows, extract_ngrams), agg, table
        )
        extract_ngrams = partial(_lower_order_ngrams, write_shards, order)
    _run_table_write(rows, write_shards)


def _lower_order_ngrams(
    stored: RecordExtractor, order: int, rows: Iterator[pa.RecordBatch]
) -> Iterator[Records]:
    for records in stored(rows):
        is_observed = records[order] > 0
        *word_ids, count = (column[is_observed] for column in records[: order + 1])
        zeros = np.zeros(len(count), np.uint8)
        yield [*word_ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
        yield [*word_ids[:-1], zeros, count, count == 1, count == 2, count >= 3]


def _prepare_table_write(
    records_df: DataFrame,
    agg: RowSumAggregator,
    table: HashTable,
    value_fn: Callable[[int, Records], Records] | None = None,
) -> tuple[DataFrame, RecordExtractor]:
    """Return a DataFrame partitioned by table file and a function that writes and yields shards.

    ``table`` stores the aggregated sums, or the result of applying ``value_fn`` to the records.
    """

    def write_shards(rows: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        shards = batches.groups(rows, "file", "shard")
        for file_id, file_shards in groupby(shards, lambda group: group[0][0]):
            with table.writer(file_id) as append:
                for (_, shard), group in file_shards:
                    if len(non_null_rows := group.drop_null()):
                        hashes, records = agg.receive(non_null_rows)
                        values = (
                            value_fn(shard, records)
                            if value_fn
                            else records[agg.keys :]
                        )
                        append(shard, hashes, values)
                        yield records

    # Add a placeholder row per file so that files with no entries are still written.
    placeholders = records_df.sparkSession.range(table.files, numPartitions=1).toDF(
        "shard"
    )
    partitioned = (
        records_df.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("file", (F.col("shard") % table.files).cast("int"))
        .repartitionById(table.files, "file")
    )
    return agg.add_up(partitioned).sortWithinPartitions("file", "shard"), write_shards


def _run_table_write(rows: DataFrame, stored: RecordExtractor) -> None:
    def write_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return ([[]] for _ in stored(partition))

    batches.map_batches(rows, write_partition, "none long").write.format("noop").mode(
        "append"
    ).save()


def _with_totals(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Aggregate the counts in the stored tables and estimate each order's discounts from them."""
    tables = [model.vocabulary, *map(model.ngrams, range(1, model.order + 1))]

    def compute_stats(rows: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_id in (
            file_id for batch in rows for file_id in batch["id"].to_pylist()
        ):
            for table_id, table in enumerate(tables):
                for values, frequencies in table.contents(file_id):
                    count = values[:, 0]
                    metrics = (
                        count,
                        count > 0,
                        count == 1,
                        count == 2,
                        count == 3,
                        count == 4,
                    )
                    yield [[table_id], *([frequencies @ metric] for metric in metrics)]

    stat_cols = ["total", "entries", "once", "twice", "thrice", "four_times"]
    ddl = ", ".join(f"{name} long" for name in ("number", *stat_cols))
    partial_stats = batches.map_batches(
        spark.range(model.vocabulary.files), compute_stats, ddl
    )
    totals = {
        row[0]: row[1:]
        for row in partial_stats.groupBy("number").sum(*stat_cols).collect()
    }
    vocab_stats, *ngram_stats = (
        totals.get(i, (0,) * len(stat_cols)) for i in range(len(tables))
    )
    total, entries, once, twice, *_ = ngram_stats[0]
    return replace(
        model,
        tokens=vocab_stats[0],
        types=vocab_stats[1],
        discounts=tuple(_estimate_discounts(*stats[2:]) for stats in ngram_stats),
        root=(total, once, twice, entries - once - twice),
    )


def _estimate_discounts(*count_freqs: int) -> tuple[float, ...]:
    """Estimate Chen and Goodman's discounts from the counts of counts for 1, 2, 3 and 4."""
    if not all(count_freqs):
        return FALLBACK_DISCOUNTS
    ratio = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = tuple(
        c - (c + 1) * ratio * count_freqs[c] / count_freqs[c - 1] for c in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
