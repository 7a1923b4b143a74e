"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF).

The CRF tags each word as toxic or clean based on the word, its prefixes, its suffix and its
neighbours. It is fitted on a bounded sample and broadcast; tasks then run forward-backward over
whole texts, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import arrays, batches
from depotflow.llm.corpus import SPANS_TYPE
from depotflow.llm.crf import Crf, Tokens
from depotflow.llm.sampling import labelled_sample
from depotflow.llm.toxic_cues import with_cue_spans, word_forms
from depotflow.llm.words import ALPHANUMERIC, TokenizedBatch
from depotflow.sources import files

TRAINING_DOCUMENTS = 20_000
TRAINING_BYTES = 16 << 20
THRESHOLD = 0.5

_SUFFIX_BYTES = 4
_L2_PENALTY = 0.1
# Training makes many passes over the sample, so use chunks that fit in the CPU cache.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF and the hashes of the features it has weights for."""

    features: arrays.HashSet
    field: Crf

    @classmethod
    def fit(cls, labelled: pa.Table) -> "ToxicityTagger":
        """Train on each ``text`` and its toxic ``spans``, treating all other words as clean.

        Each whole text is one sequence. A feature must occur on at least two toxic words to get a
        weight.
        """
        toxic_features = [
            hashes[tags]
            for words, tags in _iter_labelled_words(labelled)
            for hashes in _extract_features(words)
        ]
        hashes, counts = np.unique(np.concatenate(toxic_features), return_counts=True)
        features = arrays.HashSet(hashes[counts > 1])
        chunks = [
            (_build_tokens(words, features), tags)
            for words, tags in _iter_labelled_words(labelled)
        ]
        return cls(features, Crf.fit(chunks, len(features), _L2_PENALTY))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityTagger":
        """Load a tagger written by ``save``."""
        payload = files.read_json(spark, path)
        features = arrays.HashSet(np.array(payload["features"], np.uint64))
        return cls(features, Crf(np.array(payload["parameters"])))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the tagger to a new JSON file, so that later corpora are scored consistently."""
        if files.exists(spark, path):
            raise FileExistsError(path)
        parameters = self.field.parameters.tolist()
        features = self.features.hashes.tolist()
        files.write_json(spark, path, {"features": features, "parameters": parameters})

    def marginals(self, words: TokenizedBatch) -> np.ndarray:
        """Return the marginal probability that each word is toxic, given its whole text."""
        return self.field.marginals(_build_tokens(words, self.features))


def train_tagger(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_bytes: int = TRAINING_BYTES,
    seed: int = 0,
) -> ToxicityTagger:
    """Fit a tagger on a labelled sample capped at ``max_documents`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and conflicting
    labels resolve to toxic. See ``depotflow.llm.toxic_cues`` for how word labels are derived.
    Without toxic examples the tagger detects nothing. For hand-labelled spans use
    ``ToxicityTagger.fit``.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("boolean").alias("label"))
    sample = labelled_sample(docs, doc_labels, max_documents, max_bytes, seed)
    if not sample.num_rows:
        sample = pa.table({"label": [False], "text": [""]})
    return ToxicityTagger.fit(with_cue_spans(sample))


def tag_toxicity(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the ``toxicity``, ``toxic_words`` and ``toxic_spans`` columns.

    ``toxicity`` is the highest marginal of any word, which unlike a sum does not grow with the
    length of a clean text. ``toxic_words`` is the expected number of toxic words. The spans, in
    code points, are the runs of words at or above ``threshold``. A null text or one without words
    scores 0 and has no spans. All rows are preserved, and each result depends only on its text.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_batch(texts: pa.Array) -> list:
        words = TokenizedBatch(texts, ALPHANUMERIC)
        marginals = tagger_broadcast.value.marginals(words)
        return [
            arrays.reduce_rows(np.maximum, marginals, words.counts),
            arrays.reduce_rows(np.add, marginals, words.counts),
            words.spans(marginals >= threshold),
        ]

    ddl = f"toxicity double, toxic_words double, toxic_spans {SPANS_TYPE}"
    return batches.annotate(docs, tag_batch, ddl)


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows with toxicity below ``threshold``, leaving columns unchanged."""
    tagged = tag_toxicity(
        docs.select("text", F.struct("*").alias("row")), tagger, threshold
    )
    return tagged.filter(F.col("toxicity") < threshold).select("row.*")


def _extract_features(words: TokenizedBatch) -> Iterator[np.ndarray]:
    yield from word_forms(words)
    suffix_len = np.minimum(words.end - words.start, _SUFFIX_BYTES)
    yield arrays.combine_hashes(words.bytes_at(words.end - suffix_len, suffix_len), 100)
    has_previous = _continues(words)
    yield arrays.combine_hashes(np.roll(words.hashes, 1) * has_previous, 101)
    yield arrays.combine_hashes(np.roll(words.hashes * has_previous, -1), 102)


def _continues(words: TokenizedBatch) -> np.ndarray:
    has_previous = np.ones(len(words) + 1, np.bool_)
    has_previous[words.bounds] = False
    return has_previous[:-1]


def _build_tokens(words: TokenizedBatch, features: arrays.HashSet) -> Tokens:
    token_indices, feature_indices = zip(*map(features.find, _extract_features(words)))
    coordinates = (
        np.concatenate(indices, dtype=np.int32)
        for indices in (token_indices, feature_indices)
    )
    return Tokens(_continues(words), *coordinates)


def _iter_labelled_words(
    labelled: pa.Table,
) -> Iterator[tuple[TokenizedBatch, np.ndarray]]:
    for batch in batches.slice_batches(labelled.to_batches(), _CHUNK_BYTES):
        words = TokenizedBatch(batch["text"], ALPHANUMERIC)
        yield words, words.within(batch["spans"])
