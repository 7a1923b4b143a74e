"""Derive word-level labels for the toxicity tagger from document-level labels.

A cue is a word or prefix that occurs almost exclusively in toxic documents, and often enough to be
statistically significant. Words that match a cue in a toxic document are labelled as toxic spans.
There is no built-in word list, so cues are found in any language that the labels cover.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from depotflow.llm import arrays, batches
from depotflow.llm.near_dedup import SimilarityConfig
from depotflow.llm.words import ALPHANUMERIC, LOW_BYTE_MASKS, TokenizedBatch

PREFIX_BYTES = (8, 7, 6, 5, 4, 3)
CUE_PRECISION = 0.9

_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=2, bands=16, band_values=4)


def word_forms(
    words: TokenizedBatch, indices: np.ndarray | slice = slice(None)
) -> Iterator[np.ndarray]:
    """Yield the hashes of the selected words, then of their prefixes, longest first."""
    yield words.hashes[indices]
    leading_bytes = words.bytes_at(
        words.start[indices], words.end[indices] - words.start[indices]
    )
    for length in PREFIX_BYTES:
        yield arrays.combine_hashes(leading_bytes & LOW_BYTE_MASKS[length], length)


def with_cue_spans(sample: pa.Table) -> pa.Table:
    """Return the ``text`` and toxic ``spans`` of a sample whose ``label`` is true for toxic texts.

    Exact and near duplicates are dropped, since every rare word in a duplicated text would
    otherwise look like a cue.
    """
    parts = list(_deduplicate_sample(sample))
    toxic = [batch.filter(batch["label"]) for batch in parts]
    clean = [
        batch.filter(~batch["label"].to_numpy(zero_copy_only=False)) for batch in parts
    ]
    cue_words = arrays.HashSet(_select_cue_words(toxic, clean))

    def label_spans(batch: pa.RecordBatch, is_toxic: bool) -> pa.RecordBatch:
        words = TokenizedBatch(batch["text"], ALPHANUMERIC)
        toxic_mask = np.zeros(len(words), np.bool_)
        toxic_mask[cue_words.find(words.hashes)[0]] = is_toxic
        return pa.record_batch(
            {"text": batch["text"], "spans": words.spans(toxic_mask)}
        )

    labelled = [label_spans(batch, True) for batch in toxic] + [
        label_spans(batch, False) for batch in clean
    ]
    return pa.Table.from_batches(labelled)


def _deduplicate_sample(sample: pa.Table) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches.slice_batches(sample.to_batches()):
        _, signatures = _NEAR_DUPLICATE_SIMILARITY.signatures(batch["text"])
        is_new = []
        for label, bands in zip(
            batch["label"].to_pylist(), signatures.view(np.uint32).tolist()
        ):
            buckets = {(label, *bucket) for bucket in enumerate(bands)}
            is_new.append(seen.isdisjoint(buckets))
            seen |= buckets
        yield batch.filter(is_new)


class _WordOccurrences:
    """Distinct (``text``, ``word``) index pairs, with word and prefix hashes in ``forms``."""

    def __init__(self, parts: list[pa.RecordBatch]):
        text_ids = []
        hashes = []
        forms = []
        self.texts = 0
        for batch in parts:
            words = TokenizedBatch(batch["text"], ALPHANUMERIC)
            distinct_per_text = arrays.distinct_indices_per_row(
                words.hashes, words.text_of
            )
            text_ids.append(self.texts + words.text_of[distinct_per_text])
            hashes.append(words.hashes[distinct_per_text])
            distinct_in_batch = distinct_per_text[
                np.unique(hashes[-1], return_index=True)[1]
            ]
            forms.append(np.stack(list(word_forms(words, distinct_in_batch))))
            self.texts += batch.num_rows
        forms = np.hstack(forms)
        self.forms = forms[:, np.unique(forms[0], return_index=True)[1]]
        self.text = np.concatenate(text_ids)
        self.word = np.searchsorted(self.forms[0], np.concatenate(hashes))

    def uses_by_form(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct forms, their counts, and the inverse indices for ``forms``."""
        distinct_forms, form_ids = np.unique(self.forms, return_inverse=True)
        counts = np.tile(np.bincount(self.word), len(self.forms))
        return distinct_forms, np.bincount(form_ids.ravel(), counts), form_ids


def _select_cue_words(
    toxic_batches: list[pa.RecordBatch], clean_batches: list[pa.RecordBatch]
) -> np.ndarray:
    """Return the hashes of the words that match a cue.

    Cues are selected greedily by score, and a word that matches one no longer counts towards
    others. A cue too rare to be significant across all toxic texts, as in a low-resource language,
    can still be significant among the texts that no earlier cue covers.
    """
    toxic = _WordOccurrences(toxic_batches)
    clean = _WordOccurrences(clean_batches)
    forms, toxic_counts, form_ids = toxic.uses_by_form()
    clean_forms, clean_form_counts, _ = clean.uses_by_form()
    toxic_indices, clean_indices = arrays.HashSet(clean_forms).find(forms)
    clean_counts = np.bincount(
        toxic_indices, clean_form_counts[clean_indices], len(forms)
    )
    # Multiple-testing threshold: the score that the best of this many forms would reach by chance.
    min_score = np.log(max(np.count_nonzero(toxic_counts + clean_counts >= 3), 1)) + 2

    is_precise = (toxic_counts >= 3) & (
        toxic_counts >= CUE_PRECISION * (toxic_counts + clean_counts)
    )
    form_types, word_ids = np.nonzero(is_precise[form_ids])
    # Order candidates by form type so that ties go to the more specific cue.
    candidates, cue_ids = np.unique(
        form_types * len(forms) + form_ids[form_types, word_ids], return_inverse=True
    )
    clean_counts = clean_counts[candidates % len(forms)]
    is_candidate, is_matched = np.zeros((2, toxic.forms.shape[1]), np.bool_)
    is_candidate[word_ids] = True
    pair_texts = toxic.text[is_candidate[toxic.word]]
    pair_words = toxic.word[is_candidate[toxic.word]]
    text_sizes = np.bincount(toxic.text, minlength=toxic.texts)

    def score_cues(text_mask: np.ndarray) -> np.ndarray:
        word_counts = (
            np.bincount(pair_words[text_mask[pair_texts]], minlength=len(is_matched))
            * ~is_matched
        )
        toxic_total = text_sizes[text_mask].sum() + 1
        base_rate = toxic_total / (toxic_total + len(clean.word) + 1)
        return _likelihood_ratio(
            np.bincount(cue_ids, word_counts[word_ids]), clean_counts, base_rate
        )

    all_texts, uncovered_texts = np.ones((2, toxic.texts), np.bool_)
    while len(candidates):
        scores = np.maximum(score_cues(all_texts), score_cues(uncovered_texts))
        if scores.max() < min_score:
            break
        is_matched[word_ids[cue_ids == scores.argmax()]] = True
        uncovered_texts[pair_texts[is_matched[pair_words]]] = False
    return toxic.forms[0, is_matched]


def _likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio, in nats, of each cue's precision versus ``base_rate``."""
    total = np.maximum(toxic_counts + clean_counts, 1)
    toxic_term = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / (total * base_rate)
    )
    clean_term = clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total * (1 - base_rate))
    )
    return np.where(
        (toxic_counts >= 3) & (toxic_counts >= CUE_PRECISION * total),
        toxic_term + clean_term,
        0,
    )
