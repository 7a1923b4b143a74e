"""Bounded, deterministic training samples for the two classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lookups import join_lookup
from depotflow.sources.scratch import stage


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample whole texts with their ``label``, up to ``max_documents`` and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label`` columns. The sample is balanced so that rare labels are
    represented: each label contributes about the same amount of text, or all it has. Rows with a
    null id, a null label or no text are excluded. Duplicate ids resolve to the maximum label and
    the longest text.
    """
    size = F.octet_length("text")
    doc_sizes = docs.groupBy("doc_id").agg(F.max(size).alias("size"))
    doc_labels = labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    eligible = stage(
        doc_labels.join(
            doc_sizes.filter(F.col("size").between(1, max_bytes)), "doc_id"
        ),
        "sizes",
    )
    label_totals = eligible.groupBy("label").agg(F.sum("size").alias("label_bytes"))

    # Estimate each document's byte offset within a random ordering of its label's documents.
    byte_offset = (F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5) * F.col(
        "label_bytes"
    )
    ordered = join_lookup(eligible, label_totals, "label").orderBy(
        byte_offset, "doc_id"
    )
    candidates = (
        ordered.select("doc_id", "label", "size").limit(max_documents).toArrow()
    )

    fits_budget, remaining_bytes = [], max_bytes
    for text_size in candidates["size"].to_pylist():
        fits_budget.append(text_size <= remaining_bytes)
        remaining_bytes -= text_size * fits_budget[-1]
    sample = candidates.filter(pa.array(fits_budget, pa.bool_())).select(
        ["doc_id", "label"]
    )
    if not sample.num_rows:
        return sample.append_column("text", pa.array([], pa.string()))

    sample_df = F.broadcast(docs.sparkSession.createDataFrame(sample))
    grouped_texts = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .groupBy("doc_id", "label")
    )
    longest_text = F.max(F.struct(size, "text"))["text"].alias("text")
    return grouped_texts.agg(longest_text).toArrow().sort_by("doc_id")
