"""Find entities that occur in most of a term's documents, without generating every co-occurring pair.

A directory page can have thousands of entities and thousands of terms. However, an entity that must
occur in at least N of a term's documents is still found when N - 1 of them are skipped. Candidate
generation therefore skips each term's documents with the most entities (a prefix filter), and only
the few candidates found elsewhere are then looked up in the skipped documents.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.lookups import join_lookup
from depotflow.session import get_default_partition_count
from depotflow.sources.scratch import stage

TILE_ROWS = 1024


def count_cooccurrences(
    terms: DataFrame, entities: DataFrame, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Return term-entity pairs whose document count (``with_both``) satisfies ``meets_threshold``.

    Both inputs must be materialized, with one row per ``document`` and ``term`` or ``entity``. Their
    other columns describe the term or entity, are passed through, and are available to
    ``meets_threshold``. The predicate must be monotonic (if true for a count, true for all higher
    counts) and false for counts below the term's ``needed`` value.
    """
    density_levels = entities.groupBy("document").agg(
        F.floor(F.log2(F.count("*"))).alias("crowding")
    )
    term_docs = join_lookup(terms, stage(density_levels, "crowding"), "document")

    # Skip whole entity-density levels at a time to avoid sorting each term's documents.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("term").orderBy(F.desc("crowding"))
    )
    skip_cutoffs = (
        term_docs.groupBy("term", "needed", "crowding")
        .count()
        .withColumn("skipped", cumulative_count)
        .filter("skipped < needed")
        .groupBy("term")
        .agg(F.min("crowding").alias("skipped_from"), F.max("skipped").alias("skipped"))
    )
    term_docs = join_lookup(
        term_docs, stage(skip_cutoffs, "skipped-levels"), "term", "left"
    )
    term_docs = stage(term_docs.fillna(0, "skipped"), "term-documents")
    is_skipped = (F.col("crowding") >= F.col("skipped_from")).eqNullSafe(True)

    pair_columns = [
        name for name in (*terms.columns, *entities.columns) if name != "document"
    ]
    candidates = (
        join_in_tiles(term_docs.filter(~is_skipped), entities, "document")
        .groupBy(*pair_columns, "skipped")
        .agg(F.count("*").alias("with_both"))
    )
    candidates = stage(
        candidates.filter(meets_threshold(F.col("with_both") + F.col("skipped"))),
        "likely-pairs",
    )
    unverified = candidates.filter("skipped > 0")
    if unverified.isEmpty():
        return candidates.drop("skipped")

    skipped_matches = (
        join_in_tiles(
            unverified, term_docs.filter(is_skipped).select("term", "document"), "term"
        )
        .join(entities, ["document", "entity"], "semi")
        .select(*pair_columns, F.lit(1).alias("with_both"))
    )
    totals = (
        candidates.drop("skipped").unionByName(skipped_matches).groupBy(pair_columns)
    )
    return totals.agg(F.sum("with_both").alias("with_both")).filter(
        meets_threshold(F.col("with_both"))
    )


def join_in_tiles(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Inner join two materialized DataFrames on a ``key`` that may be skewed on both sides.

    Rows with a hot key are salted into blocks of about ``TILE_ROWS``, and each pair of blocks is
    joined separately.
    """
    tagged_keys = one.select(key, F.lit(True).alias("is_one")).union(
        other.select(key, F.lit(False))
    )
    block_counts = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_one") / TILE_ROWS).alias("across"),
        F.ceil(F.count_if(~F.col("is_one")) / TILE_ROWS).alias("down"),
    )
    block_counts = stage(
        block_counts.filter("greatest(across, down) > 1"), "frequent-keys"
    )
    if block_counts.isEmpty():
        return one.join(other, key)
    join_keys = [key, "across", "down"]

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            join_lookup(df, block_counts, key, "left")
            .fillna(1, [salt_column, replica_column])
            .filter(F.col(replica_column) > 0)
            .withColumn(
                salt_column, F.pmod(F.xxhash64(*df.columns), F.col(salt_column))
            )
            .withColumn(
                replica_column,
                F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1)),
            )
            .repartition(get_default_partition_count(df.sparkSession), *join_keys)
        )

    joined = salt_and_replicate(one, "across", "down").join(
        salt_and_replicate(other, "down", "across"), join_keys
    )
    return joined.drop("across", "down")
