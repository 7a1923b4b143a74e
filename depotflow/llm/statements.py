"""Brute-force DuckDB reference SQL for the results in ``queries`` that SQL can express.

The library does not run these statements; the tests compare each query with its reference.
"""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, first, size, least(len(words), 10) AS own_size,
           array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM texts, sizes)
), hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.first, d.first + d.size)) AS word
    FROM windows d JOIN windows b USING (phrase)
    WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL AND b.size = b.own_size
), found AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items_hit,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit,
       coalesce(items_hit, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (
        SELECT doc_id, unnest(words[:greatest(len(words) - 1, 1)]) AS word,
               unnest(words[2:]) AS next_word
        FROM texts
    )
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# Counts and base rule of ``quality_verdicts``. The reference for its thresholds is in the tests.
QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), repeated AS (
    SELECT doc_id, first
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS first FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[first:first + 2]) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS words_covered
    FROM (SELECT doc_id, unnest([first, first + 1, first + 2]) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""
