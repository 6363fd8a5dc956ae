"""Reference implementations of ``queries`` in DuckDB SQL, intended for small datasets."""

from tallyframe.llm.sharding import SHARD_BYTES

# Format with max_bytes. A document's shard is its shortest hash prefix that needs no split.
SHARDS_SQL_TEMPLATE = """
WITH prefixes AS (
    SELECT doc_id, coalesce(strlen(text), 0) AS n_bytes, depth::INTEGER AS depth,
           ('0x1' || md5(coalesce(doc_id::VARCHAR, ''))[:15])::BIGINT >> (60 - depth) AS shard
    FROM (SELECT doc_id, text, unnest(range(61)) AS depth FROM documents)
), buckets AS (
    SELECT shard, count(*) AS shard_rows, sum(n_bytes)::BIGINT AS shard_bytes,
           count(DISTINCT coalesce(doc_id::VARCHAR, '')) AS ids
    FROM prefixes GROUP BY shard
)
SELECT doc_id, shard, depth, shard_rows, shard_bytes, shard_bytes > {max_bytes} AS oversized
FROM prefixes JOIN buckets USING (shard)
WHERE shard_bytes <= {max_bytes} OR ids = 1
QUALIFY depth = min(depth) OVER (PARTITION BY doc_id)
"""

DOCUMENT_SHARDS_SQL = SHARDS_SQL_TEMPLATE.format(max_bytes=SHARD_BYTES)

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS_SQL} AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width, unnest([array_to_string(words[i : i + width - 1], ' ')
                                   FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items
), doc_words AS (
    SELECT doc_id, width, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM docs)
), doc_windows AS (
    SELECT doc_id, width, start, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS run
    FROM doc_words
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM doc_windows JOIN item_windows USING (run, width)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""
