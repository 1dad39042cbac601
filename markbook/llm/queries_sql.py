"""DuckDB reference queries over the same tables as the corpus jobs, for expected results that SQL can express."""

# Find documents that contain a benchmark item as a contiguous word sequence, ignoring case and punctuation.
BENCHMARK_MATCHES_SQL = r"""
WITH spelled AS (
    SELECT doc_id, item_id, regexp_replace(' ' || lower(text) || ' ', '[^\pL\pM\pN]+', ' ', 'g') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
)
SELECT document.doc_id, item.item_id
FROM spelled AS document JOIN spelled AS item ON contains(document.words, item.words)
WHERE document.doc_id IS NOT NULL AND item.item_id IS NOT NULL
"""
