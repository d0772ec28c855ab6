"""DuckDB reference queries for the corpus jobs whose results do not depend on a model or a search."""

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{_ALPHABET.upper()}', '{_ALPHABET}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

MEASURE_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM items WHERE size > 0
    ),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
            unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
        FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)
    ),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
        FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (run))
        GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)
"""

CUT_REPEATED_BYTES = """
    WITH docs AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
    places AS (
        SELECT doc_id, unnest(range(n_bytes)) AS place,
            unnest([bytes[i + 1 : i + 50] FOR i IN range(n_bytes)]) AS ahead
        FROM docs
    ),
    repeats AS (FROM places SELECT *, octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) seen),
    marked AS (FROM repeats SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) gone),
    summed AS (
        SELECT doc_id, count(*) FILTER (gone) AS removed, count(*) FILTER (gone AND NOT follows_gone) AS spans,
            string_agg(hex(ahead[1:1]), '' ORDER BY place) FILTER (NOT gone) AS kept
        FROM (SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_gone FROM marked)
        GROUP BY doc_id
    )
    SELECT doc_id, n_bytes, coalesce(removed, 0) AS n_removed, coalesce(spans, 0) AS n_spans,
        sha256(unhex(coalesce(kept, ''))) AS kept_sha256
    FROM docs LEFT JOIN summed USING (doc_id)
"""
