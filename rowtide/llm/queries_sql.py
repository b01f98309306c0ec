"""Brute-force DuckDB reference queries for the corpus jobs that have an exact result."""

# Connected components of ``nodes (id)`` and symmetric ``links (a, b)``, labelled by minimum id.
_COMPONENTS_CTE = """
reached (id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(list_transform(range(1, greatest(len(words), 2)),
                               lambda i: array_to_string(words[i:i + 1], ' '))) AS shingle
    FROM worded WHERE len(words) > 0),
nodes AS (SELECT id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
links AS (
    SELECT a, b
    FROM (SELECT x.id AS a, y.id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
{_COMPONENTS_CTE}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM words),
counted AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW) AS removed
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

PAGE_ARCHIVES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
           CASE WHEN strlen(html) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS html FROM pages))
SELECT page_id, payload_bytes, payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v)
      AND len(list_filter(v, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON x.id <> y.id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) END >= 0.9),
{_COMPONENTS_CTE}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON a = id
GROUP BY id, component_id
"""
