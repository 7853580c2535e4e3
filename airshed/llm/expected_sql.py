"""Brute-force reference implementations of the corpus queries in DuckDB SQL. They assume unique ids."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

# Connected components: label each row of `ids` with the lowest id reachable through `links` (id, other).
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM ids UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other),
components AS (
    SELECT id, min(other) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id)"""

REPEATED_LINE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position,
        trim(unnest(string_split({_LOWER_TEXT}, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS key
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    'ok' AS status
FROM payloads"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
ids AS (SELECT doc_id AS id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
positions AS (SELECT id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM ids),
shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM positions QUALIFY place <= greatest(n_words - 4, 1)),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT a.id, b.id AS other FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.id = components.id) AS n_shingles,
    component_id, n_links
FROM components"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE
ids AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    FROM ids WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95),
{_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components"""
