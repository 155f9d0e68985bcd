"""Brute-force DuckDB reference SQL for testing the exact (non-approximate) parts of each query's output."""

LINK_COUNTS = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '\S+') AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS first FROM split),
shingles AS (SELECT DISTINCT doc_id, hash(words[first:first + 4]) AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*)))
SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id"""

CONVERSATION_DIGESTS = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS listing,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""

URL_RULE_MATCHES = """
WITH rules(host, path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')),
located AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT *, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)) AS rule
FROM located l"""

_NORMALIZED_TEXT = (
    r"regexp_replace(replace(lower(text), 'ß', 'ss'), '[^\pL\pN]', '', 'g')"
)
VERBATIM_LEAKS = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_TEXT} AS text FROM documents), items AS (SELECT {_NORMALIZED_TEXT} AS text FROM benchmark)
SELECT doc_id, EXISTS (SELECT 1 FROM items WHERE contains(docs.text, items.text)) AS contaminated FROM docs"""

SECRET_COUNTS = """
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id,
    len([found FOR found IN regexp_extract_all(
        text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2)
        IF length(found) >= 12]) AS n_assign,
    len(regexp_extract_all(text, 'AKIA[A-Z0-9]{14,}')) AS n_access,
    len(regexp_extract_all(text, '[0-9a-f]{16,}')) AS n_hex
FROM docs"""
