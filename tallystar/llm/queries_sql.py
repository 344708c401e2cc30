"""DuckDB reference SQL for :mod:`tallystar.llm.queries`, without sketches or hash matching."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN}) AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM texts WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (s) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

PASSAGE_DEDUP = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS w FROM documents)),
windows AS (
    SELECT *, IF(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)),
judged AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY 1"""
