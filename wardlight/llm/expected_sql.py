"""Reference DuckDB SQL for the corpus queries that have an exact expected result."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS span FROM benchmark WHERE span > 0),
item_windows AS (
    SELECT item_id, span, unnest([words[i:i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS run FROM items),
doc_windows AS (
    SELECT row, unnest(range(1, len(words) - span + 2)) AS start,
           unnest([words[i:i + span - 1] FOR i IN range(1, len(words) - span + 2)]) AS run
    FROM docs, (SELECT DISTINCT span FROM items)),
hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT row, item_id, unnest(range(start, start + span)) AS word
          FROM doc_windows JOIN item_windows USING (run))
    GROUP BY row)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row, *, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\s\v]+|[\s\v]+$', '', 'g') AS content
    FROM (SELECT row, source, generate_subscripts(lines, 1) AS place, unnest(lines) AS line FROM docs)),
widespread AS (
    SELECT content FROM lines WHERE regexp_matches(content, '[\pL\pN]')
    GROUP BY content HAVING count(DISTINCT source) >= 5),
remaining AS (
    SELECT row, string_agg(line, chr(10) ORDER BY place) AS rest, count(*) AS n_left
    FROM lines ANTI JOIN widespread USING (content) GROUP BY row)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text, coalesce(len(lines), 0) AS n_lines,
       n_lines - coalesce(n_left, 0) AS n_removed
FROM docs LEFT JOIN remaining USING (row)
"""
