"""DuckDB queries for the SQL-expressible parts of the corpus reports, favouring clarity over speed."""

import string

_LOWER = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_LETTER_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NOT_BLANK = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_LETTER_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_LETTER_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
sought AS (
    SELECT item_id, width,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM sought)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM runs JOIN sought USING (run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 4], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER}, {_NOT_BLANK}) AS words FROM documents)
    WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links USING (source))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(source) AS component_id
FROM reached GROUP BY doc_id"""

QUALITY_COUNTS = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(body, {_NOT_BLANK}) AS words,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NOT_BLANK})]
               AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)),
repeated AS (
    SELECT doc_id, place FROM (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest([words[i : i + 2] FOR i IN range(1, len(words) - 1)]) AS run
        FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(DISTINCT place + step) FROM repeated r, range(3) steps(step)
        WHERE r.doc_id = docs.doc_id) AS n_repeat_words
FROM docs"""
