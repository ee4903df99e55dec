"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256({_LOWERCASE_TEXT}) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY {_LOWERCASE_TEXT})
"""

# The part of the licence report that depends only on matching licence names.
LICENSE_MENTIONS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third,
           unnest(range(len(words))) AS start
    FROM split
), mentions AS (
    SELECT doc_id, start, if(word = 'general', 'gpl', word) AS label FROM places
    WHERE word IN ('mit', 'apache') AND second = 'license'
       OR word = 'general' AND second = 'public' AND third = 'license'
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base, min(start) AS first_word,
       max(start) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""
