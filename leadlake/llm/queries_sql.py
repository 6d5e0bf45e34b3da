"""DuckDB SQL reference queries for the corpus reports that have exact results."""

from string import ascii_lowercase, ascii_uppercase

_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

CONTAMINATED_WORDS = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^{_SEPARATORS}]+') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^{_SEPARATORS}]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark),
windows AS (
    SELECT item_id, width, unnest(list_transform(range(len(words) - width + 1),
        lambda skipped: words[skipped + 1 : skipped + width])) AS phrase
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(list_transform(range(len(words)),
        lambda skipped: words[skipped + 1 : skipped + width])) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, CAST(item_id AS VARCHAR) AS item, start + unnest(range(width)) AS place
        FROM places JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

WORDS_REPEATED_FROM_EARLIER = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
        unnest(list_transform(range(len(words) - 12),
            lambda skipped: array_to_string(words[skipped + 1 : skipped + 13], ' '))) AS phrase
    FROM docs),
repeats AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated
    FROM places),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (FROM repeats
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""
