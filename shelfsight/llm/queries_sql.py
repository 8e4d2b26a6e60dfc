"""DuckDB SQL equivalents of :mod:`shelfsight.llm.queries`, for tables with unique ids.

Each query implements its definition as directly as possible, as a reference for the Spark code.
"""

import string

_TEXT = "coalesce(text, '')"
_LOWERED = f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def _build_words_sql(
    table: str, key: str, text: str, pattern: str, ngram_size: int
) -> str:
    """Build a subquery with each word's position (``place``) and its n-gram (``ahead``)."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY {key}) AS n_words, list(word) OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS ahead
    FROM (SELECT {key}, unnest(w) AS word, generate_subscripts(w, 1) AS place
          FROM (SELECT {key}, regexp_extract_all({text}, '{pattern}') AS w FROM {table})))"""


CONTAMINATION_SQL = f"""
WITH windows AS (
    SELECT item_id::VARCHAR AS item, ahead AS words
    FROM {_build_words_sql("benchmark", "item_id", _LOWERED, _ALPHANUMERIC_PATTERN, 10)}
    WHERE len(ahead) = least(10, n_words)),
words AS {_build_words_sql("documents", "doc_id", _LOWERED, _ALPHANUMERIC_PATTERN, 10)},
hits AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, ahead[1:size] AS words
          FROM words, (SELECT DISTINCT len(words) AS size FROM windows) WHERE len(ahead) >= size)
    JOIN windows USING (words))
SELECT doc_id, coalesce(any_value(n_words), 0) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM words) USING (doc_id)
LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

QUALITY_VERDICTS_SQL = f"""
WITH windows AS (
    SELECT *, len(ahead) = 3 AND count(*) OVER (PARTITION BY doc_id, ahead) > 1 AS recurs
    FROM {_build_words_sql("documents", "doc_id", _TEXT, _NON_WHITESPACE_PATTERN, 3)}),
by_words AS (
    SELECT doc_id, count(*) AS words, sum(length(word)) AS chars, count_if(covered) AS repeats
    FROM (SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING)
                    AS covered FROM windows)
    GROUP BY doc_id),
lines AS (
    SELECT *, array_to_string(regexp_extract_all(line, '{_NON_WHITESPACE_PATTERN}'), '') AS squeezed
    FROM (SELECT doc_id, source, md5(text) AS content, unnest(string_split(text, chr(10))) AS line
          FROM documents)
    WHERE squeezed <> ''),
judged AS (
    SELECT *, count(DISTINCT content) OVER (
        PARTITION BY source, regexp_replace(lower(squeezed), '[0-9]', '0', 'g')
    ) > greatest(4, least(100, count(DISTINCT content) OVER (PARTITION BY source) / 100)) AS goes
    FROM lines),
by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count_if(goes) AS lines_gone,
           sum(length(squeezed)) FILTER (goes) AS chars_gone
    FROM judged GROUP BY doc_id)
SELECT doc_id, coalesce(words, 0) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeats, 0)::BIGINT AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed OR is_depleted) AS kept, coalesce(lines_gone, 0)::BIGINT AS n_lines_removed,
       coalesce(chars_gone, 0)::BIGINT AS word_chars_removed, is_depleted AS depleted
FROM (SELECT *, coalesce(chars - chars_gone < greatest(120, 0.3 * chars), false) AS is_depleted
      FROM documents LEFT JOIN by_words USING (doc_id) LEFT JOIN by_lines USING (doc_id))"""

REPEATED_BYTES_SQL = f"""
WITH suffixes AS (
    SELECT doc_id, place, data[place:place + 99] AS ahead
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place
          FROM (SELECT doc_id, encode({_TEXT}) AS data FROM documents))),
windows AS (
    SELECT doc_id, place, ahead[1:1] AS byte, octet_length(ahead) = 100
           AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM suffixes),
bytes AS (
    SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_removal
    FROM (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING)
                    AS goes FROM windows))
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (goes AND NOT follows_removal) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT goes), '')))
           AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id) GROUP BY doc_id"""
