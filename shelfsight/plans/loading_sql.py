"""DuckDB reference queries for :mod:`shelfsight.plans.loading`."""

from shelfsight.plans.sql_fragments import (
    CLASS_FILE_LINES,
    DUMPS,
    EVENTS,
    validated_lines,
)

_RATING_COLUMNS = (
    "f[1] AS user_id, f[2] AS isbn, try_cast(trim(f[3], '\"') AS DOUBLE) book_rating"
)
_USER_COLUMNS = (
    "f[1] AS user_id, f[2] AS location, try_cast(trim(f[3], '\"') AS INT) AS age"
)
_BOOK_COLUMNS = """f[1] AS isbn, f[2] AS book_title, f[3] AS book_author, f[4] AS year_publication,
    f[5] AS publisher, f[6] AS image_s, f[7] AS image_m, f[8] AS image_l"""


def _load_sql(kind: str, columns: str) -> str:
    return f"SELECT {columns} FROM {validated_lines(kind)} WHERE verdict = 'ok'"


def _load_compat_sql(kind: str, columns: str) -> str:
    table, header_word, field_count_check, third_field_pattern = DUMPS[kind]
    return f"""
    SELECT {columns} FROM (SELECT line, string_split(line, ';') AS f FROM {table})
    WHERE NOT contains(line, '{header_word}') AND {field_count_check}
      AND regexp_full_match(trim(f[3], '"'), '{third_field_pattern}')"""


LOAD_RATINGS = _load_sql("ratings", _RATING_COLUMNS)
LOAD_USERS = _load_sql("users", _USER_COLUMNS)
LOAD_BOOKS = _load_sql("books", _BOOK_COLUMNS)

LOAD_RATINGS_COMPAT = _load_compat_sql("ratings", _RATING_COLUMNS)
LOAD_USERS_COMPAT = _load_compat_sql("users", _USER_COLUMNS)
LOAD_BOOKS_COMPAT = _load_compat_sql("books", _BOOK_COLUMNS)

LABELED_CORPUS_WITHOUT_IDS = f"SELECT split, label, text FROM {CLASS_FILE_LINES}"


def _report_sql(ratings_sql: str, users_sql: str, books_sql: str) -> str:
    return f"""
    WITH r AS ({ratings_sql}), u AS ({users_sql}), b AS ({books_sql}),
    places AS (
        SELECT location, count(*) AS n, avg(book_rating) AS mean
        FROM r JOIN u USING (user_id) GROUP BY ALL)
    SELECT 'location' AS section, location AS item, NULL::DOUBLE AS book_rating, n AS n_ratings,
           mean AS avg_rating FROM places
    UNION ALL (SELECT 'top_location', location, NULL, n, NULL FROM places
               ORDER BY n DESC, location LIMIT 1)
    UNION ALL SELECT 'total', NULL, NULL, count(*), NULL FROM r
    UNION ALL SELECT 'implicit', NULL, NULL, count(*), NULL FROM r WHERE book_rating = 0
    UNION ALL SELECT 'explicit', NULL, NULL, count(*), NULL FROM r WHERE book_rating <> 0
    UNION ALL SELECT 'histogram', NULL, book_rating, count(*), NULL FROM r GROUP BY book_rating
    UNION ALL SELECT 'user', user_id, NULL, count(*), NULL FROM r GROUP BY user_id
    UNION ALL SELECT 'author', book_author, NULL, count(*), NULL
              FROM r JOIN b USING (isbn) GROUP BY book_author"""


RATINGS_REPORT = _report_sql(LOAD_RATINGS, LOAD_USERS, LOAD_BOOKS)

RATINGS_REPORT_COMPAT = _report_sql(
    LOAD_RATINGS_COMPAT, LOAD_USERS_COMPAT, LOAD_BOOKS_COMPAT
)


def _validation_sql(kind: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, file_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id,
           count(*) FILTER (
               verdict = 'ok'
               AND (contains(line, header_word) OR contains(array_to_string(f, ''), ';'))
           ) AS n_misread
    FROM {validated_lines(kind)} GROUP BY ALL"""


VALIDATE_DUMP_LINES = " UNION ALL ".join(map(_validation_sql, DUMPS))

REJECTED_DUMP_LINES = " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, line_id, file_name, line, verdict AS reason
    FROM {validated_lines(kind)} WHERE verdict NOT IN ('ok', 'header')"""
    for kind in DUMPS
)


def _upsert_sql(table: str, key: str, columns: str) -> str:
    return f"""
    WITH latest AS (
        {_load_sql(table, columns)}
        QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_id DESC) = 1)
    SELECT *, 'updated' AS action FROM latest SEMI JOIN {table} USING ({key})
    UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN {table} USING ({key})
    UNION ALL SELECT *, 'kept' FROM {table} ANTI JOIN latest USING ({key})"""


UPSERT_USERS = _upsert_sql("users", "user_id", _USER_COLUMNS)
UPSERT_BOOKS = _upsert_sql("books", "isbn", _BOOK_COLUMNS)


def _merge_comparison_sql(
    section: str, group_col: str, key: str, table: str, merged_sql: str
) -> str:
    return f"""
    SELECT '{section}' AS section, {group_col} AS item,
           count(*) FILTER (NOT merged) AS n_before, count(*) FILTER (merged) AS n_after,
           avg(book_rating) FILTER (NOT merged) AS avg_before,
           avg(book_rating) FILTER (merged) AS avg_after
    FROM (
        SELECT false AS merged, {group_col}, book_rating FROM ratings JOIN {table} USING ({key})
        UNION ALL SELECT true, {group_col}, book_rating
        FROM (FROM ratings UNION ALL {LOAD_RATINGS}) JOIN ({merged_sql}) USING ({key}))
    WHERE book_rating IS NOT NULL GROUP BY ALL"""


APPLY_DUMP_JOB = f"""
{_merge_comparison_sql("location", "location", "user_id", "users", UPSERT_USERS)}
UNION ALL {_merge_comparison_sql("author", "book_author", "isbn", "books", UPSERT_BOOKS)}"""

REFRESH_USER_TOTALS = f"""
SELECT user_id, count(*) AS n_ratings, count(event_id) AS n_new, sum(book_rating) AS rating_sum,
       avg(book_rating) AS avg_rating
FROM (FROM ratings UNION ALL BY NAME FROM {EVENTS})
WHERE book_rating IS NOT NULL GROUP BY user_id"""

WRITE_ENRICHED_RATINGS = """
SELECT r.user_id, r.isbn, book_rating, if(book_rating = 0, 'implicit', 'explicit') AS kind,
       location, age, book_title, book_author,
       u.user_id IS NOT NULL AS user_found, b.isbn IS NOT NULL AS book_found
FROM ratings r LEFT JOIN users u ON u.user_id = r.user_id LEFT JOIN books b ON b.isbn = r.isbn
WHERE book_rating IS NOT NULL"""
