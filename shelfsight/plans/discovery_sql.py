"""DuckDB reference queries for the deterministic plans in :mod:`shelfsight.plans.discovery`."""

_EXPLICIT_RATINGS = (
    "(FROM ratings WHERE user_id IS NOT NULL AND isbn IS NOT NULL AND book_rating > 0)"
)

SIMILAR_BOOKS = f"""
WITH entries AS (SELECT user_id, isbn, avg(book_rating) AS value FROM {_EXPLICIT_RATINGS} GROUP BY ALL),
normed AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY isbn)) AS norm FROM entries),
pairs AS (
    SELECT a.isbn, b.isbn AS other_isbn, count(*) AS n_common,
           sum(a.value * b.value) / any_value(a.norm * b.norm) AS cosine
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.isbn <> b.isbn
    GROUP BY a.isbn, b.isbn HAVING count(*) >= 3)
SELECT isbn, row_number() OVER (
           PARTITION BY isbn ORDER BY round(cosine, 9) DESC, other_isbn)::INT AS place,
       other_isbn, n_common, cosine
FROM pairs QUALIFY place <= 10"""

READER_BOOK_COMPONENTS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT user_id, isbn FROM {_EXPLICIT_RATINGS}),
spread(isbn, component) USING KEY (isbn) AS (
    SELECT DISTINCT isbn, isbn FROM links
    UNION ALL
    SELECT links.isbn, min(offers.component)
    FROM (SELECT user_id, min(component) AS component FROM spread JOIN links USING (isbn)
          GROUP BY user_id) offers
    JOIN links USING (user_id)
    JOIN recurring.spread held ON held.isbn = links.isbn AND offers.component < held.component
    GROUP BY links.isbn),
sizes AS (
    SELECT component, count(DISTINCT isbn) AS n_books, count(DISTINCT user_id) AS n_users
    FROM spread JOIN links USING (isbn) GROUP BY component)
SELECT isbn, component, n_books, n_users FROM spread JOIN sizes USING (component)"""


def _bias_cte(name: str, key: str, other_cte: str, other_key: str) -> str:
    return f"""
    {name} AS MATERIALIZED (
        SELECT {key}, count(*) AS n,
               sum(book_rating - (FROM mean) - effect) / (count(*) + 5) AS effect
        FROM {_EXPLICIT_RATINGS} JOIN {other_cte} USING ({other_key}) GROUP BY {key})"""


_ITERATIONS = ", ".join(
    _bias_cte(f"books_{i}", "isbn", f"users_{i - 1}", "user_id")
    + ", "
    + _bias_cte(f"users_{i}", "user_id", f"books_{i}", "isbn")
    for i in range(1, 11)
)

USER_BOOK_BIASES = f"""
WITH mean AS (SELECT avg(book_rating) FROM {_EXPLICIT_RATINGS}),
users_0 AS (SELECT DISTINCT user_id, 0 AS effect FROM {_EXPLICIT_RATINGS}),
{_ITERATIONS}
SELECT 'user' AS kind, user_id AS item, n AS n_ratings, (FROM mean) + effect AS adjusted_mean
FROM users_10
UNION ALL SELECT 'book', isbn, n, (FROM mean) + effect FROM books_10"""
