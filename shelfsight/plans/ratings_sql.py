"""DuckDB reference queries for :mod:`shelfsight.plans.ratings`."""

_RATED = "(FROM ratings WHERE book_rating IS NOT NULL)"
_AVG_EXPLICIT = "avg(book_rating) FILTER (book_rating <> 0) AS avg_explicit"

RATING_COUNT = f"SELECT count(*) AS n_ratings FROM {_RATED}"

RATING_HISTOGRAM = (
    f"SELECT book_rating, count(*) AS n_ratings FROM {_RATED} GROUP BY ALL"
)

IMPLICIT_EXPLICIT_COUNTS = f"""
SELECT 'implicit' AS kind, count(*) AS n_ratings FROM {_RATED} WHERE book_rating = 0
UNION ALL SELECT 'explicit', count(*) FROM {_RATED} WHERE book_rating <> 0
UNION ALL SELECT 'total', count(*) FROM {_RATED}"""

AVG_RATING_BY_LOCATION = f"""
SELECT location, sum(book_rating) AS rating_sum, count(*) AS n_ratings,
       avg(book_rating) AS avg_rating
FROM {_RATED} JOIN users USING (user_id) GROUP BY ALL"""

RATINGS_PER_LOCATION = f"SELECT location, n_ratings FROM ({AVG_RATING_BY_LOCATION})"

TOP_LOCATIONS = f"""
{RATINGS_PER_LOCATION} WHERE location IS NOT NULL ORDER BY n_ratings DESC, location LIMIT 1"""

RATINGS_PER_USER = f"SELECT user_id, count(*) AS n_ratings FROM {_RATED} GROUP BY ALL"

RATINGS_PER_AUTHOR = f"""
SELECT book_author, count(*) AS n_ratings FROM {_RATED} JOIN books USING (isbn) GROUP BY ALL"""

JOIN_USERS_RATINGS = (
    "SELECT user_id, location, book_rating FROM ratings JOIN users USING (user_id)"
)

JOIN_BOOKS_RATINGS = (
    "SELECT isbn, book_author, book_rating FROM ratings JOIN books USING (isbn)"
)


def _key_integrity_sql(dim_table: str, key: str) -> str:
    dim_keys = f"(SELECT {key} FROM {dim_table} WHERE {key} IS NOT NULL)"
    return f"""
    SELECT '{dim_table}' AS side,
        count(*) FILTER ({key} IS NULL) AS n_null_key,
        count({key}) FILTER ({key} NOT IN {dim_keys}) AS n_orphans,
        count(*) FILTER ({key} IN {dim_keys}) AS n_matched,
        (SELECT count(*) FROM ratings JOIN {dim_table} USING ({key})) AS n_joined,
        (SELECT count(*) FROM (FROM {dim_keys} GROUP BY {key} HAVING count(*) > 1))
            AS n_repeated_keys,
        (SELECT count(*) FROM ({dim_keys} EXCEPT SELECT {key} FROM ratings)) AS n_unrated_keys
    FROM ratings"""


KEY_INTEGRITY_REPORT = f"""
{_key_integrity_sql("users", "user_id")} UNION ALL {_key_integrity_sql("books", "isbn")}"""

_NORMALIZED_ISBN = """lpad(nullif(regexp_extract(
    upper(translate(isbn, ' -', '')), '^[^0-9]*([0-9]{7,9}[0-9X])$', 1), ''), 10, '0')"""

REPAIRABLE_BOOK_KEYS = f"""
SELECT isbn, listed_isbn, count(*) AS n_ratings
FROM (SELECT isbn, {_NORMALIZED_ISBN} AS tidy FROM ratings ANTI JOIN books USING (isbn))
JOIN (SELECT {_NORMALIZED_ISBN} AS tidy, min(isbn) AS listed_isbn
      FROM books GROUP BY tidy HAVING count(DISTINCT isbn) = 1) USING (tidy)
GROUP BY ALL"""

LOCATION_ROLLUP = f"""
WITH places AS (
    SELECT user_id, p[3] AS country, p[2] AS region, p[1] AS city
    FROM (
        SELECT user_id, string_split(location, ',') AS pieces,
               if(len(pieces) = 3, [lower(trim(x, ' ')) FOR x IN pieces], ['', '', '']) AS p
        FROM users))
SELECT CASE grouping(country, region, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, region, city, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(book_rating) AS avg_rating
FROM {_RATED} JOIN places USING (user_id)
GROUP BY ROLLUP (country, region, city) HAVING count(*) > 0"""

RATINGS_BY_AGE_BAND = f"""
SELECT (10 * floor(age / 10))::INT AS age_band, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg((book_rating = 0)::INT) AS implicit_share,
       {_AVG_EXPLICIT}
FROM {_RATED} JOIN users USING (user_id) GROUP BY ALL"""

RATINGS_BY_PUBLISHER_DECADE = f"""
SELECT publisher,
       CASE WHEN regexp_full_match(year_publication, '[0-9]{{4}}')
            THEN year_publication::INT // 10 * 10 END AS decade,
       count(DISTINCT isbn) AS n_books, count(*) AS n_ratings, {_AVG_EXPLICIT}
FROM {_RATED} JOIN books USING (isbn) GROUP BY ALL"""

BOOK_RATING_SUMMARY = f"""
SELECT isbn, count(book_rating) AS n_ratings, count(DISTINCT user_id) AS n_readers,
       count(*) FILTER (book_rating <> 0) AS n_explicit, {_AVG_EXPLICIT},
       median(book_rating) FILTER (book_rating <> 0) AS median_explicit
FROM (SELECT DISTINCT isbn FROM books WHERE isbn IS NOT NULL) LEFT JOIN {_RATED} USING (isbn)
GROUP BY ALL"""

TOP_RATED_AUTHORS = f"""
SELECT row_number() OVER (ORDER BY avg_explicit DESC, n_explicit DESC, book_author)::INT AS place, *
FROM (
    SELECT book_author, count(*) AS n_explicit, {_AVG_EXPLICIT}
    FROM ratings JOIN books USING (isbn)
    WHERE book_rating <> 0 AND book_author IS NOT NULL GROUP BY ALL HAVING count(*) >= 10)
QUALIFY place <= 100"""

TOP_AUTHORS_PER_LOCATION = f"""
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY n_ratings DESC, book_author)::INT AS place,
       book_author, n_ratings
FROM (
    SELECT location, book_author, count(*) AS n_ratings
    FROM {_RATED} JOIN users USING (user_id) JOIN books USING (isbn)
    WHERE location IS NOT NULL AND book_author IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3"""

USER_ACTIVITY_DISTRIBUTION = f"""
WITH activity AS (
    SELECT user_id, count(book_rating) AS n_ratings
    FROM (SELECT user_id FROM users UNION SELECT user_id FROM ratings)
    LEFT JOIN {_RATED} USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT n_ratings, count(*) AS n_users, (sum(count(*)) OVER heavier)::BIGINT AS n_users_at_least,
       sum(sum(n_ratings)) OVER heavier / nullif(sum(sum(n_ratings)) OVER (), 0)
           AS rating_share_at_least
FROM activity GROUP BY n_ratings WINDOW heavier AS (ORDER BY n_ratings DESC)"""

# Exact counts used to validate the approximate results.
EXACT_READERS_PER_AUTHOR = f"""
SELECT book_author, count(*) AS n_ratings, count(DISTINCT user_id) AS n_readers
FROM {_RATED} JOIN books USING (isbn) WHERE user_id IS NOT NULL GROUP BY ALL"""

UNIFY_AUTHOR_NAMES = r"""
WITH spellings AS (
    SELECT book_author, count(*) AS n_rows,
           regexp_extract_all(nfc_normalize(lower(book_author)), '[^\t-\r\x1c-\x1f\x85\p{Z}]+') w,
           len(w) > 1 AND length(w[1]) = 2 AND w[1] LIKE '%.' AS abbreviated
    FROM books GROUP BY book_author HAVING len(w) > 0),
authors AS (
    SELECT *, coalesce((
        SELECT any_value(f.w) FROM spellings f
        WHERE s.abbreviated AND NOT f.abbreviated
          AND unicode(f.w[1]) = unicode(s.w[1]) AND f.w[2:] = s.w[2:]
        HAVING count(DISTINCT f.w) = 1), w) AS author
    FROM spellings s),
sizes AS (
    SELECT author, count(DISTINCT isbn) AS n_books, count(book_rating) AS n_ratings
    FROM (SELECT DISTINCT author, isbn FROM authors JOIN books USING (book_author))
    LEFT JOIN ratings USING (isbn) GROUP BY author)
SELECT book_author,
       first(book_author) OVER (PARTITION BY author ORDER BY abbreviated, n_rows DESC, book_author)
           AS author_name,
       n_books, n_ratings
FROM authors JOIN sizes USING (author)"""
