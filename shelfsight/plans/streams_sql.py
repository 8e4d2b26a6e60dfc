"""DuckDB reference queries for the final results of :mod:`shelfsight.plans.streams`."""

from shelfsight.plans.sql_fragments import (
    EVENTS,
    FEED_REVIEWS,
    TRAINING,
    TRAINING_LINES,
    count_model,
    count_predictions,
    validated_lines,
)

_DATED_RATINGS = (
    f"(FROM {EVENTS} WHERE book_rating IS NOT NULL AND rated_at IS NOT NULL)"
)

STREAM_LOAD_RATINGS = f"""
SELECT file_name, count(*) FILTER (verdict = 'header') AS n_headers,
       count(*) FILTER (verdict = 'ok') AS n_loaded,
       count(*) FILTER (verdict NOT IN ('header', 'ok')) AS n_rejected,
       coalesce(sum(try_cast(f[3] AS DOUBLE)) FILTER (verdict = 'ok'), 0) AS rating_sum
FROM {validated_lines("ratings")} GROUP BY file_name"""

STREAM_DAILY_RATING_HISTOGRAM = f"""
SELECT rated_at::DATE AS rated_day, book_rating, count(*) AS n_ratings,
       count(*) FILTER (received_at > rated_at + INTERVAL 24 HOURS) AS n_late
FROM {_DATED_RATINGS} GROUP BY ALL"""

STREAM_LOCATION_AVERAGES = f"""
SELECT location, sum(book_rating) AS rating_sum, count(*) AS n_ratings,
       avg(book_rating) AS avg_rating
FROM {EVENTS} JOIN users USING (user_id) WHERE book_rating IS NOT NULL GROUP BY ALL"""

STREAM_TRENDING_AUTHORS = f"""
SELECT window_start, row_number() OVER (
           PARTITION BY window_start ORDER BY n_ratings DESC, book_author)::INT AS place,
       book_author, n_ratings
FROM (
    SELECT rated_at::DATE - days_back::INT AS window_start, book_author, count(*) AS n_ratings
    FROM {_DATED_RATINGS} JOIN books USING (isbn), range(7) days(days_back)
    WHERE book_author IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

STREAM_LATEST_RATINGS = f"""
SELECT user_id, isbn, event_id, book_rating, rated_at FROM {_DATED_RATINGS}
WHERE user_id IS NOT NULL AND isbn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1"""

STREAM_RATING_SESSIONS = f"""
WITH gaps AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
    FROM {_DATED_RATINGS} WHERE user_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY user_id ORDER BY rated_at) AS session
    FROM gaps)
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_ratings,
       count(*) FILTER (book_rating <> 0) AS n_explicit
FROM numbered GROUP BY user_id, session"""

STREAM_RATED_REVIEWS = """
SELECT DISTINCT review_id, event_id, user_id, isbn, book_rating, posted_at, rated_at
FROM review_feed JOIN rating_feed USING (user_id, isbn)
WHERE book_rating <> 0
  AND rated_at BETWEEN posted_at - INTERVAL 1 HOUR AND posted_at + INTERVAL 1 HOUR"""

STREAM_NB_TRAINING = f"""
WITH {count_model(TRAINING_LINES)}
SELECT label, term, n, (n + 1) / denominator AS prob, prior
FROM counts JOIN classes USING (label)"""

STREAM_NB_SCORING = f"""
SELECT doc_id AS review_id, isbn, score_0, score_1, prediction
FROM {count_predictions(TRAINING, FEED_REVIEWS)}"""
