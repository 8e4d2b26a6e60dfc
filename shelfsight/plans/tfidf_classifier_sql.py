"""DuckDB SQL equivalents of the plans in :mod:`shelfsight.plans.tfidf_classifier`."""

from shelfsight.plans.sql_fragments import (
    ACCURACY,
    CLASS_FILE_LINES,
    FEED_REVIEWS,
    LONG_TOKENS,
    TEST,
    TRAINING,
    TRAINING_LINES,
    bucket_counts,
    count_predictions,
    hashed_terms,
    terms,
    tfidf_model,
    tfidf_predictions,
)

TFIDF_CLASSIFIER_JOB = f"""
SELECT split, {ACCURACY} FROM {tfidf_predictions(TRAINING_LINES, CLASS_FILE_LINES)} GROUP BY ALL"""

TOKENS_MIN_LENGTH = f"SELECT doc_id, label, {LONG_TOKENS} AS tokens FROM reviews"

HASHING_TF = f"SELECT doc_id, bucket, tf FROM {bucket_counts('reviews')}"

IDF_WEIGHTS = f"WITH {tfidf_model(TRAINING)} FROM idfs"

TFIDF_FEATURES = f"""
WITH {tfidf_model(TRAINING)}
SELECT doc_id, bucket, split, label, tf * coalesce(idf, 0) AS weight
FROM {bucket_counts(f"(FROM {TRAINING} UNION ALL FROM {TEST})")} LEFT JOIN idfs USING (bucket)"""

TFIDF_NB_TRAIN = f"""
WITH {tfidf_model(TRAINING)}
SELECT label, bucket, coalesce(sums.weight_sum, 0) AS weight_sum,
       ln((coalesce(sums.weight_sum, 0) + 1) / denominator) AS theta, log_prior
FROM idfs JOIN classes ON df >= 2 LEFT JOIN sums USING (label, bucket)"""

_PREDICTIONS = tfidf_predictions(TRAINING, TEST)

TFIDF_NB_PREDICT = (
    f"SELECT doc_id, label, score_0, score_1, prediction FROM {_PREDICTIONS}"
)

TFIDF_NB_ACCURACY = f"SELECT {ACCURACY} FROM {_PREDICTIONS}"

TFIDF_NB_WORST_ERRORS = f"""
SELECT row_number() OVER (ORDER BY round(margin, 6) DESC, doc_id)::INT AS place, *
FROM (
    SELECT doc_id, label, abs(score_1 - score_0) AS margin
    FROM {_PREDICTIONS} WHERE prediction <> label)
QUALIFY place <= 100"""

TFIDF_NB_PARAMETER_SWEEP = " UNION ALL ".join(
    f"""SELECT {n_buckets} AS n_buckets, {min_df} AS min_df, {ACCURACY}
    FROM {tfidf_predictions(TRAINING, TEST, n_buckets, min_df)}"""
    for n_buckets in (1 << 12, 1 << 16, 1 << 20)
    for min_df in (1, 2, 5)
)

TFIDF_NB_SCORE_NEW_REVIEWS = f"""
SELECT doc_id AS review_id, score_0, score_1, prediction
FROM {tfidf_predictions(TRAINING, FEED_REVIEWS)}"""

HASH_COLLISION_REPORT = f"""
WITH placed AS (
    SELECT n_buckets, hash % n_buckets AS bucket, term, n,
           count(term) OVER (PARTITION BY n_buckets, hash % n_buckets) > 1 AS collides
    FROM unnest([16384, 65536, 262144, 1048576, 4194304]) sizes(n_buckets)
    LEFT JOIN (
        FROM (SELECT term, count(*) AS n FROM {terms(TRAINING, LONG_TOKENS)} GROUP BY term)
        JOIN {hashed_terms(TRAINING)} USING (term)) ON true)
SELECT n_buckets, count(term) AS n_terms, count(DISTINCT bucket) AS n_used,
       count(*) FILTER (collides) AS n_colliding_terms,
       coalesce(sum(n) FILTER (collides), 0)::BIGINT AS n_colliding_tokens
FROM placed GROUP BY n_buckets"""

REVIEW_KEYWORDS = f"""
WITH idfs AS (
    SELECT term, ln(((SELECT count(*) FROM {TRAINING}) + 1) / (count(DISTINCT doc_id) + 1)) AS idf
    FROM {terms(TRAINING, LONG_TOKENS)} GROUP BY term HAVING count(DISTINCT doc_id) >= 2),
weights AS (
    SELECT doc_id, term, count(*) * any_value(idf) AS weight
    FROM {terms("reviews", LONG_TOKENS)} JOIN idfs USING (term) GROUP BY doc_id, term)
SELECT doc_id,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(weight, 9) DESC, term)::INT AS place,
       term, weight
FROM weights WHERE weight > 0 QUALIFY place <= 5"""

CLASSIFIER_AGREEMENT = f"""
SELECT c.label, c.prediction AS count_prediction, t.prediction AS tfidf_prediction,
       count(*) AS n_docs
FROM {count_predictions(TRAINING, TEST)} c JOIN {_PREDICTIONS} t USING (doc_id) GROUP BY ALL"""

REVIEW_DRIFT_REPORT = f"""
WITH feed AS (
    SELECT DISTINCT review_id, date_trunc('week', posted_at)::DATE AS week_start, text
    FROM review_feed),
weeks AS (SELECT week_start, count(*) AS n_reviews FROM feed GROUP BY ALL),
counts AS (
    SELECT week_start, term, count(*) FILTER (is_new) AS n, count(*) FILTER (NOT is_new) AS m
    FROM (SELECT week_start, term, true AS is_new FROM {terms("feed", LONG_TOKENS)}
          UNION ALL SELECT week_start, term, false FROM weeks, {terms(TRAINING, LONG_TOKENS)})
    GROUP BY ALL),
shares AS (
    SELECT *, n / nullif(sum(n) OVER w, 0) AS p, m / nullif(sum(m) OVER w, 0) AS q
    FROM counts WINDOW w AS (PARTITION BY week_start))
SELECT weeks.week_start, n_reviews, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(n) FILTER (m = 0), 0)::BIGINT AS n_unseen,
       sum(if(p = 0, 0, p * log2(2 * p / (p + q))) + if(q = 0, 0, q * log2(2 * q / (p + q)))) / 2
           AS divergence,
       first(term ORDER BY round(p - q, 12) DESC, term) FILTER (p > 0 AND q >= 0) AS rising_term
FROM weeks LEFT JOIN shares ON shares.week_start IS NOT DISTINCT FROM weeks.week_start
GROUP BY ALL"""
