"""DuckDB reference SQL for the queries in :mod:`shelfsight.plans.count_classifier`."""

from shelfsight.plans.sql_fragments import (
    ACCURACY,
    FEED_REVIEWS,
    LENGTH_RULES,
    TEST,
    TEST_LINES,
    TRAINING,
    TRAINING_LINES,
    WORDS,
    count_model,
    count_predictions,
    terms,
)


def _job_sql(compat: bool) -> str:
    return f"""
    SELECT count(*) AS n_docs, count(*) FILTER (label > prediction) AS n_wrong_pos,
           count(*) FILTER (label < prediction) AS n_wrong_neg,
           1 - avg(abs(label - prediction)) AS accuracy
    FROM {count_predictions(TRAINING_LINES, TEST_LINES, compat)}"""


COUNT_CLASSIFIER_JOB = _job_sql(compat=False)
COUNT_CLASSIFIER_JOB_COMPAT = _job_sql(compat=True)

TOKENS_EXACT_LENGTH = f"""
FROM (
    SELECT doc_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS term
    FROM (SELECT doc_id, {WORDS} AS words FROM reviews))
WHERE length(term) = 3"""

DOC_TERM_COUNTS = (
    f"SELECT doc_id, term, count(*) AS tf FROM {terms('reviews')} GROUP BY ALL"
)

CLASS_STATISTICS = f"""
WITH {count_model(TRAINING)}
SELECT * EXCLUDE (denominator), 1 / denominator AS unseen_prob FROM classes"""

NB_TERM_PROBS = f"""
WITH {count_model(TRAINING)}
SELECT label, term, n, (n + 1) / denominator AS prob FROM counts JOIN classes USING (label)"""

NB_TERM_LOGLIK = f"""
WITH {count_model(TRAINING)},
bags AS (SELECT doc_id, term, count(*) AS tf FROM {terms(TEST)} WHERE length(term) = 3 GROUP BY ALL)
SELECT doc_id, c.label AS candidate, bags.term, tf, n IS NOT NULL AS seen,
       (coalesce(n, 0) + 1) / denominator AS prob, tf * ln(prob) AS loglik
FROM bags JOIN classes c ON true
LEFT JOIN counts ON counts.label = c.label AND counts.term = bags.term"""

_SCORE_COLUMNS = "score_0, score_1, prediction"
_PREDICTIONS = count_predictions(TRAINING, TEST)

NB_PREDICT = f"SELECT doc_id, label, {_SCORE_COLUMNS} FROM {_PREDICTIONS}"

NB_PREDICT_COMPAT = f"""
SELECT doc_id, label, {_SCORE_COLUMNS} FROM {count_predictions(TRAINING, TEST, compat=True)}"""

NB_ACCURACY = f"SELECT {ACCURACY} FROM {_PREDICTIONS}"

CLASS_ERROR_COUNTS = f"""
SELECT class AS label, n_docs, n_docs - hits AS n_wrong, n_predicted,
       hits / nullif(n_predicted, 0) AS class_precision, hits / nullif(n_docs, 0) AS class_recall,
       2 * hits / nullif(n_docs + n_predicted, 0) AS f1
FROM (
    SELECT class, count(*) FILTER (label = class) AS n_docs,
           count(*) FILTER (prediction = class) AS n_predicted,
           count(*) FILTER (label = class AND prediction = class) AS hits
    FROM (VALUES (0::DOUBLE), (1::DOUBLE)) c(class) LEFT JOIN {_PREDICTIONS} ON true
    GROUP BY class)"""

NB_ROC_AUC = f"""
WITH margins AS (SELECT label, round(score_1 - score_0, 6) AS margin FROM {_PREDICTIONS})
SELECT count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg, (
    SELECT avg((sign(p.margin - n.margin) + 1) / 2)
    FROM margins p JOIN margins n ON p.label = 1 AND n.label = 0) AS auc
FROM margins"""

NB_CALIBRATION = f"""
SELECT least(9, floor(10 * p))::INT AS bin, count(*) AS n_docs,
       count(*) FILTER (label = 1) AS n_positive, avg(p) AS mean_prob
FROM (SELECT label, 1 / (1 + exp(score_0 - score_1)) AS p FROM {_PREDICTIONS}) GROUP BY ALL"""

NB_INDICATIVE_TERMS = f"""
WITH {count_model(TRAINING)},
contrasts AS (
    SELECT own.label, own.term, own.n AS n_own, coalesce(other.n, 0) AS n_other,
           ((n_own + 1) / c.denominator) / ((n_other + 1) / coalesce(d.denominator, 1))
               AS likelihood_ratio
    FROM counts own
    LEFT JOIN counts other ON other.term = own.term AND other.label <> own.label
    JOIN classes c ON c.label = own.label
    LEFT JOIN classes d ON d.label <> own.label)
SELECT label, row_number() OVER (
           PARTITION BY label ORDER BY (n_own + 1) / (n_other + 1) DESC, term)::INT AS place,
       term, n_own, n_other, likelihood_ratio
FROM contrasts QUALIFY place <= 50"""

NB_VOCABULARY_COVERAGE = f"""
WITH {count_model(TRAINING)},
known AS (
    SELECT term, CASE WHEN count(*) = 2 THEN 'both' WHEN max(label) = 1 THEN 'positive_only'
                      ELSE 'negative_only' END AS holders
    FROM counts GROUP BY term)
SELECT label, if(length(term) = 3, coalesce(holders, 'unseen'), 'other_length') AS status,
       count(*) AS n_tokens, count(DISTINCT term) AS n_terms, count(DISTINCT doc_id) AS n_docs
FROM {terms(TEST)} LEFT JOIN known USING (term) GROUP BY ALL"""


def _fold_accuracy_sql(fold: int) -> str:
    labeled = "FROM reviews WHERE label IN (0, 1)"
    in_fold = f"(doc_id % 5 + 5) % 5 = {fold}"
    predictions = count_predictions(
        f"({labeled} AND NOT {in_fold})", f"({labeled} AND {in_fold})"
    )
    return f"SELECT {fold} AS fold, {ACCURACY} FROM {predictions} HAVING count(*) > 0"


NB_CROSS_VALIDATION = " UNION ALL ".join(map(_fold_accuracy_sql, range(5)))

NB_PARAMETER_SWEEP = " UNION ALL ".join(
    f"""SELECT '{rule}' AS length_rule, {smoothing}::DOUBLE AS smoothing, {ACCURACY}
    FROM {count_predictions(TRAINING, TEST, rule=rule, smoothing=smoothing)}"""
    for rule in LENGTH_RULES
    for smoothing in (0.25, 1.0, 4.0)
)


def _self_training_ctes(iteration: int) -> str:
    training = f"""(
        SELECT label, text FROM {TRAINING}
        UNION ALL
        SELECT prediction, text FROM feed_{iteration - 1} JOIN {FEED_REVIEWS} USING (doc_id))"""
    training = training if iteration else TRAINING
    return f"""
    feed_{iteration} AS MATERIALIZED {count_predictions(training, FEED_REVIEWS)},
    report_{iteration} AS (
        SELECT {iteration} AS iteration,
               (SELECT count(*) FROM feed_{iteration} WHERE prediction = 1) AS n_feed_positive,
               count(*) AS n_docs, count(*) FILTER (prediction = label) AS n_correct
        FROM {count_predictions(training, TEST)})"""


NB_SELF_TRAINING = f"""
WITH {", ".join(map(_self_training_ctes, range(4)))}
FROM report_0 UNION ALL FROM report_1 UNION ALL FROM report_2 UNION ALL FROM report_3"""

NB_MODEL_UPDATE = f"""
WITH {count_model(f"(FROM {TRAINING} UNION ALL BY NAME FROM {TRAINING_LINES})")},
added AS (SELECT label, term, count(*) AS delivered FROM {terms(TRAINING_LINES)} GROUP BY ALL)
SELECT label, term, n, coalesce(delivered, 0) AS n_added, (n + 1) / denominator AS prob
FROM counts JOIN classes USING (label) LEFT JOIN added USING (label, term)"""

NB_LABEL_UNLABELED = f"""
SELECT doc_id, {_SCORE_COLUMNS} FROM {count_predictions(TRAINING, "(FROM reviews WHERE label IS NULL)")}"""

SENTIMENT_BY_AUTHOR = f"""
SELECT book_author, count(*) AS n_reviews, count(*) FILTER (prediction = 1) AS n_positive,
       avg(prediction) AS positive_share
FROM {count_predictions(TRAINING, FEED_REVIEWS)} JOIN books USING (isbn) GROUP BY ALL"""

SENTIMENT_BY_RATING = f"""
SELECT book_rating, count(*) AS n_reviews, count(*) FILTER (prediction = 1) AS n_positive,
       avg(prediction) AS positive_share
FROM {count_predictions(TRAINING, FEED_REVIEWS)}
JOIN (
    FROM rating_feed WHERE book_rating > 0 AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, isbn ORDER BY rated_at DESC, event_id DESC) = 1
) USING (user_id, isbn)
GROUP BY ALL"""

# Exact counts used to validate the sketch estimates.
EXACT_TERM_COUNTS = (
    f"SELECT label, term, count(*) AS n FROM {terms(TRAINING)} GROUP BY ALL"
)
