"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

The queries implement each definition directly, without the optimizations that the Spark
code needs at scale, so the two implementations can be checked against each other.
"""

TRAINING = "(FROM reviews WHERE split = 'train' AND label IN (0, 1))"
TEST = "(FROM reviews WHERE split = 'test' AND label IN (0, 1))"
FEED_REVIEWS = (
    "(SELECT DISTINCT review_id AS doc_id, user_id, isbn, text FROM review_feed)"
)
EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
CLASS_FILE_LINES = """(
    SELECT line_id AS doc_id, split_part(file_name, '_', 1) AS split,
           contains(file_name, 'pos')::DOUBLE AS label, line AS text
    FROM review_lines
    WHERE file_name IN ('train_pos.txt', 'train_neg.txt', 'test_pos.txt', 'test_neg.txt'))"""
TRAINING_LINES = f"(FROM {CLASS_FILE_LINES} WHERE split = 'train')"
TEST_LINES = f"(FROM {CLASS_FILE_LINES} WHERE split = 'test')"

_NORMALIZED = "lower(translate(coalesce(text, ''), ',.-', '   '))"
WORDS = rf"regexp_extract_all({_NORMALIZED}, '[^\t-\r\x1c-\x1f\x85\p{{Z}}]+')"
LONG_TOKENS = f"list_filter(string_split({_NORMALIZED}, ' '), lambda t: length(t) >= 3)"
LENGTH_RULES = {
    "exactly_3": "length(term) = 3",
    "at_least_3": "length(term) >= 3",
    "any": "true",
}

# Dump kind -> (table, header word, field count predicate on ``f``, regex for the third field).
DUMPS = {
    "ratings": ("rating_lines", "User-ID", "len(f) >= 3", "-?[0-9]+([.][0-9]+)?"),
    "users": ("user_lines", "User-ID", "len(f) = 3", "NULL|[0-9]{1,9}"),
    "books": ("book_lines", "ISBN", "len(f) >= 8", ".*"),
}

ACCURACY = """count(*) AS n_docs, count(*) FILTER (prediction = label) AS n_correct,
    avg((prediction = label)::INT) AS accuracy"""


def terms(documents: str, tokens_expr: str = WORDS) -> str:
    """Build a subquery that explodes documents into one row per token occurrence."""
    return f"(SELECT * EXCLUDE (text), unnest({tokens_expr}) AS term FROM {documents})"


def validated_lines(kind: str) -> str:
    """Build a subquery of dump lines with unquoted fields ``f`` and a validation ``verdict``."""
    table, header_word, field_count_check, third_field_pattern = DUMPS[kind]
    field_pattern = '("([^"]|"")*"|[^";]*)'
    return f"""(
    SELECT *, '{header_word}' AS header_word, CASE
        WHEN line = '' THEN 'blank'
        WHEN NOT regexp_full_match(line, '{field_pattern}(;{field_pattern})*') THEN 'bad_quotes'
        WHEN f[1] = '{header_word}' THEN 'header'
        WHEN NOT ({field_count_check}) THEN 'field_count'
        WHEN NOT regexp_full_match(f[3], '{third_field_pattern}') THEN 'bad_number'
        ELSE 'ok' END AS verdict
    FROM (
        SELECT *, list_transform(
            regexp_extract_all(line || ';', '{field_pattern};', 1),
            lambda x: if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)) AS f
        FROM {table}))"""


def count_model(training: str, rule: str = "exactly_3", smoothing: float = 1.0) -> str:
    """Build the ``counts`` and ``classes`` CTEs for the count model."""
    return f"""
    counts AS (
        SELECT label, term, count(*) AS n FROM {terms(training)}
        WHERE {LENGTH_RULES[rule]} GROUP BY ALL),
    classes AS (
        SELECT label, n_docs, n_docs / sum(n_docs) OVER () AS prior,
               coalesce(tokens, 0)::BIGINT AS n_tokens, coalesce(distinct_terms, 0) AS vocab_size,
               (n_tokens + {smoothing} * (vocab_size + 1))::DOUBLE AS denominator
        FROM (SELECT label, count(*) AS n_docs FROM {training} GROUP BY ALL)
        LEFT JOIN (
            SELECT label, sum(n) AS tokens, count(*) AS distinct_terms FROM counts GROUP BY ALL
        ) USING (label))"""


def _predictions_sql(documents: str) -> str:
    return f"""
    SELECT d.* EXCLUDE (text), s0.score AS score_0, s1.score AS score_1,
           (s1.score > s0.score)::DOUBLE AS prediction
    FROM {documents} d
    JOIN scores s0 ON s0.doc_id = d.doc_id AND s0.candidate = 0
    JOIN scores s1 ON s1.doc_id = d.doc_id AND s1.candidate = 1"""


def count_predictions(
    training: str,
    documents: str,
    compat: bool = False,
    rule: str = "exactly_3",
    smoothing: float = 1.0,
) -> str:
    """Build a subquery that scores and classifies documents with the count model."""
    term_filter = "true" if compat else LENGTH_RULES[rule]
    prior_expr = "prior" if compat else "ln(prior)"
    return f"""(
    WITH {count_model(training, rule, smoothing)},
    scores AS (
        SELECT d.doc_id, c.label AS candidate, any_value({prior_expr}) + coalesce(
            sum(ln((coalesce(n, 0) + {smoothing}) / denominator)) FILTER (t.term IS NOT NULL), 0
        ) AS score
        FROM {documents} d
        LEFT JOIN (FROM {terms(documents)} WHERE {term_filter}) t USING (doc_id)
        JOIN classes c ON true
        LEFT JOIN counts ON counts.label = c.label AND counts.term = t.term
        GROUP BY d.doc_id, c.label)
    {_predictions_sql(documents)})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT) & 4294967295)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"(((({value}) << {bits}) | (({value}) >> {32 - bits})) & 4294967295)"


def _murmur3_mix_k1(k1: str) -> str:
    return _multiply_uint32(
        _rotate_left_uint32(_multiply_uint32(k1, 0xCC9E2D51), 15), 0x1B873593
    )


def hashed_terms(documents: str) -> str:
    """Build a subquery of distinct terms (3+ characters) and their 32-bit MurmurHash3, seed 42."""
    rotated_hash = _rotate_left_uint32(f"xor(h, {_murmur3_mix_k1('word')})", 13)
    return f"""(
    WITH bytes AS (
        SELECT term, strlen(term) AS size, list_transform(
            regexp_extract_all(hex(term) || '00000000', '..'), lambda x: ('0x' || x)::UBIGINT) AS b
        FROM (SELECT DISTINCT term FROM {terms(documents, LONG_TOKENS)})),
    words AS (
        SELECT term, size, list_transform(range(1, size + 2, 4),
            lambda i: b[i] | (b[i + 1] << 8) | (b[i + 2] << 16) | (b[i + 3] << 24)) AS w
        FROM bytes),
    body AS (
        SELECT term, size, w[-1] AS tail, list_reduce(list_prepend(42::UBIGINT, w[1:size // 4]),
            lambda h, word: ({rotated_hash} * 5 + {0xE6546B64}) & 4294967295) AS h
        FROM words),
    closed AS (SELECT term, xor(xor(h, {_murmur3_mix_k1("tail")}), size::UBIGINT) AS h FROM body),
    once AS (SELECT term, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM closed),
    twice AS (SELECT term, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM once)
    SELECT term, xor(h, h >> 16) AS hash FROM twice)"""


def bucket_counts(documents: str, n_buckets: int = 1 << 20) -> str:
    """Build a subquery of the term frequency ``tf`` per document and hash bucket."""
    return f"""(
    SELECT * EXCLUDE (term, hash), (hash % {n_buckets})::INT AS bucket, count(*) AS tf
    FROM {terms(documents, LONG_TOKENS)} JOIN {hashed_terms(documents)} USING (term)
    GROUP BY ALL)"""


def tfidf_model(training: str, n_buckets: int = 1 << 20, min_df: int = 2) -> str:
    """Build the ``hashed``, ``idfs``, ``sums`` and ``classes`` CTEs for the TF-IDF model."""
    n_docs = f"(SELECT count(*) FROM {training})"
    return f"""
    hashed AS MATERIALIZED {bucket_counts(training, n_buckets)},
    idfs AS (
        SELECT bucket, count(*) AS df,
               if(count(*) >= {min_df}, ln(({n_docs} + 1) / (count(*) + 1)), 0) AS idf
        FROM hashed GROUP BY bucket),
    sums AS (
        SELECT label, bucket, sum(tf * idf) AS weight_sum
        FROM hashed JOIN idfs USING (bucket) GROUP BY ALL),
    classes AS (
        SELECT c.label,
               ln(((SELECT count(*) FROM {training} t WHERE t.label = c.label) + 1)
                  / ({n_docs} + 2)) AS log_prior,
               (SELECT coalesce(sum(weight_sum), 0) FROM sums WHERE sums.label = c.label)
                  + {n_buckets} AS denominator
        FROM (VALUES (0::DOUBLE), (1::DOUBLE)) c(label))"""


def tfidf_predictions(
    training: str, documents: str, n_buckets: int = 1 << 20, min_df: int = 2
) -> str:
    """Build a subquery that scores and classifies documents with the TF-IDF model."""
    return f"""(
    WITH {tfidf_model(training, n_buckets, min_df)},
    scores AS (
        SELECT d.doc_id, c.label AS candidate, any_value(log_prior)
            + coalesce(sum(tf * idf * ln((coalesce(weight_sum, 0) + 1) / denominator)), 0) AS score
        FROM {documents} d
        LEFT JOIN {bucket_counts(documents, n_buckets)} b USING (doc_id)
        LEFT JOIN idfs USING (bucket)
        JOIN classes c ON true
        LEFT JOIN sums ON sums.label = c.label AND sums.bucket = b.bucket
        GROUP BY d.doc_id, c.label)
    {_predictions_sql(documents)})"""
