import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col, concat_ws, translate, when

from shelfsight.llm import queries
from shelfsight.llm.quality import LineLimits, apply_quality_rules
from tests.llm.corpus import generate_text
from tests.support import assert_rows, make_df, get_physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words),
    )


def compute_quality_brute_force(documents):
    def normalize_lines(text):
        lines = re.sub("[0-9]", "0", text.lower()).split("\n")
        return [
            normalized
            for line in lines
            if (normalized := "".join(WORD_PATTERN.findall(line)))
        ]

    texts_by_line = defaultdict(set)
    for row in documents:
        for line in normalize_lines(row.text or ""):
            texts_by_line[row.source, line].add(row.text)
    for row in documents:
        metrics = compute_base_metrics(row.text or "")
        removed_lengths = [
            len(x)
            for x in normalize_lines(row.text or "")
            if len(texts_by_line[row.source, x]) > 4
        ]
        is_low_content = bool(removed_lengths) and metrics[1] - sum(
            removed_lengths
        ) < max(120, 0.3 * metrics[1])
        yield row.doc_id, *metrics, not (is_low_content or metrics[-1]), len(
            removed_lengths
        ), sum(removed_lengths), is_low_content


def test_matches_brute_force_without_python_udfs_or_text_shuffle(
    spark, any_corpus, as_if_large
):
    result = queries.quality_verdicts(spark, any_corpus)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    assert not re.search(r"Exchange\nInput .*(text|row)#", formatted_plan)
    documents = queries.read_table(spark, any_corpus, "documents").collect()
    assert_rows(result, list(compute_quality_brute_force(documents)))


def test_removes_boilerplate_lines_per_host(spark):
    menu = generate_text("menu", 60)
    article = generate_text("article", 60)
    rows = [
        *(
            (i, f"{menu}\n\n{generate_text(i, 60)}\n  PAGE  {i}", "big")
            for i in range(5)
        ),
        (5, f"{menu.upper()}\nfew words of its own", "big"),
        (6, f"{menu}\npage 6", "other"),
        *((i, article, "big") for i in range(7, 17)),
    ]
    documents = make_df(spark, rows, "doc_id BIGINT, text STRING, site STRING")
    expected = [
        *((i, f"\n{generate_text(i, 60)}", True) for i in range(5)),
        (5, "few words of its own", False),
        *((i, text, True) for i, text, _ in rows[6:]),
    ]
    result = apply_quality_rules(documents, host="site")
    assert_rows(result.select("doc_id", "cleaned_text", "kept"), expected)


def test_line_frequency_threshold_scales_with_host_size(spark):
    unique_line = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    shared_line = when(col("id") % 1000 < 8, "eight").when(
        col("id") % 1000 < 20, "twelve"
    )
    documents = spark.range(1100).select(
        col("id").alias("doc_id"),
        concat_ws("\n", unique_line, shared_line).alias("text"),
        when(col("id") < 1000, "large").alias("source"),
    )
    result = apply_quality_rules(
        documents, limits=LineLimits(max_share=0.05, max_documents=10)
    )
    assert_rows(
        result.groupBy("source").sum("word_chars_removed"), [("large", 72), (None, 112)]
    )
