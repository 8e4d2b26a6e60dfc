"""Detect each file's licence from its own notices, or inherit it from an ancestor directory.

Notices and licence files are converted to sparse TF-IDF vectors of unigrams and bigrams, then
matched to templates by cosine similarity. Inheritance joins each distinct directory's ancestors to
the directories that contain a licence file. Only built-in Spark functions are used.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    ln,
    log1p,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from shelfsight.functions.numbers import rounded_sort_key
from shelfsight.functions.text import bag_of_words, evaluate_once
from shelfsight.llm.documents import doc_id, text
from shelfsight.llm.license_templates import RIGHTS_RESERVED, built_in_templates
from shelfsight.operators.joins import lookup_join, salted_join
from shelfsight.sources.scratch import Workspace, materialize_as_table

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(\w+[-_])?((un)?licen[cs]e|copying)([-_][\w-]+(\.\d)*)?(\.(txt|md|rst|lesser|lib))?$"
# A sentence or line containing one of these keywords may be part of a licence notice.
_LICENSE_KEYWORDS = (
    "licens|licenc|released under|rights reserved|public domain|creative commons|attribution|cc by|"
    "cc-by|cc0|gpl|version|software|distribut|permi|warrant|merchantab|disclaim|liab|notice"
).split("|")
# Maximum count and length of the sentences or lines kept to bridge a gap between keyword matches.
_BRIDGE_UNITS, _BRIDGE_CHARACTERS = 3, 100
_PAGE_BREAK = "\f"
_STOP_WORDS = ("a", "an", "the")


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.5
) -> DataFrame:
    """Match files (``doc_id``, ``path``, ``text``) against templates (``license``, ``text``).

    Returns ``doc_id``, ``path``, ``is_license_file`` and:

    ``own_license``     licences declared anywhere in the file's text, joined by AND
    ``similarity``      the cosine similarity of the best match
    ``license``         the file's own licence, or that of the nearest directory with a licence file
    ``inherited_from``  the directory the licence was inherited from (empty string for the root)

    A licence file that matches no template is :data:`UNRECOGNIZED` and still overrides licences in
    ancestor directories. A rights-reserved notice applies only if the file grants no licence. Ties
    are broken by licence name in ascending order.

    Every input row is returned, including duplicates and rows with a null id. Null text is treated
    as empty, and a file with a null path inherits no licence. Other columns are ignored.
    """
    spark = files.sparkSession
    path = col("path").cast("string")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    parsed_files = materialize_as_table(
        files.select(
            monotonically_increasing_id().alias("file"),
            doc_id(),
            path.alias("path"),
            is_license_file.alias("is_license_file"),
            _directory(path).alias("directory"),
            _extract_passages(lower(text()), is_license_file).alias("passages"),
        )
    )
    passages = parsed_files.select(
        "file", "is_license_file", explode("passages").alias("passage")
    )
    passages = passages.withColumn("digest", unhex(md5("passage")))
    with Workspace(spark) as workspace:
        distinct_passages = passages.select("digest", "passage").distinct()
        templates = built_in_templates(spark) if templates is None else templates
        matches = _match_templates(distinct_passages, templates, workspace)
        matches = matches.filter(col("similarity") >= min_similarity)
        file_matches = salted_join(passages.drop("passage"), matches, "digest")
        file_licenses = materialize_as_table(_aggregate_by_file(file_matches))
    own_license = coalesce("own_license", when(col("is_license_file"), UNRECOGNIZED))
    classified_files = parsed_files.drop("passages").join(file_licenses, "file", "left")
    return _inherit_directory_licenses(
        classified_files.withColumn("own_license", own_license)
    )


def _directory(path: Column) -> Column:
    """Return a path's parent directory, dropping empty and ``.`` segments."""
    segments = split(regexp_replace(path, "(^|/)[^/]*$", ""), "/")
    return array_join(F.filter(segments, lambda segment: ~segment.isin("", ".")), "/")


def _has_license_keyword(content: Column) -> Column:
    return reduce(operator.or_, map(content.contains, _LICENSE_KEYWORDS))


def _extract_passages(lowercase_text: Column, is_license_file: Column) -> Column:
    """Extract notices. For licence files, add the full text and each paragraph with a keyword."""

    def collect_passages(content: Column) -> Column:
        empty = array().cast("array<string>")
        notices = when(
            _has_license_keyword(content), _extract_notices(content)
        ).otherwise(empty)
        paragraphs = F.filter(split(content, r"\n\s*\n"), _has_license_keyword)
        parts = when(is_license_file, array_append(paragraphs, content)).otherwise(
            empty
        )
        return array_union(notices, parts)

    return evaluate_once(lowercase_text, collect_passages)


def _extract_notices(content: Column) -> Column:
    """Extract runs of lines and sentences that contain licence keywords, bridging short gaps."""

    def merge_segments(segments: Column, has_keyword: Column) -> Column:
        def mask_unrelated_segment(segment: Column, i: Column) -> Column:
            offsets = range(1, _BRIDGE_UNITS + 1)
            hit_before = reduce(
                operator.or_, (get(has_keyword, i - offset) for offset in offsets)
            )
            hit_after = reduce(
                operator.or_, (get(has_keyword, i + offset) for offset in offsets)
            )
            bridges_gap = (
                hit_before & hit_after & (length(segment) <= _BRIDGE_CHARACTERS)
            )
            return when(has_keyword[i] | bridges_gap, segment).otherwise(_PAGE_BREAK)

        runs = split(
            array_join(transform(segments, mask_unrelated_segment), " "), _PAGE_BREAK
        )
        return array_remove(transform(runs, lambda run: trim(run)), "")

    return evaluate_once(
        split(content, r"(?<!version)\n|(?<=[.!?]) +"),
        lambda segments: evaluate_once(
            transform(segments, _has_license_keyword),
            lambda flags: merge_segments(segments, flags),
        ),
    )


def _term_weights(content: Column) -> Column:
    """Return a text's unigrams and bigrams with sublinear term frequency ``1 + ln(tf)``."""
    normalized = replace(lower(content), lit("licenc"), lit("licens"))
    words = regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)

    def add_bigrams(tokens: Column) -> Column:
        bigrams = transform(
            tokens, lambda word, i: concat(word, lit(" "), get(tokens, i + 1))
        )
        return concat(tokens, array_compact(bigrams))

    terms = evaluate_once(
        F.filter(words, lambda word: ~word.isin(*_STOP_WORDS)), add_bigrams
    )
    return transform(bag_of_words(terms), lambda t: t.withField("tf", 1 + ln(t["tf"])))


def _match_templates(
    passages: DataFrame, templates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each passage's ``digest`` with the ``license`` and ``similarity`` of its best match.

    A term's IDF is based on the number of licences whose templates contain it, so a file's result
    is independent of the rest of the corpus. Out-of-vocabulary terms get the maximum IDF.
    """
    templates = templates.select("license", "text").dropna().distinct()
    terms = workspace.store(
        templates.select(
            "license",
            xxhash64("license", "text").alias("template"),
            inline(_term_weights(col("text"))),
        )
    )
    n_licenses = terms.select("license").distinct().count()
    idf = terms.groupBy("term").agg(
        log1p(n_licenses / count_distinct("license")).alias("idf")
    )
    weight = col("tf") * coalesce("idf", log1p(lit(n_licenses)))
    normalized_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    postings = workspace.store(
        terms.join(idf, "term")
        .withColumn("share", normalized_weight)
        .groupBy("term", "idf")
        .agg(collect_list(struct("license", "template", "share")).alias("postings"))
    )

    vectors = workspace.store(
        passages.select("digest", inline(_term_weights(col("passage"))))
    )
    weighted = lookup_join(vectors, postings, "term", "left").withColumn(
        "weight", weight
    )
    norms = weighted.groupBy("digest").agg(sqrt(F.sum(weight * weight)).alias("norm"))
    return (
        weighted.select("digest", "weight", inline("postings"))
        .groupBy("digest", "license", "template")
        .agg(F.sum(col("weight") * col("share")).alias("dot"))
        .groupBy("digest")
        .agg(F.min(struct(-rounded_sort_key("dot", 9), "license", "dot")).alias("best"))
        .join(norms, "digest")
        .select("digest", "best.license", F.round(col("best.dot") / col("norm"), 6))
        .toDF("digest", "license", "similarity")
    )


def _combine_licenses(licenses: Column) -> Column:
    """Join distinct licences with AND, keeping rights-reserved only if there is no other."""
    granted = array_join(sort_array(array_remove(licenses, RIGHTS_RESERVED)), " AND ")
    return when(granted == "", RIGHTS_RESERVED).otherwise(granted)


def _aggregate_by_file(matches: DataFrame) -> DataFrame:
    """Aggregate matches per file. Licence files keep only the best, as they cite other licences."""
    sort_key = struct(col("license") == RIGHTS_RESERVED, -col("similarity"), "license")
    best_license = when(col("is_license_file"), min_by("license", sort_key))
    return (
        matches.groupBy("file", "is_license_file")
        .agg(
            best_license.otherwise(_combine_licenses(collect_set("license"))).alias(
                "own_license"
            ),
            F.max("similarity").alias("similarity"),
        )
        .drop("is_license_file")
    )


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    directory_licenses = (
        files.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(_combine_licenses(collect_set("own_license")).alias("offered"))
    )
    ancestors = expr(
        "transform(sequence(0, size(split(directory, '/'))),"
        " depth -> substring_index(directory, '/', depth))"
    )
    directories = materialize_as_table(files.select("directory").distinct())
    directory_ancestors = directories.select(
        "directory", explode(ancestors).alias("ancestor")
    )
    nearest_licenses = (
        salted_join(directory_ancestors, directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by(struct("ancestor", "offered"), length("ancestor")).alias("nearest"))
    )
    return salted_join(files, nearest_licenses, "directory", "left").select(
        "doc_id",
        "path",
        "is_license_file",
        "own_license",
        "similarity",
        coalesce("own_license", "nearest.offered").alias("license"),
        when(col("own_license").isNull(), col("nearest.ancestor")).alias(
            "inherited_from"
        ),
    )
