"""Quality filtering based on per-document metrics and per-host boilerplate detection.

Lines that appear on many pages of one site, such as menus, footers and cookie notices, are removed
as boilerplate, and documents that are mostly boilerplate are rejected. Line frequencies are counted
by shuffling hashes rather than text. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfsight.functions.text import evaluate_once
from shelfsight.llm.documents import (
    add_attributes,
    add_fields,
    document_key,
    text,
    flatten_row,
)
from shelfsight.operators.joins import salted_join
from shelfsight.sources.scratch import Workspace, materialize_as_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class LineLimits:
    """Thresholds for line frequency and for the content remaining after boilerplate removal.

    A line may appear in up to ``max_share`` of its host's documents. That threshold has a floor of
    ``always_allowed`` documents for small hosts and a cap of ``max_documents`` for large ones.
    Remaining content is measured in non-whitespace characters.
    """

    max_share: float = 0.01
    always_allowed: int = 4
    max_documents: int = 100
    min_chars_left: int = 120
    min_share_left: float = 0.3


def apply_quality_rules(
    documents: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Remove frequent lines and add quality flags to the columns of :func:`add_quality_metrics`.

    ``removed_lines`` lists the ``position`` and ``word_chars`` of each removed line, and
    ``cleaned_text`` contains the rest. A document is ``depleted`` if lines were removed and too
    little content remains. It is ``kept`` unless it is depleted or ``base_failed``. For web pages,
    populate the ``host`` column with ``parse_url(url, 'HOST')``.

    Line comparison ignores case, whitespace and digit values. Blank lines are preserved. Identical
    texts count as one document, so duplicate rows do not affect frequencies and all get the same
    result. Null text is treated as empty, null hosts form one group, and ids have no effect.
    """
    host_hash = xxhash64(col(host).isNull(), host)
    join_key = document_key(host_hash)
    removals = _find_frequent_lines(documents, join_key, host_hash, limits)
    enriched = add_attributes(
        add_quality_metrics(documents), join_key, removals, keys_like=documents
    )

    removed = coalesce(
        "removed_lines", array().cast(removals.schema["removed_lines"].dataType)
    )
    n_removed = aggregate(
        removed["word_chars"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    min_chars = greatest(
        lit(limits.min_chars_left), limits.min_share_left * col("word_chars")
    )
    is_depleted = (n_removed > 0) & (col("word_chars") - n_removed < min_chars)
    result_fields = struct(
        removed.alias("removed_lines"),
        n_removed.alias("word_chars_removed"),
        is_depleted.alias("depleted"),
        (~is_depleted & ~col("base_failed")).alias("kept"),
    )
    cleaned = _remove_lines(text(), col("removed_lines.position"))
    return add_fields(enriched, result_fields).withColumn("cleaned_text", cleaned)


def add_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add ``n_words`` and other per-document metrics, splitting words on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` counts :data:`SYMBOLS`,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` flags short or repetitive texts.
    """
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)) != ""
    )
    words = array_remove(split("text", f"[{_WHITESPACE}]"), "")
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _repeated_words(col("words"), col("hashes")),
    }
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    with_metrics = (
        documents.select(struct("*").alias("row"), text().alias("text"))
        .withColumns({"lines": lines, "words": words})
        .withColumn("hashes", sort_array(_hash_windows(col("words"))))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
    )
    return flatten_row(with_metrics, *metrics).withColumn("base_failed", failed)


def _hash_windows(words: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a long for fast sorting."""

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        trigram_hash = F.hash(word, get(words, position + 1), get(words, position + 2))
        return shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(position)

    return transform(words, pack_hash_and_position)


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Count words in repeated trigrams, found by adjacent sorted hashes and verified by text."""

    def find_duplicates(
        sorted_items: Column, key: Callable[[Column], Column]
    ) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    def get_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int") + 1
        trigram = concat_ws(" ", F.slice(words, start, 3))
        return struct(
            trigram.alias("words"), sequence(start, start + 2).alias("positions")
        )

    candidates = transform(
        find_duplicates(hashes, lambda packed: shiftright(packed, 32)), get_trigram
    )
    repeated = evaluate_once(
        sort_array(candidates),
        lambda trigrams: find_duplicates(trigrams, lambda t: t["words"]),
    )
    return size(array_distinct(flatten(repeated["positions"])))


def _find_frequent_lines(
    documents: DataFrame, join_key: Column, host_hash: Column, limits: LineLimits
) -> DataFrame:
    """Return ``key`` and ``removed_lines`` for documents that contain boilerplate lines."""
    stripped = regexp_replace(text(), f"[{_WHITESPACE}&&[^\n]]", "")
    normalized = regexp_replace(lower("line"), "[1-9]", "0")
    lines = (
        documents.select(
            join_key.alias("key"), host_hash.alias("site"), stripped.alias("text")
        )
        .select(
            "key", "site", posexplode(split("text", "\n")).alias("position", "line")
        )
        .filter(col("line") != "")
        .withColumns(
            {"word_chars": length("line"), "line": xxhash64("site", normalized)}
        )
    )
    n_documents = count_distinct("key.content")
    threshold = least(limits.max_share * n_documents, lit(limits.max_documents))
    removed = sort_array(collect_set(struct("position", "word_chars")))
    with Workspace(documents.sparkSession) as workspace:
        lines = workspace.store(lines)
        counts = lines.groupBy("site", "line").agg(n_documents.alias("n_documents"))
        recurring = workspace.store(
            counts.filter(col("n_documents") > limits.always_allowed)
        )
        host_thresholds = lines.groupBy("site").agg(threshold.alias("allowed"))
        frequent = salted_join(recurring, host_thresholds, "site").filter(
            "n_documents > allowed"
        )
        boilerplate = salted_join(lines, frequent.select("line"), "line", "semi")
        return materialize_as_table(
            boilerplate.groupBy("key").agg(removed.alias("removed_lines"))
        )


def _remove_lines(content: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(sequence(lit(0), size(lines) - 1), positions)
        return array_join(transform(remaining_positions, lambda i: lines[i]), "\n")

    cleaned = evaluate_once(split(content, "\n"), join_remaining_lines)
    return when(size(positions) > 0, cleaned).otherwise(content)
