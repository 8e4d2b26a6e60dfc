"""Predefined queries over the ``documents``, ``labels`` and ``benchmark`` tables in a directory.

Each query takes ``(spark, data_dir)``, runs one operator over the full corpus and returns results
for every document. Large outputs are returned as digests; call the operator for the full values.
"""

import hashlib
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfsight.llm import (
    decontamination,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    simhash,
    tokenizing,
)
from shelfsight.llm.documents import text
from shelfsight.llm.token_files import write_token_files
from shelfsight.llm.toxicity import ToxicityModel
from shelfsight.sources.scratch import new_scratch_path

PSEUDONYM_SECRET_CONF = "spark.shelfsight.pseudonymSecret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as ORC token files and read back each document's location and checksum."""
    files = write_token_files(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        tokenizing.vocabulary_file("word_bpe_49k.json"),
        end_id=2,
    )
    return files.read().withColumn("ids_crc32", tokenizing.ids_crc32("ids")).drop("ids")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        _size("hit_words").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate removal counts and filter result."""
    return quality.apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _size("removed_lines").alias("n_lines_removed"),
        "word_chars_removed",
        "depleted",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII using a key derived from the :data:`PSEUDONYM_SECRET_CONF` setting."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, "")
    if not secret:
        warnings.warn(
            f"{PSEUDONYM_SECRET_CONF} is unset: anyone can undo the pseudonyms",
            stacklevel=2,
        )
    key = hashlib.sha256(secret.encode()).digest()
    rewritten = pseudonyms.pseudonymize(read_table(spark, data_dir, "documents"), key)
    return rewritten.select(
        "doc_id", "text", _size("pseudonyms").alias("n_replaced"), "pseudonyms"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    return pack(read_table(spark, data_dir, "documents"), with_ids=False)


def pack(documents: DataFrame, with_ids: bool) -> DataFrame:
    """Pack documents using the byte-level BPE vocabulary and end-of-document token id 0."""
    vocabulary = tokenizing.vocabulary_file("byte_bpe_50k.json")
    return packing.pack_documents(documents, vocabulary, end_id=0, with_ids=with_ids)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with a digest of rule-based matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_secrets(kind: str) -> Column:
        return _size(F.filter("secrets", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    documents = read_table(spark, data_dir, "documents")
    rule_based_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.LEARNED_KIND
    )
    return secret_scan.find_secrets(
        documents, secret_scan.learn_formats(documents)
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(secret_scan.LEARNED_KIND),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and passages. ``held_out`` marks the 20% test split."""
    documents = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(documents, data_dir).score(documents)
    held_out = _is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "passages")


def fit_toxicity(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out test split."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return ToxicityModel.fit(documents, labels.filter(~_is_held_out()))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and output digests."""
    n_bytes = octet_length(text()).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        _size("removed").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _size(array: Column | str) -> Column:
    return size(array).cast("long")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
