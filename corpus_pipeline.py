"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. It takes the previous stage's full output and
reads ``labels`` and ``benchmark`` from the ``sf_dir`` directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from shelfsight.llm import decontamination, queries, secret_scan, simhash
from shelfsight.session import build_session
from shelfsight.sources import versions
from shelfsight.sources.scratch import Workspace, new_scratch_path
from shelfsight.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5. Each row is scored on its text only."""
    scored = queries.fit_toxicity(docs, sf_dir).score(_nest_as_document(docs))
    return scored.filter(col("predicted") == 0).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Null texts and texts with no words share a cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=3, ring=simhash.SegmentRing(max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a text window with a benchmark item. Rows with null text are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    flagged = decontamination.find_contamination(_nest_as_document(docs), benchmark)
    return flagged.filter(~col("contaminated")).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows. Other rows are unchanged."""
    scanned = secret_scan.redact_secrets(
        _nest_as_document(docs), secret_scan.learn_formats(docs)
    )
    document = col("document")
    redacted = col("redacted_text")
    for name, value in {"text": redacted, "n_chars": length(redacted)}.items():
        if name in docs.columns:
            document = document.withField(name, coalesce(value, f"document.{name}"))
    return scanned.select(document.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Null text yields only the EOS id."""
    return queries.pack(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    The final result goes to the new directory ``output``, by default under ``spark.checkpoint.dir``.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.release(*previous_outputs)
            previous_outputs = [docs]
        return write_table(
            final_stage(spark, docs, sf_dir),
            output or new_scratch_path(spark, "pieces"),
        )


def _nest_as_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def main() -> None:
    """Run the pipeline and publish the packed sequences."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data-dir", required=True, help="a folder with the three tables"
    )
    parser.add_argument("--output", required=True, help="where the result is kept")
    args = parser.parse_args()
    spark = build_session("shelfsight corpus pipeline")
    with versions.publish(spark, args.output) as version_dir:
        run(spark, args.data_dir, version_dir)
    print(f"Result: {version_dir}")


if __name__ == "__main__":
    main()
