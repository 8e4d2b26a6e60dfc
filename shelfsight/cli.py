"""Command-line interface. All path arguments accept a local path or any Hadoop URI."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs import (
    apply_dump,
    classify,
    enriched_ratings,
    load,
    merge_dump,
    model_update,
    ratings_report,
    user_totals,
)
from shelfsight.models.scoring import UntrainableError
from shelfsight.plans.catalogue import QUERIES
from shelfsight.session import build_session
from shelfsight.sources import dumps, tables, text_files, versions
from shelfsight.streaming import ingest
from shelfsight.streaming import ratings as rating_streams
from shelfsight.streaming import reviews as review_streams

Arguments = argparse.Namespace

_OPTIONS = {
    "kind": {"choices": dumps.LAYOUTS, "help": "what the dump holds"},
    "table": {"choices": ["users", "books"], "help": "what the dump holds"},
    "query": {"choices": QUERIES, "metavar": "NAME", "help": "a name shown by 'list'"},
    "--input": {"required": True, "help": "the files to read"},
    "--output": {"required": True, "help": "where the result is kept"},
    "--ratings": {"required": True, "help": "the rating dump or table"},
    "--users": {"required": True, "help": "the user dump or table"},
    "--books": {"required": True, "help": "the book dump or table"},
    "--rating-feed": {"required": True, "help": "Parquet files of rating events"},
    "--review-feed": {"required": True, "help": "Parquet files of new reviews"},
    "--model": {"required": True, "help": "the output of a training command"},
    "--data-dir": {
        "required": True,
        "help": "a folder with each table as NAME.parquet",
    },
    "--tables": {
        "required": True,
        "help": "where the ratings, users and books are kept",
    },
    "--start-from": {
        "help": "the Parquet table or data folder to begin with, if none is stored"
    },
    "--compat": {
        "action": "store_true",
        "help": "match the figures of earlier reports",
    },
    "--csv": {"action": "store_true", "help": "write CSV instead of Parquet"},
    "--encoding": {"default": "UTF-8", "choices": ["UTF-8", "ISO-8859-1"]},
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
}


def _run_ratings_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the ratings report from raw rating, user and book dumps."""
    results = ratings_report.run(
        spark,
        args.ratings,
        args.users,
        args.books,
        args.output,
        args.compat,
        args.encoding,
    )
    return results["counts"]


def _run_count_classifier(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and evaluate Naive Bayes on word counts from a directory of per-class files."""
    return classify.run_count_classifier(spark, args.input, args.output, args.compat)


def _run_tfidf_classifier(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and evaluate Naive Bayes on TF-IDF features from a directory of per-class files."""
    return classify.run_tfidf_classifier(spark, args.input, args.output)


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify each line of the input text files with a saved model."""
    documents = text_files.read_numbered_lines(spark, args.input).withColumnRenamed(
        "line", "text"
    )
    return classify.score_documents(args.model, documents, args.output)


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a raw dump into a typed table and quarantine invalid lines."""
    layout = dumps.LAYOUTS[args.kind]
    loaded = load.load_dump(
        spark, layout, args.input, args.output, args.compat, args.encoding
    )
    return _count_by_status(loaded)


def _load_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    """Combine a directory of per-class files into one labelled corpus."""
    return (
        load.load_corpus(spark, args.input, args.output)
        .groupBy("split", "label")
        .count()
    )


def _audit(spark: SparkSession, args: Arguments) -> DataFrame:
    """Count a raw dump's lines by file and validation result."""
    lines = text_files.read_numbered_lines(spark, args.input, args.encoding)
    return _publish(dumps.audit(lines, dumps.LAYOUTS[args.kind]), args)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a raw user or book dump into a stored table."""
    layout = dumps.LAYOUTS[args.table]
    if args.start_from and not versions.find_latest_version(spark, args.output):
        merge_dump.create_target(
            _read_table(spark, args.table, args.start_from), args.output
        )
    lines = text_files.read_numbered_lines(spark, args.input, args.encoding)
    return merge_dump.merge_dump(lines, layout, args.output).groupBy("action").count()


def _apply_dump(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a raw dump into the ratings, users and books tables and report the changes."""
    if args.start_from and not versions.find_latest_version(spark, args.tables):
        base_tables = {
            kind: tables.read_table(spark, args.start_from, kind)
            for kind in dumps.LAYOUTS
        }
        apply_dump.create_target(base_tables, args.tables)
    source_paths = {kind: getattr(args, kind) for kind in dumps.LAYOUTS}
    return apply_dump.run(spark, source_paths, args.tables, args.output, args.encoding)


def _enrich(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join Parquet tables of ratings, users and books into one denormalized table."""
    inputs = (
        _read_table(spark, name, getattr(args, name))
        for name in ("ratings", "users", "books")
    )
    return enriched_ratings.publish(*inputs, args.output)


def _refresh_totals(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge new rating feed events into the stored per-user totals."""
    feed = _read_table(spark, "rating_feed", args.rating_feed)
    return user_totals.refresh(
        _read_table(spark, "ratings", args.ratings), feed, args.output
    )


def _update_model(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally train a stored count model, skipping files that were already processed."""
    counts_path = f"{args.output}/counts"
    for path, outcome in model_update.learn_files(
        spark, args.input, counts_path
    ).toLocalIterator():
        print(f"{outcome}: {path}")
    model = model_update.read_model(spark, counts_path)
    model.save(args.output)
    return model.class_table()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query over a directory of tables."""
    return _publish(QUERIES[args.query](spark, args.data_dir), args)


def _stream_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest raw dump files as they arrive."""
    layout = dumps.LAYOUTS[args.kind]
    lines = text_files.stream_lines(spark, args.input, args.encoding)
    ingest.start_ingest(lines, layout, args.output, args.every).awaitTermination()
    return _count_by_status(ingest.read_ingested(spark, layout, args.output))


def _stream_histogram(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain a daily histogram of the rating stream."""
    events = _read_rating_stream(spark, args)
    rating_streams.start_daily_histogram(
        events, args.output, args.every
    ).awaitTermination()
    return rating_streams.read_daily_histogram(spark, args.output)


def _stream_locations(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain a running average rating per location."""
    inputs = _read_rating_stream(spark, args), _read_table(spark, "users", args.users)
    rating_streams.start_location_averages(
        *inputs, args.output, args.every
    ).awaitTermination()
    return rating_streams.read_location_averages(spark, args.output)


def _stream_trends(spark: SparkSession, args: Arguments) -> DataFrame:
    """Aggregate the rating stream by author over a one-week sliding window."""
    inputs = _read_rating_stream(spark, args), _read_table(spark, "books", args.books)
    rating_streams.start_author_trends(
        *inputs, args.output, args.every
    ).awaitTermination()
    return rating_streams.read_trending_authors(spark, args.output)


def _stream_latest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain the latest rating per user and book."""
    events = _read_rating_stream(spark, args)
    rating_streams.start_latest_ratings(
        events, args.output, args.every
    ).awaitTermination()
    return rating_streams.read_latest_ratings(spark, args.output)


def _stream_sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Sessionize the rating stream by user."""
    rating_streams.start_sessions(
        _read_rating_stream(spark, args), args.output, args.every
    ).awaitTermination()
    return rating_streams.read_sessions(spark, args.output)


def _stream_matches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join incoming reviews to the reviewers' ratings."""
    inputs = _read_review_stream(spark, args), _read_rating_stream(spark, args)
    review_streams.start_matching(*inputs, args.output, args.every).awaitTermination()
    return review_streams.read_matches(spark, args.output)


def _stream_train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a count model as training files arrive, saving it after each micro-batch."""
    lines = text_files.stream_lines(spark, args.input)
    review_streams.start_training(lines, args.output, args.every).awaitTermination()
    return review_streams.read_trained_model(spark, args.output).class_table()


def _stream_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Classify incoming reviews with a saved model."""
    reviews = _read_review_stream(spark, args)
    review_streams.start_scoring(
        reviews, args.model, args.output, args.every
    ).awaitTermination()
    return review_streams.read_predictions(spark, args.output)


# Command name -> (handler, options). Every command also takes --output and returns rows to preview.
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Arguments], DataFrame], str]] = {
    "ratings-report": (
        _run_ratings_report,
        "--ratings --users --books --compat --encoding",
    ),
    "count-classifier": (_run_count_classifier, "--input --compat"),
    "tfidf-classifier": (_run_tfidf_classifier, "--input"),
    "score": (_score, "--model --input"),
    "load": (_load, "kind --input --compat --encoding"),
    "load-corpus": (_load_corpus, "--input"),
    "audit": (_audit, "kind --input --encoding --csv"),
    "merge": (_merge, "table --input --start-from --encoding"),
    "apply-dump": (
        _apply_dump,
        "--ratings --users --books --tables --start-from --encoding",
    ),
    "enrich": (_enrich, "--ratings --users --books"),
    "refresh-totals": (_refresh_totals, "--ratings --rating-feed"),
    "update-model": (_update_model, "--input"),
    "query": (_query, "query --data-dir --csv"),
    "stream-ingest": (_stream_ingest, "kind --input --encoding --every"),
    "stream-histogram": (_stream_histogram, "--rating-feed --every"),
    "stream-locations": (_stream_locations, "--rating-feed --users --every"),
    "stream-trends": (_stream_trends, "--rating-feed --books --every"),
    "stream-latest": (_stream_latest, "--rating-feed --every"),
    "stream-sessions": (_stream_sessions, "--rating-feed --every"),
    "stream-matches": (_stream_matches, "--review-feed --rating-feed --every"),
    "stream-train": (_stream_train, "--input --every"),
    "stream-score": (_stream_score, "--model --review-feed --every"),
}


def _read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    return spark.read.schema(tables.SCHEMAS[table]).parquet(path)


def _read_rating_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return tables.stream_parquet(spark, args.rating_feed, tables.RATING_FEED_SCHEMA)


def _read_review_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return tables.stream_parquet(spark, args.review_feed, tables.REVIEW_FEED_SCHEMA)


def _count_by_status(dump: dumps.LoadedDump) -> DataFrame:
    return dump.lines.groupBy("status", "reason").count()


def _publish(df: DataFrame, args: Arguments) -> DataFrame:
    with versions.publish(df.sparkSession, args.output) as version_dir:
        return (tables.write_csv if args.csv else tables.write_table)(df, version_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfsight", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in [*options.split(), "--output"]:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return 0
    spark = build_session(f"shelfsight {args.command}")
    try:
        args.run(spark, args).show(truncate=40)
    except (UntrainableError, FileNotFoundError, AnalysisException) as error:
        print(f"shelfsight: {error}", file=sys.stderr)
        return 1
    latest_version = versions.find_latest_version(spark, args.output)
    print(f"Result: {latest_version.folder if latest_version else args.output}")
    return 0
