"""Table schemas, readers and writers. A data directory stores each table as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from shelfsight.sources import filesystem

RATINGS_SCHEMA = "user_id STRING, isbn STRING, book_rating DOUBLE"
USERS_SCHEMA = "user_id STRING, location STRING, age INT"
BOOKS_SCHEMA = (
    "isbn STRING, book_title STRING, book_author STRING, year_publication STRING, "
    "publisher STRING, image_s STRING, image_m STRING, image_l STRING"
)
REVIEWS_SCHEMA = "doc_id BIGINT, text STRING, label DOUBLE, split STRING"
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"
RATING_FEED_SCHEMA = f"event_id BIGINT, {RATINGS_SCHEMA}, rated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
REVIEW_FEED_SCHEMA = (
    "review_id BIGINT, user_id STRING, isbn STRING, text STRING, "
    "posted_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "users": USERS_SCHEMA,
    "books": BOOKS_SCHEMA,
    "reviews": REVIEWS_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "user_lines": LINES_SCHEMA,
    "book_lines": LINES_SCHEMA,
    "review_lines": LINES_SCHEMA,
    "rating_feed": RATING_FEED_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
}

# Default maxFilesPerTrigger, which limits micro-batch size when processing a backlog.
FILES_PER_BATCH = 1000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in :data:`SCHEMAS` from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the order requested."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in :data:`SCHEMAS` as a file stream."""
    return stream_parquet(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name]
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a path."""
    if filesystem.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def write_table(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows to a new CSV directory, serializing arrays as JSON, and read them back."""
    json_cols = {
        name: to_json(name) for name, dtype in rows.dtypes if dtype.startswith("array")
    }
    serialized_df = rows.withColumns(json_cols)
    csv_options = {"header": True, "escape": '"'}
    serialized_df.write.csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **csv_options,
    )
    return rows.sparkSession.read.csv(folder, serialized_df.schema, **csv_options)
