"""Parsing and validation of the ``;``-delimited ratings, users and books dumps.

Each line's validation result is stored in ``verdict``. The first matching rule applies:

``blank``        the line is empty
``bad_quotes``   a field has malformed quoting
``header``       the first field is the layout's header word
``header_word``  the header word appears elsewhere in the line (compat mode only)
``field_count``  there are too few fields, or extra fields that the layout does not allow
``bad_number``   a numeric field does not contain a valid number
``ok``           the line is valid and is loaded

Compat mode uses naive parsing so that results match earlier reports. It splits on every
semicolon, keeps the quotes on text fields, and excludes any line containing the header word.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from shelfsight.functions import fields
from shelfsight.sources import tables


@dataclass(frozen=True)
class DumpLayout:
    """Schema and validation rules for one dump type. Fields appear in schema order."""

    kind: str
    ddl: str
    header_word: str
    number_patterns: Mapping[str, str]
    allows_extra_fields: bool = True
    key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


RATINGS = DumpLayout(
    "ratings",
    tables.RATINGS_SCHEMA,
    header_word="User-ID",
    number_patterns={"book_rating": "-?[0-9]+([.][0-9]+)?"},
)
USERS = DumpLayout(
    "users",
    tables.USERS_SCHEMA,
    header_word="User-ID",
    number_patterns={"age": "NULL|[0-9]{1,9}"},
    allows_extra_fields=False,
    key="user_id",
)
BOOKS = DumpLayout(
    "books", tables.BOOKS_SCHEMA, header_word="ISBN", number_patterns={}, key="isbn"
)

LAYOUTS = {layout.kind: layout for layout in (RATINGS, USERS, BOOKS)}


def parse(lines: DataFrame, layout: DumpLayout, compat: bool = False) -> DataFrame:
    """Add a ``verdict`` and the layout's typed columns, which are null unless the line is valid."""
    split_fn = fields.split_literally if compat else fields.split_fields
    # The explode blocks predicate pushdown, so filtering on verdict does not re-split each line.
    records = lines.select("*", explode(array(split_fn(F.col("line")))).alias("fields"))

    schema = layout.schema
    raw_cols = {
        name: get("fields", position) for position, name in enumerate(schema.names)
    }
    unquoted_cols = {
        name: fields.strip_quotes(col) if compat else col
        for name, col in raw_cols.items()
    }
    numeric_cols = {
        name: unquoted_cols[name].try_cast(schema[name].dataType)
        for name in layout.number_patterns
    }
    is_valid = F.col("verdict") == "ok"
    typed_cols = (
        when(is_valid, col).alias(name)
        for name, col in (raw_cols | numeric_cols).items()
    )
    validated_df = records.withColumn(
        "verdict", _validate_fields(layout, unquoted_cols, compat)
    )
    return validated_df.select(*lines.columns, "verdict", *typed_cols)


def _validate_fields(
    layout: DumpLayout, values: Mapping[str, Column], compat: bool
) -> Column:
    line = F.col("line")
    n_fields = size("fields")
    n_expected = len(values)
    first_value = next(iter(values.values()))
    verdict = (
        when(line == "", "blank")
        .when(F.col("fields").isNull(), "bad_quotes")
        .when(first_value == layout.header_word, "header")
    )
    if compat:
        verdict = verdict.when(line.contains(layout.header_word), "header_word")
    has_invalid_field_count = (
        n_fields < n_expected if layout.allows_extra_fields else n_fields != n_expected
    )
    verdict = verdict.when(has_invalid_field_count, "field_count")
    for name, pattern in layout.number_patterns.items():
        verdict = verdict.when(
            ~fields.is_full_match(values[name], pattern), "bad_number"
        )
    return verdict.otherwise("ok")


def parse_with_status(
    lines: DataFrame, layout: DumpLayout, compat: bool = False
) -> DataFrame:
    """Parse lines and assign each a ``status``: ``loaded``, ``header`` or ``rejected``.

    Loaded lines keep their typed columns. Other lines keep their raw text, and rejected lines get
    a ``reason``. Partitioning by status writes both the table and the quarantine in one pass.
    """
    verdict = F.col("verdict")
    status = when(verdict == "ok", "loaded").when(verdict == "header", "header")
    columns = {
        "line": when(verdict != "ok", F.col("line")),
        "reason": when(status.isNull(), verdict),
        "status": status.otherwise("rejected"),
    }
    return parse(lines, layout, compat).withColumns(columns).drop("verdict")


@dataclass(frozen=True)
class LoadedDump:
    """The result of :func:`parse_with_status`, with accessors for loaded and rejected rows."""

    lines: DataFrame
    layout: DumpLayout

    def rows(self, *source_cols: str) -> DataFrame:
        """Return the loaded rows with their typed columns and any requested source columns."""
        return self.lines.filter(F.col("status") == "loaded").select(
            *source_cols, *self.layout.schema.names
        )

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        return self.lines.filter(F.col("status") == "rejected").drop(
            "status", *self.layout.schema.names
        )


def store(
    lines: DataFrame, layout: DumpLayout, path: str, compat: bool = False
) -> LoadedDump:
    """Parse lines and write them to a new directory, partitioned by ``status``."""
    return LoadedDump(
        tables.write_table(parse_with_status(lines, layout, compat), path, "status"),
        layout,
    )


def audit(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Count lines by file and ``verdict``. The input must have a ``line_id`` column.

    ``n_misread`` counts valid lines that compat mode would drop or parse into the wrong columns:
    those containing the header word or a quoted semicolon.
    """
    line = F.col("line")
    unquoted_text = regexp_replace(line, '"[^"]*+"', "")
    has_quoted_semicolon = size(split(line, ";")) > size(split(unquoted_text, ";"))
    is_misparsed = (F.col("verdict") == "ok") & (
        line.contains(layout.header_word) | has_quoted_semicolon
    )
    return (
        parse(lines, layout)
        .groupBy(lit(layout.kind).alias("kind"), "file_name", "verdict")
        .agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            count_if(is_misparsed).alias("n_misread"),
        )
    )


def rejections(lines: DataFrame, layout: DumpLayout) -> DataFrame:
    """Return the lines that fail validation, for reporting back to the dump's producer."""
    rejected_df = LoadedDump(parse_with_status(lines, layout), layout).rejected()
    return rejected_df.select(lit(layout.kind).alias("kind"), "*")
