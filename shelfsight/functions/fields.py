"""Split ``;``-delimited lines into fields.

Spark's CSV reader silently repairs stray quotes and reads empty fields as null. These expressions
are used instead to detect malformed lines and preserve the original values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# A field is either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers keep
# matching linear in time and constant in stack depth, regardless of line length.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^";]*+'


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches the entire text.

    Avoids Java's ``$`` anchor, which would also accept a trailing U+0085.
    """
    return text.rlike(rf"\A(?:{pattern})\z")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    # Fast path: most lines quote every field and have no embedded quotes, so they can skip the
    # regex. Their delimiters are replaced with line feeds, which cannot occur within a line.
    newline_delimited = replace(_strip_outer_quotes(line), lit('";"'), lit("\n"))
    use_fast_path = line.like('"%"') & ~newline_delimited.contains('"')
    is_well_formed = is_full_match(
        line, f"(?:{_FIELD_PATTERN})(?:;(?:{_FIELD_PATTERN}))*+"
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_FIELD_PATTERN});"), 1
    )
    return when(use_fast_path, split(newline_delimited, "\n")).when(
        is_well_formed, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(_strip_outer_quotes(field), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _strip_outer_quotes(text: Column) -> Column:
    return text.substr(lit(2), length(text) - 2)


def split_literally(line: Column) -> Column:
    """Split a line on every semicolon, including those inside quotes."""
    return split(line, ";")


def strip_quotes(field: Column) -> Column:
    """Strip all leading and trailing quotes from a field, even if they are unbalanced."""
    return btrim(field, lit('"'))
