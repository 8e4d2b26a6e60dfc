"""Grouping keys derived from raw rating, user and book attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    split,
    trim,
    upper,
    when,
)

from shelfsight.functions.fields import is_full_match


def is_explicit(rating: Column) -> Column:
    """Return whether a rating is explicit (nonzero). A 0 only records that the book was read."""
    return rating != 0


def rating_kind(rating: Column) -> Column:
    """Classify a rating as ``explicit`` or ``implicit``. Null ratings return null."""
    return when(is_explicit(rating), "explicit").when(rating.isNotNull(), "implicit")


def age_band(age: Column) -> Column:
    """Return the lower bound of the age's ten-year bucket."""
    return age - pmod(age, lit(10))


def decade(year: Column) -> Column:
    """Return the decade of a four-digit year string, or null for any other value."""
    return when(is_full_match(year, "[0-9]{4}"), year.substr(1, 3).try_cast("int") * 10)


def parse_location(location: Column) -> dict[str, Column]:
    """Parse a location into trimmed, lowercase ``city``, ``region`` and ``country`` columns.

    All are empty strings unless the location has exactly three comma-separated parts.
    """
    parts = split(location, ",")
    return {
        name: when(size(parts) == 3, lower(trim(get(parts, i)))).otherwise("")
        for i, name in enumerate(("city", "region", "country"))
    }


def normalize_isbn(isbn: Column) -> Column:
    """Normalize an ISBN to ten characters, or return null if it cannot be parsed.

    Strips spaces, hyphens and any non-digit prefix, uppercases ``x``, and restores up to two
    missing leading zeros.
    """
    cleaned = upper(regexp_replace(isbn, "[ -]", ""))
    digits = regexp_extract(cleaned, r"\A[^0-9]*([0-9]{7,9}[0-9X])\z", 1)
    return when(digits != "", lpad(digits, 10, "0"))
