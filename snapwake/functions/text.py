"""Text normalization, numeric string parsing and similarity metrics."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    lit,
    lower,
    nullif,
    reflect,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    try_divide,
    when,
)


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, as a CSV round trip does."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into one and trim leading and trailing spaces."""
    return trim(regexp_replace(text, " +", " "))


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros from all-digit strings, leaving other strings unchanged."""
    return regexp_replace(text, r"\A0+(?=[0-9]+\z)", "")


def unicode_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC using the ICU library that Spark bundles for collations."""
    normalized = reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(text.isNotNull(), normalized)


def dollars_as_cents(text: Column) -> Column:
    """Parse a price in the exact format '$12.99' into cents. Return null for anything else."""
    is_valid = text.rlike(r"\A\$[0-9]{1,7}\.[0-9]{2}\z")
    return when(is_valid, translate(text, "$.", "").try_cast("bigint"))


def parse_unsigned_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an integer. Return null for anything else."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("bigint"))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def trigrams(text: Column) -> Column:
    """Extract the distinct character trigrams (three code points each) in a single pass."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two deduplicated arrays, or null if both are empty."""
    overlap = array_size(array_intersect(left, right))
    return try_divide(overlap, array_size(left) + array_size(right) - overlap)
