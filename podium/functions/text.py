"""Trimming and parsing of untrusted text. Invalid values become null instead of raising."""

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    create_map,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    split,
    transform,
    try_element_at,
    when,
)

# Code points with Unicode's White_Space property. By default, Spark's trim only removes U+0020.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Stricter than a cast, which also accepts "55d", "0x1p3" and "inf".
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def strip_to_null(text: Column | str) -> Column:
    """Trim like `strip`, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def remove_whitespace(text: Column | str) -> Column:
    return regexp_replace(text, WHITESPACE_PATTERN, "")


def parse_numbers(columns: Sequence[str], padding: str = WHITESPACE_PATTERN) -> Column:
    """Parse string columns into an array of doubles; anything but a finite ASCII decimal is null.

    `padding` is a regex for a character allowed before or after the number.
    """
    pattern = rf"\A{padding}*+({_DECIMAL_PATTERN}){padding}*+\z"

    def parse_number(text: Column) -> Column:
        # Fast path: most values contain only digits and can skip the regex.
        only_digits = ltrim(text, lit(string.digits)) == ""
        return (
            when(only_digits, text)
            .otherwise(regexp_extract(text, pattern, 1))
            .try_cast("double")
        )

    return transform(transform(array(*columns), parse_number), finite_or_null)


def finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < math.inf, number)


def two_digit_whole(number: Column) -> Column:
    """Cast whole numbers from 0 to 99 to int; return null for other values."""
    return when(
        number.between(0, 99) & (rint(number) == number), number.try_cast("int")
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def relabel(text: Column, labels: Mapping[str, str]) -> Column:
    """Map values through `labels`, leaving unmapped values unchanged."""
    lookup = create_map(*[lit(label) for pair in labels.items() for label in pair])
    return coalesce(try_element_at(lookup, text), text)


def remove_headings(markdown: Column | str) -> Column:
    """Remove Markdown heading lines so the text can be nested under another heading."""
    lines = split(markdown, r"\r\n|\n|\r")
    body = F.filter(lines, lambda line: ~line.rlike(rf"\A{WHITESPACE_PATTERN}*+#"))
    return strip(array_join(body, "\n"))
