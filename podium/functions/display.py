"""Display formatting for the Japanese reports and explanations."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace

UNKNOWN = "不明"


def format_or_unknown(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(UNKNOWN))


def format_integer(number: Column) -> Column:
    return format_or_unknown(number.try_cast("bigint"))


def format_plain_number(number: Column) -> Column:
    """Format a number without a trailing '.0'."""
    return regexp_replace(format_or_unknown(number), r"\.0\z", "")


def format_percent(probability: Column) -> Column:
    """Format a probability as a percentage with one decimal place."""
    return (probability * 100).cast("decimal(4, 1)").cast("string")


def fill_template(template: str, **values: Column | str) -> Column:
    """Fill each `{name}` placeholder from `values`, falling back to the column of that name."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(
                format_or_unknown(lit(values[name]) if name in values else col(name))
            )
    return concat(*parts)
