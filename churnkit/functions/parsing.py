"""Column expressions that turn raw extract text into typed values.

Every rule is a built-in Spark expression, so it runs inside whole-stage
codegen.  Spark's own ``try_cast`` accepts texts such as ``12d`` or ``Infinity``,
so a number is first recognised by one decimal-number pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number text after trimming spaces: optional sign, digits with an optional
# decimal point and fraction (or a point and digits), optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(c: str | Column) -> Column:
    """True when the trimmed text is a number text; NULL text gives false."""
    return F.coalesce(F.trim(_col(c)).rlike(NUMBER_TEXT), F.lit(False))


def number_or_null(c: str | Column) -> Column:
    """The number in a number text as a double, else NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMBER_TEXT), trimmed.try_cast("double"))


def truncated_int(c: str | Column) -> Column:
    """The number in a number text truncated toward zero, else NULL."""
    return number_or_null(c).try_cast("int")


def parse_total_charges(c: str | Column) -> Column:
    """Raw total-charges text as a number; blank or unparsable text gives 0.0."""
    return F.coalesce(number_or_null(c), F.lit(0.0))


def normalize_senior(c: str | Column) -> Column:
    """Raw senior-citizen cell as 0/1.

    Text equal to ``yes`` in any case (untrimmed) gives 1; a number text gives
    that number truncated; anything else, NULL included, gives 0.
    """
    raw = _col(c)
    return (
        F.when(F.lower(raw) == F.lit("yes"), F.lit(1))
        .otherwise(F.coalesce(truncated_int(raw), F.lit(0)))
        .cast("int")
    )


def blank_key(c: str | Column) -> Column:
    """True when an account key is NULL or only spaces."""
    raw = _col(c)
    return raw.isNull() | (F.trim(raw) == F.lit(""))
