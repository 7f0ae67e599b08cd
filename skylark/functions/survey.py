"""Column rules for survey labels and features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylark.functions.text import as_col, is_decimal, parse_decimal


def is_unknown(text) -> Column:
    """``?``: the observer did not record the species."""
    return F.coalesce(as_col(text) == "?", F.lit(False))


def is_uncounted(text) -> Column:
    """``X`` or ``x``: present but not counted."""
    return F.coalesce(F.upper(as_col(text)) == "X", F.lit(False))


def is_missing_feature(text) -> Column:
    """A feature value of ``?``, ``X`` or ``x`` carries no number."""
    return is_unknown(text) | is_uncounted(text)


def is_valid_field(text) -> Column:
    """A field that is missing-marked or a decimal number."""
    return is_missing_feature(text) | is_decimal(text)


def presence_label(raw) -> Column:
    """1.0 for ``X``/``x`` or a count above 0, else 0.0 (for valid labels)."""
    return (F.when(is_uncounted(raw), F.lit(1.0))
            .when(parse_decimal(raw) > 0, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def label_class(raw) -> Column:
    """``unknown``, ``present_uncounted``, ``counted``, ``absent`` or ``invalid``."""
    value = parse_decimal(raw)
    return (F.when(is_unknown(raw), F.lit("unknown"))
            .when(is_uncounted(raw), F.lit("present_uncounted"))
            .when(value > 0, F.lit("counted"))
            .when(value <= 0, F.lit("absent"))
            .otherwise(F.lit("invalid")))


def feature_value(text) -> Column:
    """The feature as a double; missing markers give 0.0."""
    return F.when(is_missing_feature(text), F.lit(0.0)).otherwise(parse_decimal(text))
