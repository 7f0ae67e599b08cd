"""Column expressions for parsing and printing text fields.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number as written in the feeds: optional sign, digits with an
#: optional fraction (or a bare fraction), optional exponent.  No spaces,
#: no NaN or Infinity, no type suffixes.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text) -> Column:
    """True when ``text`` is a decimal number, false otherwise (also for NULL)."""
    return F.coalesce(as_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text) -> Column:
    """The value of a decimal-number text as a double, else NULL."""
    t = as_col(text)
    return F.when(is_decimal(t), t.try_cast("double"))


def year_prefix(date_text) -> Column:
    """The first four characters of a date text as an integer.

    NULL unless they are four ASCII digits.  The rest of the text is not
    validated, so ``2001-07-04`` and ``20010230`` both give 2001.
    """
    d = as_col(date_text)
    return F.when(d.rlike("^[0-9]{4}"), F.substring(d, 1, 4).cast("int"))


def jvm_float_text(x, missing: str = "None") -> Column:
    """A double narrowed to a 32-bit float, printed as the JVM prints floats.

    Examples: ``-5.0``, ``23.333334``, ``1.0E-4``.  NULL prints ``missing``.
    """
    return F.coalesce(as_col(x).cast("float").cast("string"), F.lit(missing))


def jvm_double_text(x) -> Column:
    """A double printed as the JVM prints doubles (``0.0123``, ``8.65E-7``)."""
    return as_col(x).cast("string")


def before_first(text, sep: str) -> Column:
    """The text before the first ``sep`` (all of it when there is none)."""
    return F.substring_index(as_col(text), sep, 1)


def after_first(text, sep: str) -> Column:
    """The text after the first ``sep``; NULL when ``sep`` does not occur."""
    t = as_col(text)
    pos = F.instr(t, sep)
    return F.when(pos > 0, F.substr(t, pos + F.lit(len(sep))))
