"""Parse numbers from strings, returning null for malformed values.

Spark's casts accept formats that are not valid monetary amounts (``1d``, ``0x1p3``, ``inf``), and
what they accept depends on the session's ANSI mode. These patterns define the valid formats instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating fractions (``007`` and ``7.5`` give 7); null if invalid."""
    digits = regexp_extract(text, rf"\A\s*+({INTEGER_PATTERN})(?:\.[0-9]*+)?\s*+\z", 1)
    return digits.try_cast("int")


def parse_double(text: Column) -> Column:
    """Parse a decimal (optional sign and exponent), ``NaN`` or ``[-]Infinity``; null if invalid."""
    is_valid = text.rlike(rf"\A\s*+(?:{DECIMAL_PATTERN}|NaN|-?Infinity)\s*+\z")
    return when(is_valid, text.try_cast("double"))
