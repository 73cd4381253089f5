"""Column expressions that validate and split the comma-separated input lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional minus sign, then ASCII digits only. (``$`` would also match before a final line feed.)
INTEGER_PATTERN = r"^-?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def fields_without_trailing_empties(line: Column) -> Column:
    """Split on commas and drop trailing empty fields, the way Java's ``String.split`` does."""
    return F.split(F.regexp_replace(line, ",+$", ""), ",", -1)
