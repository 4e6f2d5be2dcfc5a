"""The project's narrow notion of a missing value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegerType, StringType

# Types whose values may be NaN and so count NaN as missing.
NAN_TYPES = (IntegerType, DoubleType, FloatType)


def is_missing(c: Column | str, data_type: DataType) -> Column:
    """True when a value counts as missing for a column of ``data_type``.

    Text: null or empty text of length zero (spaces and the text ``NaN`` are
    present).  Integer, double and float: null or NaN.  Any other type: null.
    Never null itself, so it can be counted directly.
    """
    c = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, StringType):
        return c.isNull() | (F.length(c) == 0)
    if isinstance(data_type, NAN_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()
