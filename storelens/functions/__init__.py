"""Column expressions: every function takes and returns ``pyspark.sql.Column``.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from storelens.functions.dates import DATE_FORMATS, parse_written_date, written_date_format
from storelens.functions.missing import is_missing
from storelens.functions.numbers import (
    PLAIN_NUMBER,
    WHOLE_NUMBER,
    is_plain_number,
    parse_money,
    parse_number,
    parse_scaled,
    parse_whole,
)
from storelens.functions.recode import fill_null, recode

__all__ = [
    "DATE_FORMATS",
    "PLAIN_NUMBER",
    "WHOLE_NUMBER",
    "fill_null",
    "is_missing",
    "is_plain_number",
    "parse_money",
    "parse_number",
    "parse_scaled",
    "parse_whole",
    "parse_written_date",
    "recode",
    "written_date_format",
]
