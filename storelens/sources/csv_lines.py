"""Parsing delivered CSV text lines into typed fields with Spark's own CSV parser.

Delivered files arrive as line records ``(file_name, line_no, line, ...)``.
Each line is parsed independently with ``from_csv`` (the JVM CSV parser, no
Python in the hot path), so the work is spread over however many partitions
hold the lines; nothing is grouped per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 style: fields holding commas or quotes are enclosed in double
# quotes and inner quotes are doubled; backslashes are ordinary characters.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
MAX_FIELDS = 20_000  # the parser takes a few more


def count_fields(line: Column) -> Column:
    """How many fields a CSV line has: separators outside double quotes, and one."""
    separators = F.length(line) - F.length(F.replace(line, F.lit(",")))
    quoted = F.regexp_count(F.concat(F.lit(","), line), F.lit(r',(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'))
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(separators + 1)


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    line_column: str = "line",
    line_no_column: str = "line_no",
    keep: tuple[str, ...] = ("file_name", "line_no"),
    header_lines: int = 1,
) -> DataFrame:
    """One row per data line, fields mapped by position onto ``schema``.

    The first ``header_lines`` lines of every file (by ``line_no_column``) are
    headers and give no row, whatever their wording.  Lines of length zero
    give no row.  Fields split at commas outside double quotes; enclosing
    quotes are removed and doubled quotes inside become one.  Text is kept
    exactly (no trimming).  Empty fields, quoted or not, become null; missing
    trailing fields are null and surplus fields are dropped.  The ``keep``
    columns are carried in front of the parsed fields.
    """
    data = lines.filter((F.col(line_no_column) > F.lit(header_lines)) & (F.length(line_column) > 0))
    # The parser gives up on lines of many thousand fields, which only very long lines can have; their surplus is cut off first.
    fields = r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)(?:,|$)){1,%d}' % len(schema.fields)
    text = F.when(F.length(line_column) >= MAX_FIELDS, F.regexp_extract(line_column, fields, 0)).otherwise(F.col(line_column))
    # Inlined, so that a filter on a parsed field does not make Spark parse every line twice.
    parsed = data.select(*keep, F.inline(F.array(F.from_csv(text, schema.simpleString(), CSV_OPTIONS))))
    return parsed.select(*keep, *[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in schema.fields])
