"""Date parsing for text columns that mix several written formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december")

# Each format with its pattern and the groups that hold year, month and day.  Years run from 0001.
DATE_FORMATS = {
    "Month D, YYYY": (rf"^ *((?i){'|'.join(MONTHS)}) ([0-9]{{1,2}}), ((?!0000)[0-9]{{4}}) *\z", (3, 1, 2)),
    "YYYY-MM-DD": (r"^ *((?!0000)[0-9]{4})-([0-9]{2})-([0-9]{2}) *\z", (1, 2, 3)),
    "DD/MM/YYYY": (r"^ *([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4}) *\z", (3, 2, 1)),
}


def parse_written_date(c: Column | str) -> Column:
    """Date written in one of ``DATE_FORMATS``; null for other text and for days the calendar lacks."""
    c = F.col(c) if isinstance(c, str) else c
    dates = []
    for pattern, groups in DATE_FORMATS.values():
        year, month, day = (F.regexp_extract(c, pattern, g) for g in groups)
        if groups[1] == 1:  # the month is a name
            month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(month)).cast("string")
        dates.append(F.when(c.rlike(pattern), F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")).try_cast("date")))
    return F.coalesce(*dates)


def written_date_format(c: Column | str) -> Column:
    """Name of the format in ``DATE_FORMATS`` that the text is written in; null for other text.  The day may still not exist."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(*[F.when(c.rlike(pattern), F.lit(name)) for name, (pattern, _) in DATE_FORMATS.items()])
