"""Strict number parsing for text columns.

Spark's own string-to-number cast is lenient in ways that hurt dirty data:
it accepts ``NaN``, ``Infinity``, ``1d`` and ``1f`` and trims tabs, and under
ANSI mode a bad value raises instead of giving null.  Every parser here first
checks the text against an explicit grammar and only then uses ``try_cast``,
so results do not depend on the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional ASCII spaces around an optional sign, then digits
# with an optional dot and further digits, or a dot and digits, then an
# optional exponent.  ``\z`` anchors at the very end (``$`` would also match
# before a trailing line break).
PLAIN_NUMBER = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"

# A whole number with an optional fraction that is cut off: group 1 is the part kept.
WHOLE_NUMBER = r"^ *(-?[0-9]+)([.][0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_number(c: Column | str) -> Column:
    """True when the text is a plain number (see ``PLAIN_NUMBER``); null for null."""
    return _col(c).rlike(PLAIN_NUMBER)


def parse_number(c: Column | str) -> Column:
    """Double value of a plain number, else null."""
    c = _col(c)
    return F.when(is_plain_number(c), F.trim(c).try_cast("double"))


def parse_scaled(c: Column | str, units: Sequence[tuple[str, float]]) -> Column:
    """Whole number of base units from text ending in a unit suffix.

    ``units`` is an ordered list of ``(suffix, factor)``; the first suffix the
    raw text ends with wins (the test is case sensitive and made before any
    trimming).  Every occurrence of that suffix letter is removed, the rest is
    trimmed and read as a plain number, multiplied by the factor in double
    arithmetic and truncated toward zero.  Text with no listed suffix, or a
    remainder that is not a plain number, gives null.
    """
    c = _col(c)
    expr = None
    for suffix, factor in units:
        scaled = (parse_number(F.trim(F.replace(c, F.lit(suffix), F.lit("")))) * F.lit(float(factor))).try_cast("long")
        cond = c.endswith(suffix)
        expr = F.when(cond, scaled) if expr is None else expr.when(cond, scaled)
    return expr if expr is not None else F.lit(None).cast("long")


def parse_whole(c: Column | str, strip: str = "", reject: Sequence[str] = ()) -> Column:
    """64-bit whole-number part of a count written with separators.

    Values equal to one of ``reject`` give null.  Every character of ``strip``
    is removed; the rest must be optional spaces, an optional minus, digits and
    an optional dot with digits.  The digits before the dot are the result, so
    ``4.7`` gives 4.
    """
    c = _col(c)
    cleaned = F.translate(c, strip, "") if strip else c
    value = F.when(cleaned.rlike(WHOLE_NUMBER), F.regexp_extract(cleaned, WHOLE_NUMBER, 1).try_cast("long"))
    if reject:
        return F.when(~c.isin(*reject), value)
    return value


def parse_money(c: Column | str, symbols: str = "$") -> Column:
    """Double amount after removing every currency symbol; null unless a plain number remains."""
    return parse_number(F.translate(_col(c), symbols, ""))
