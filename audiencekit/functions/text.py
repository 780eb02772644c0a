"""String expressions: trimming character sets, locating substrings, splitting
e-mail addresses and parsing numbers held as text.

All positions are 1-based and count characters, not bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_chars(s: ColumnOrName, chars: str) -> Column:
    """Strip every leading and trailing character that belongs to ``chars``."""
    return F.btrim(_col(s), F.lit(chars))


def ltrim_chars(s: ColumnOrName, chars: str) -> Column:
    """Strip leading characters that belong to ``chars``."""
    return F.ltrim(_col(s), F.lit(chars))


def rtrim_chars(s: ColumnOrName, chars: str) -> Column:
    """Strip trailing characters that belong to ``chars``."""
    return F.rtrim(_col(s), F.lit(chars))


def find_position(sub: ColumnOrName | str, s: ColumnOrName, start: Column | int | None = None) -> Column:
    """1-based position of the first ``sub`` in ``s`` at or after ``start``; 0 if absent.

    A NULL ``start`` gives NULL (Spark's ``position`` would give 0).
    """
    sub_c = F.lit(sub) if isinstance(sub, str) else sub
    if start is None:
        return F.position(sub_c, _col(s))
    start_c = F.lit(start) if isinstance(start, int) else start
    return F.when(start_c.isNotNull(), F.position(sub_c, _col(s), start_c))


def after_first(s: ColumnOrName, sep: str) -> Column:
    """Text after the first ``sep``; the whole text when ``sep`` does not occur.

    ``substring_index(s, sep, -1)`` would cut at the last occurrence instead.
    """
    c = _col(s)
    at = F.position(F.lit(sep), c)
    return F.when(at > 0, F.substr(c, at + F.lit(len(sep)))).otherwise(c)


def before_first(s: ColumnOrName, sep: str) -> Column:
    """Text before the first ``sep``; empty when ``sep`` does not occur."""
    c = _col(s)
    pos = F.position(F.lit(sep), c)
    return F.when(pos > 0, F.substr(c, F.lit(1), pos - 1)).otherwise(F.when(c.isNotNull(), F.lit("")))


def email_domain(email: ColumnOrName) -> Column:
    """Domain of an e-mail address: the text after its first ``@``."""
    return after_first(email, "@")


def rounded_int(text: ColumnOrName) -> Column:
    """Parse text as a decimal number and round it half away from zero to a long.

    Outer white space is ignored; any other text (``U``, ``NA``, ``3+``, empty)
    and NULL give NULL. Going through ``decimal(38,0)`` rounds ``2.6`` to 3
    where a direct cast to an integer type would give NULL.
    """
    c = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return c.try_cast("decimal(38,0)").try_cast("long")
