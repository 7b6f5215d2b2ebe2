"""Name cleaning: the key that links panel rows to boundary features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four information separators U+001C-U+001F
# that Python's str.split() also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
# A text without any of these has no white space but single spaces. Looking for them is much faster than replacing every run.
UNUSUAL = r"[^ -~]|  "
# One administrative prefix (regency or city) followed by a space.
ADMIN_PREFIX = r"^(?:KABUPATEN|KAB\.?|KOTA) "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: str | Column) -> Column:
    """Matching key of a place name.

    Null stays null. Runs of white space become one space, the text is trimmed
    and upper-cased, then one leading ``KABUPATEN``, ``KAB``, ``KAB.`` or
    ``KOTA`` followed by a space is removed. ``Kota Baru`` gives ``BARU``,
    while ``Kotabaru`` and ``Kab.Bogor`` keep their prefix. Not idempotent:
    apply it once.
    """
    c = _col(c)
    s = F.upper(F.trim(F.when(c.rlike(UNUSUAL), F.regexp_replace(c, WHITESPACE_RUN, " ")).otherwise(c)))
    return F.regexp_replace(s, ADMIN_PREFIX, "")


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
