"""Identifier checks and canonical forms.

Ids are UUID text. Sources may hold upper-case copies and malformed values
(empty, words, cut-off ids); those must match nothing instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A canonical UUID: 32 lower-case hex digits in 8-4-4-4-12 groups, nothing around
# (`\z`, as `$` also matches before a final line break).
UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def is_uuid(col: Column | str) -> Column:
    """True when ``col`` already is a canonical (lower-case) UUID; NULL for NULL."""
    return F.col(col).rlike(UUID_PATTERN) if isinstance(col, str) else col.rlike(UUID_PATTERN)


def canonical_id(col: Column | str) -> Column:
    """Lower-case UUID when ``col`` is a UUID ignoring case, else NULL.

    Used as the join key everywhere, so a malformed id matches nothing.
    """
    lowered = F.lower(F.col(col) if isinstance(col, str) else col)
    return F.when(lowered.rlike(UUID_PATTERN), lowered)


def packed(col: Column | str) -> Column:
    """The 16 bytes of a UUID; NULL for any other text. They sort as its text does, and shuffle at half the size."""
    return F.unhex(F.replace(canonical_id(col), F.lit("-"), F.lit("")))


def unpacked(col: Column | str) -> Column:
    """The canonical UUID of 16 bytes."""
    digits = F.lower(F.hex(col))
    return F.concat_ws("-", *[F.substring(digits, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def id_bytes(col: Column | str) -> Column:
    """Any id, in lower case, as bytes: :func:`packed`, or for other text 17 zero bytes and the text, which equal no UUID."""
    return F.coalesce(packed(col), F.concat(F.lit(bytes(17)), F.encode(F.lower(col), "UTF-8")))


def id_text(col: Column | str) -> Column:
    """The id of :func:`id_bytes`."""
    return F.when(F.length(col) == 16, unpacked(col)).otherwise(F.substring(col, 18, 2**31 - 1).cast("string"))
