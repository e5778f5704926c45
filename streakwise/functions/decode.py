"""Answer decoding: raw answer text to a 0/1 habit flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakwise.functions.text import strip_unicode
from streakwise.habits import CHECKIN_TRUE_WORD, FORM_TRUE_WORDS


def decode_exact(c: Column) -> Column:
    """Summary decoding: 1 when the lower-cased, untrimmed answer is yes or done."""
    return F.when(F.lower(c).isin(*FORM_TRUE_WORDS), F.lit(1)).otherwise(F.lit(0))


def decode_trimmed(c: Column) -> Column:
    """League decoding: as decode_exact after trimming Unicode white space."""
    return decode_exact(strip_unicode(c))


def decode_yn(c: Column) -> Column:
    """Check-in decoding: only 'y' or 'Y' is 1; 'yes', ' y' and '' are 0."""
    return F.when(F.lower(c) == F.lit(CHECKIN_TRUE_WORD), F.lit(1)).otherwise(F.lit(0))
