"""Text clean-up expressions: NA tokens and Unicode white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts a CSV reader treats as missing by default: the empty string and the
# usual spellings of not-available and not-a-number.  Matching is exact.
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every code point that Unicode (and Python's str.strip) treats as white
# space: ASCII controls tab to carriage return, the four information
# separators, space, next line, no-break space, ogham space, the general
# punctuation spaces, line and paragraph separators, narrow no-break space,
# medium mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_na_text(c: Column) -> Column:
    """True when the value is null or exactly one of the NA tokens."""
    return c.isNull() | c.isin(*NA_TOKENS)


def na_to_null(c: Column) -> Column:
    """The value, or null when it is NA text; every other value is kept as is."""
    return F.when(~c.isin(*NA_TOKENS), c)


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space at both ends (tabs and no-break spaces too)."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_seldom(c: Column) -> Column:
    """``strip_unicode`` for texts that seldom need it, in a fraction of the time.

    A text whose first and last characters are visible ASCII stays as it is.
    """
    clean = (c >= "!") & (c < "\x7f") & F.right(c, F.lit(1)).between("!", "~")
    return F.when(clean, c).otherwise(strip_unicode(c))
