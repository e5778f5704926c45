"""CSV header-name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streakwise.functions.text import strip_unicode


def normalise_header_light(c: Column) -> Column:
    """Strip white space, lower-case, each space to '_'; punctuation is kept."""
    return F.replace(F.lower(strip_unicode(c)), F.lit(" "), F.lit("_"))


def normalise_header(c: Column) -> Column:
    """The light form, then delete every '(', ')' and '/'."""
    return F.regexp_replace(normalise_header_light(c), r"[()/]", "")


def normalise_header_text(name: str, light: bool = False) -> str:
    """The same rule on a Python string, for headers known on the driver."""
    out = name.strip().lower().replace(" ", "_")
    if not light:
        for ch in "()/":
            out = out.replace(ch, "")
    return out
