"""Column expressions shared by the operators."""

from streakwise.functions.decode import decode_exact, decode_trimmed, decode_yn
from streakwise.functions.headers import normalise_header, normalise_header_light
from streakwise.functions.records import checkin_record, export_record
from streakwise.functions.rounding import round_half_even
from streakwise.functions.scores import unweighted_score, weighted_score
from streakwise.functions.text import NA_TOKENS, is_na_text, na_to_null, strip_unicode
from streakwise.functions.times import (
    anchored_week,
    calendar_week,
    ntz,
    parse_ts_lenient,
    parse_ts_strict,
    week_start,
)

__all__ = [
    "NA_TOKENS",
    "anchored_week",
    "calendar_week",
    "checkin_record",
    "decode_exact",
    "decode_trimmed",
    "decode_yn",
    "export_record",
    "is_na_text",
    "na_to_null",
    "normalise_header",
    "normalise_header_light",
    "ntz",
    "parse_ts_lenient",
    "parse_ts_strict",
    "round_half_even",
    "strip_unicode",
    "unweighted_score",
    "week_start",
    "weighted_score",
]
