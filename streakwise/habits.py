"""The habit model: the five habits, their weights and the streak groups."""

from __future__ import annotations

# The five habit columns, in form order.
HABITS: tuple[str, ...] = (
    "physics",
    "additional_subject",
    "exercise",
    "wake_up",
    "screen_control",
)

# Weights of the all-time summary score (0 to 9): academic and mental habits
# count double, exercise counts once.  The league uses weight 1 for all five.
SUMMARY_WEIGHTS: dict[str, int] = {
    "physics": 2,
    "additional_subject": 2,
    "exercise": 1,
    "wake_up": 2,
    "screen_control": 2,
}
LEAGUE_WEIGHTS: dict[str, int] = {h: 1 for h in HABITS}

# A streak day needs every habit of its group on the same row.
STREAK_GROUPS: dict[str, tuple[str, ...]] = {
    "academic": ("physics", "additional_subject"),
    "physical": ("exercise",),
    "mental": ("wake_up", "screen_control"),
}

# Labels of the streak chart series, per group.
STREAK_LABELS: dict[str, str] = {
    "academic": "Academic",
    "physical": "Physical",
    "mental": "Mental",
}

# Answers that count as done in the form (compared lower-cased).
FORM_TRUE_WORDS: tuple[str, ...] = ("yes", "done")

# Answer that counts as done in a check-in (compared lower-cased).
CHECKIN_TRUE_WORD = "y"

# Header names the form export uses after header normalisation; the long
# second-subject header is renamed to the short habit name.
LONG_SUBJECT_NAME = "additional_subject_chemistrymaths"
REQUIRED_UPLOAD_COLUMNS: tuple[str, ...] = (
    "timestamp",
    "username",
    "physics",
    LONG_SUBJECT_NAME,
    "exercise",
    "wake_up",
    "screen_control",
)
UPLOAD_HABIT_COLUMNS: tuple[str, ...] = (
    "physics",
    LONG_SUBJECT_NAME,
    "exercise",
    "wake_up",
    "screen_control",
)

# Timestamp text format of the form export.
FORM_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
