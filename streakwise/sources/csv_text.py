"""CSV text held in a column: records and fields as Spark expressions.

An uploaded file arrives as one string value.  Parsing it stays inside the
JVM: one regular expression cuts the text into records and another cuts a
record into fields, both through ``regexp_extract_all``; a ``transform``
removes the quoting.  No Python runs per row and no shuffle is needed, so a
file's parse is a narrow, per-row step that scales with the number of files.

Dialect: comma separated; a field that starts with a double quote runs to
the matching closing quote, may hold commas and line breaks, and writes a
quote inside as two quotes; text after the closing quote up to the next
comma is kept as written.  Records end at CRLF or LF; a lone CR is part of
its field.  A leading
byte-order mark is dropped.  Blank lines hold no record, as in the common
CSV readers that skip them, so a trailing line end adds no record either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted part (quotes doubled inside) with any trailing text,
# or plain text up to the next comma or line end.  A quote left open runs to
# the end of the text.  Possessive quantifiers keep the Java regex engine
# from backtracking through long quoted notes.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"(?:[^"]++|"")*+(?:"{_PLAIN}|\z)|{_PLAIN})'

# A record: fields separated by commas, closed by a line end or the end of
# the text.  Group 1 is the record without its line end.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\z)"

# A field inside one record: starts at the record start or after a comma.
FIELD_PATTERN = rf"(?<=^|,){_FIELD}"

# A record that ends inside a quoted field.
OPEN_RECORD_PATTERN = rf'^(?:(?:"(?:[^"]++|"")*+"{_PLAIN}|(?!"){_PLAIN}),)*+"(?:[^"]++|"")*+\z'

# A quoted field: group 1 is the quoted text, group 2 what follows the
# closing quote (empty when the quote was left open).
_QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)(?:"(.*))?$'

_BOM_PATTERN = r"^\uFEFF"


def without_bom(content: Column) -> Column:
    """The text without a leading byte-order mark."""
    return F.regexp_replace(content, _BOM_PATTERN, "")


def csv_records(text: Column) -> Column:
    """ARRAY<STRING> of the records of ``text``, blank lines skipped."""
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.filter(records, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """A field's value: quoting removed and doubled quotes made single."""
    quoted = field.rlike(_QUOTED_PATTERN)
    inner = F.replace(F.regexp_extract(field, _QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    rest = F.regexp_extract(field, _QUOTED_PATTERN, 2)
    return F.when(quoted, F.concat(inner, rest)).otherwise(field)


def csv_fields(record: Column) -> Column:
    """ARRAY<STRING> of the unquoted field values of one record.

    Records without quotes, which most are, are split at their commas.
    """
    raw = F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 0)
    plain = ~F.contains(record, F.lit('"')) & ~F.contains(record, F.lit("\n"))
    return F.when(plain, F.split(record, ",")).otherwise(F.transform(raw, unquote))
