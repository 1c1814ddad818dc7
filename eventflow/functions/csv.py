"""RFC 4180 CSV fields as column expressions.

A line is split into raw fields with one regular expression, so a header and its data lines
can be bound by name even when files order their columns differently, and the split runs
inside the JVM for any number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventflow._cols import ColumnOrName, col

# One field after its separating comma: a quoted field (inner quotes doubled, tolerating
# stray text after the closing quote) or a run of anything but commas. The line is given a
# leading comma so that every match is non-empty and an empty first field is not skipped.
# Possessive runs keep the regex engine from recursing once per character of a long value.
_FIELD = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'


def csv_fields(line: ColumnOrName) -> Column:
    """The raw fields of one CSV line, quotes still in place, as ``array<string>``.

    A line without a double quote is split on commas directly; only quoted lines need the
    regular expression.
    """
    c = col(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, ",", -1))


def strip_final_cr(line: ColumnOrName) -> Column:
    """The line without one trailing CR (the CR of a CRLF line ending)."""
    c = col(line)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def unquote_csv_field(raw: ColumnOrName) -> Column:
    """A raw field's value: unquoted empty is null, ``""`` is empty text, a quoted field loses
    its quotes and un-doubles inner ones, and any other text is kept exactly (spaces and
    ``NA`` included)."""
    r = col(raw)
    quoted = r.startswith('"') & r.endswith('"') & (F.length(r) >= 2)
    inner = F.replace(r.substr(F.lit(2), F.length(r) - 2), F.lit('""'), F.lit('"'))
    return F.when(r == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(r)


def format_csv_field(value: ColumnOrName) -> Column:
    """A value as a CSV field: quoted, inner quotes doubled, exactly when it is empty text or
    holds a comma, a double quote, CR or LF; a null is an empty field."""
    v = col(value).cast("string")
    needs_quotes = (v == "") | v.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(v), F.lit(""))


def csv_line(values: Sequence[ColumnOrName]) -> Column:
    """Join values into one CSV line, nothing trimmed or added."""
    return F.concat_ws(",", *[format_csv_field(v) for v in values])
