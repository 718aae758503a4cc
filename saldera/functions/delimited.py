"""Column expressions for parsing delimited text into records and fields.

A field is quoted if it starts with a double quote and ends at the next unescaped (not doubled) quote. Quoted fields may
contain delimiters and line breaks. Any other quote is a literal, including an opening quote that is never properly
closed, so a stray quote cannot consume subsequent records. Backslashes are always literals.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# All repetition is possessive to avoid backtracking and stack overflows on long input.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPEN_FIELD = rf'"{_QUOTED_TEXT}\z'


def has_unpaired_quote(line: Column) -> Column:
    """Check whether a line contains an unescaped quote. Only such lines can open or close a multiline field."""
    return line.contains('"') & line.rlike(rf'\A{_QUOTED_TEXT}"')


def leaves_quote_open(text: Column, delimiter: str) -> Column:
    """Check whether ``text``, parsed from the start of a record, ends inside an open quoted field."""
    complete_fields = (
        rf"(?:(?!{_OPEN_FIELD}){_field_pattern(delimiter)}{re.escape(delimiter)})*+"
    )
    return text.contains('"') & text.rlike(rf"\A{complete_fields}{_OPEN_FIELD}")


def closes_quote(line: Column, delimiter: str) -> Column:
    """Check whether a line would close a quoted field opened on an earlier line."""
    return line.rlike(rf"\A{_quoted_tail_pattern(delimiter)}")


def strip_carriage_return(record: Column) -> Column:
    """Remove the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def field_count(record: Column, delimiter: str) -> Column:
    """Count the fields in a record, including empty and trailing empty fields."""
    return F.array_size(_split_raw_fields(record, delimiter))


def first_field(record: Column, delimiter: str) -> Column:
    """Return the unquoted value of a record's first field."""
    return _unquote(F.regexp_extract(record, _field_pattern(delimiter), 0))


def split_fields(record: Column, delimiter: str) -> Column:
    """Split a record into an array of unquoted field values."""
    raw_fields = _split_raw_fields(record, delimiter)
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        raw_fields
    )


def _quoted_tail_pattern(delimiter: str) -> str:
    return rf'{_QUOTED_TEXT}"(?={re.escape(delimiter)}|\r?\z)'


def _field_pattern(delimiter: str) -> str:
    return rf'(?>"{_quoted_tail_pattern(delimiter)}|[^{re.escape(delimiter)}]*+)'


def _split_raw_fields(record: Column, delimiter: str) -> Column:
    sep = re.escape(delimiter)
    matches = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)),
        F.lit(f"({_field_pattern(delimiter)}){sep}"),
        1,
    )
    return F.when(record.contains('"'), matches).otherwise(F.split(record, sep))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf'\A"{_QUOTED_TEXT}"\z'), unquoted
    ).otherwise(field)
