"""Expressions for parsing and formatting CSV text stored in a column.

Spark's CSV reader applies one dialect and one header to all files in a scan. Here the delimiter is
also a column, so one job can read thousands of files with different delimiters and headers.

A record ends at LF or CRLF. A field that starts with a double quote may contain delimiters, line
breaks and escaped (doubled) quotes; elsewhere a quote is a literal character.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    concat,
    is_valid_utf8,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}
UTF8, LATIN1 = "UTF-8", "ISO-8859-1"

# '@' is a placeholder for the delimiter. All quantifiers are possessive, so matching takes linear
# time and constant stack space regardless of input length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^@\r\n]++|\r(?!\n|\z))*+"
_FIELD = f'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_RECORD_END = r"\r?(?:\n|\z)"


def _build_pattern(template: str, delimiter: Column) -> Column:
    return replace(lit(template), lit("@"), delimiter)


def is_utf8(content: Column) -> Column:
    """Check whether the binary content is valid UTF-8."""
    return is_valid_utf8(content.cast("string"))


def has_bom(content: Column) -> Column:
    """Check whether the binary content starts with the UTF-8 byte-order mark (BOM)."""
    return substring(content, 1, len(codecs.BOM_UTF8)) == lit(codecs.BOM_UTF8)


def strip_bom(content: Column) -> Column:
    """Remove the leading UTF-8 BOM, if present."""
    without_bom = substr(content, lit(len(codecs.BOM_UTF8) + 1))
    return when(has_bom(content), without_bom).otherwise(content)


def delimiter_counts(text: Column) -> Column:
    """Count unquoted occurrences of each of the ``DELIMITERS`` in the first non-empty record."""
    header = regexp_extract(text, r'\A(?:\r?\n)*+((?:[^"\n]++|"[^"]*+"?+)*+)', 1)
    return count_unquoted_delimiters(header)


def count_unquoted_delimiters(text: Column) -> Column:
    """Count occurrences of each of the ``DELIMITERS`` outside quoted sections."""
    unquoted = regexp_replace(text, r'"[^"]*+"?+', "")
    return array(
        *(regexp_count(unquoted, lit(f"[{sep}]")) for sep in DELIMITERS.values())
    )


def delimiter_index(counts: Column) -> Column:
    """Return the ``DELIMITERS`` index of the most frequent delimiter; ties fall back to comma."""
    max_count = array_max(counts)
    has_unique_max = size(array_remove(counts, max_count)) == len(DELIMITERS) - 1
    return (
        when(has_unique_max, array_position(counts, max_count) - 1)
        .otherwise(0)
        .cast("int")
    )


def has_records(text: Column) -> Column:
    """Check whether the text contains at least one non-empty line."""
    return ~text.rlike(r"\A(?:\r?\n)*+\z")


def split_records(text: Column, delimiter: Column, skip_empty: bool) -> Column:
    """Split CSV text into an array of records without line terminators."""
    lookahead = f"(?!{_RECORD_END})" if skip_empty else r"(?!\z)"
    template = rf'{lookahead}([^"\r\n]*+|{_FIELD}(?:[@]{_FIELD})*+){_RECORD_END}'
    return regexp_extract_all(text, _build_pattern(template, delimiter), 1)


def ends_inside_quotes(record: Column, delimiter: Column) -> Column:
    """Check whether the record ends with an unterminated quoted field."""
    unclosed_pattern = _build_pattern(
        rf'\A(?:{_FIELD}[@])*+"{_QUOTED_TEXT}\z', delimiter
    )
    return record.contains('"') & rlike(record, unclosed_pattern)


def has_too_many_fields(text: Column, delimiter: Column, max_fields: Column) -> Column:
    """Check whether any record in the text has more than ``max_fields`` fields."""
    template = rf"\A(?:{_FIELD}(?:[@]{_FIELD}){{0,#}}+{_RECORD_END})*+\z"
    pattern = replace(
        _build_pattern(template, delimiter), lit("#"), (max_fields - 1).cast("string")
    )
    return ~rlike(text, pattern)


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    raw_fields = regexp_extract_all(
        concat(delimiter, record), _build_pattern(f"[@]({_FIELD})", delimiter), 1
    )
    simple_split = split(record, concat(lit("\\"), delimiter))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        simple_split
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT})"?+', "$1")
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def join_fields(fields: Column) -> Column:
    """Join fields into a comma-separated record, quoting as needed; nulls become empty fields."""
    quoted = when(_needs_quotes(array_join(fields, "")), transform(fields, _quote))
    record = array_join(quoted.otherwise(fields), ",", "")
    # Quote a record made of a single empty field, since CSV readers skip empty lines.
    return coalesce(nullif(record, lit("")), lit('""'))


def _needs_quotes(text: Column) -> Column:
    return text.rlike(r'[",\r\n]')


def _quote(field: Column) -> Column:
    quote_char = lit('"')
    quoted = concat(quote_char, replace(field, quote_char, lit('""')), quote_char)
    return when(_needs_quotes(field), quoted).otherwise(field)
