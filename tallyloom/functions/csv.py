"""Column expressions for parsing and validating a single CSV line.

Spark's CSV reader tolerates malformed quoting, does not detect short rows after column pruning
and supports only one escape style at a time. These expressions detect such lines reliably.
Every repeated regex group is possessive, so matching takes linear time and constant stack space
regardless of line length. Apart from the validation checks, they assume valid quoting.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from tallyloom.functions.text import ColumnOrName, as_column, trim
from tallyloom.layout import HEADER_TEXTS

# RFC 4180. A doubled quote closes and reopens its field, so a quoted field is a sequence of "..." parts.
# Quoting is valid if every part is adjacent only to commas, other parts or the line boundaries.
_QUOTED_PART_PATTERN = r'"(?<![^,"]")(?>[^"]*)"(?![^,"])'
_FIELD_PATTERN = rf'[^",]*(?:{_QUOTED_PART_PATTERN})*+'
_REST_OF_LINE_PATTERN = rf'(?>[^"]*)(?:{_QUOTED_PART_PATTERN}[^"]*)*+\z'

# Field pattern that also allows a backslash to escape a quote or another backslash.
_ESCAPED_FIELD_PATTERN = r'(?>"(?:[^"\\]+|""|\\["\\]?)*+"|[^",]*)'


def is_blank(line: ColumnOrName) -> Column:
    """Return whether the line has no character above U+0020."""
    return ~as_column(line).rlike(r"[^\x00-\x20]")


def has_valid_quoting(line: ColumnOrName) -> Column:
    """Return whether every field either has no quotes or is fully quoted with inner quotes doubled."""
    return as_column(line).rlike(rf"\A{_REST_OF_LINE_PATTERN}")


def is_header(
    line: ColumnOrName, header_texts: Mapping[int, str] = HEADER_TEXTS
) -> Column:
    """Return whether any header text appears at its expected position. Only lines containing one are parsed."""
    line = as_column(line)
    checks = [
        line.contains(text) & (trim(field_at(line, position)) == text)
        for position, text in header_texts.items()
    ]
    return reduce(or_, checks, lit(False))


def is_record(
    line: ColumnOrName, header_texts: Mapping[int, str] = HEADER_TEXTS
) -> Column:
    """Whether the line holds a respondent: it is not blank, wrongly quoted or a header."""
    return ~is_blank(line) & has_valid_quoting(line) & ~is_header(line, header_texts)


def field_count(line: ColumnOrName) -> Column:
    """Count the fields as the number of unquoted commas plus one."""
    outside_quotes = regexp_replace(line, '"[^"]*"', "")
    return (
        octet_length(outside_quotes)
        - octet_length(replace(outside_quotes, lit(",")))
        + 1
    )


def field_at(line: ColumnOrName, position: int) -> Column:
    """Return the field value at a zero-based position, or an empty string if the line is too short."""
    return _unquote(
        regexp_extract(
            line, rf"\A{_skip_fields_pattern(position)}({_FIELD_PATTERN})", 1
        )
    )


def project_fields(line: ColumnOrName, positions: Iterable[int]) -> Column:
    """Return a CSV line with only the fields at ``positions``, in ascending order. Missing fields are empty.

    The same pass validates the quoting of the whole line: malformed input produces malformed output.
    """
    sorted_positions = sorted(set(positions))
    gaps = [
        position - previous - 1
        for previous, position in zip([-1, *sorted_positions], sorted_positions)
    ]
    pattern = "".join(
        f"{_skip_fields_pattern(gap)}((?>{_FIELD_PATTERN})),?+" for gap in gaps
    )
    field_refs = ",".join(f"${group}" for group in range(1, len(sorted_positions) + 1))
    quote_ref = f"${len(sorted_positions) + 1}"
    return regexp_replace(
        line,
        rf'(?s)\A(?:{pattern}{_REST_OF_LINE_PATTERN}|[^"]*(").*)',
        field_refs + quote_ref,
    )


def split_raw_fields(line: ColumnOrName, run_length: int = 1) -> Column:
    """Split a line into raw fields with quotes preserved, or into CSV chunks of up to ``run_length`` fields."""
    extra_fields_pattern = (
        rf"(?:,(?!\z){_FIELD_PATTERN}){{0,{run_length - 1}}}+" if run_length > 1 else ""
    )
    return _split_fields(line, _FIELD_PATTERN + extra_fields_pattern)


def unquote(field: ColumnOrName) -> Column:
    """Strip a raw field's enclosing quotes and unescape its doubled quotes."""
    field = as_column(field)
    return when(field.startswith('"'), _unquote(field)).otherwise(field)


def parse_escaped_fields(line: ColumnOrName) -> Column:
    """Parse a line with doubled or backslash-escaped inner quotes into field values, or null if malformed."""

    def unescape_field(field: Column) -> Column:
        unescaped = regexp_replace(field, r'\A"|"("?)|\\(["\\])', "$1$2")
        return when(field.startswith('"'), unescaped).otherwise(field)

    is_parseable = as_column(line).rlike(
        rf"\A{_ESCAPED_FIELD_PATTERN}(?:,{_ESCAPED_FIELD_PATTERN})*+\z"
    )
    return when(
        is_parseable,
        transform(_split_fields(line, _ESCAPED_FIELD_PATTERN), unescape_field),
    )


def normalize_escapes(line: ColumnOrName) -> Column:
    """Rewrite a line containing backslashes with RFC 4180 quoting, or as a lone quote if it cannot be parsed."""
    line, quote = as_column(line), lit('"')
    fields = transform(
        parse_escaped_fields(line),
        lambda text: concat(quote, replace(text, quote, lit('""')), quote),
    )
    return when(
        line.contains("\\"), coalesce(array_join(fields, ","), quote)
    ).otherwise(line)


def _skip_fields_pattern(num_fields: int) -> str:
    return f"(?:{_FIELD_PATTERN},?+){{{num_fields}}}+" if num_fields else ""


def _split_fields(line: ColumnOrName, field_pattern: str) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({field_pattern}),"), 1)


def _unquote(field: Column) -> Column:
    return regexp_replace(field, r'\A"|"("?)', "$1")
