"""Read positional survey CSV exports and write CSV extracts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from tallyloom.functions.csv import normalize_escapes
from tallyloom.layout import FIELD_COUNT, FIELD_NAMES
from tallyloom.operators.cleaning import with_columns_no_pushdown
from tallyloom.operators.records import parse_all_fields, parse_positions, parse_records
from tallyloom.sources.tables import overwrite_writer
from tallyloom.sources.text_files import (
    with_file_metadata,
    number_lines,
    read_text_lines,
)

# RFC 4180 with a header. Spark's defaults would trim values and escape quotes with a backslash.
_EXTRACT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading survey CSV files.

    ``strict`` fails on lines that are blank, have malformed quoting, or have fewer than ``width`` fields.
    ``backslash_escapes`` accepts backslash-escaped quotes in addition to doubled quotes.
    ``line_end`` is the line separator. If unset, LF, CR and CRLF are all recognized.
    """

    strict: bool = False
    width: int = FIELD_COUNT
    backslash_escapes: bool = False
    line_end: str | None = None


def scan_csv(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    positions: Sequence[int] = (),
) -> DataFrame:
    """Parse the first ``width`` fields of every line, including headers, into string columns ``c0``, ``c1``, ...

    If ``positions`` is given, only those columns are returned and the other fields are skipped without being split.
    """
    lines = _read_normalized_lines(spark, path, options)
    if positions:
        return parse_positions(lines, positions, options.width, options.strict)
    return parse_all_fields(lines, options.width, options.strict)


def read_survey(
    spark: SparkSession,
    path: str,
    names: Mapping[int, str] = FIELD_NAMES,
    options: CsvOptions = CsvOptions(),
    containing: str | None = None,
) -> DataFrame:
    """Read the survey as one row per respondent. ``names`` maps field positions to string column names.

    Callers that filter on a specific answer can pass it as ``containing`` to drop lines without that
    substring before parsing. This prefilter is disabled in strict mode, which must validate every line.
    """
    lines = _read_normalized_lines(spark, path, options)
    if containing and not options.strict:
        lines = lines.filter(col("line").contains(containing.replace('"', '""')))
    return parse_records(lines, names, strict=options.strict, width=options.width)


def read_delivered_lines(
    spark: SparkSession, path: str, numbered: bool = True
) -> DataFrame:
    """Read a flat CSV directory with the lines table schema. ``landed_at`` is the file modification time.

    Numbering the lines materializes them. With ``numbered=False`` this is a plain scan without ``line_no``,
    so filters on ``file_name`` or ``landed_at`` prune entire files.
    """
    lines = with_file_metadata(spark.read.text(path))
    return as_lines_table(number_lines(lines, per="file") if numbered else lines)


def list_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """List ``file_name`` and ``landed_at`` for each file :func:`read_delivered_lines` reads, without opening it."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        _file_name("_metadata.file_path"), col("modificationTime").alias("landed_at")
    )


def as_lines_table(lines: DataFrame) -> DataFrame:
    """Project lines with file metadata to the lines table schema, including ``line_no`` if present."""
    line_no_cols = ["line_no"] if "line_no" in lines.columns else []
    return lines.select(
        _file_name("file"), *line_no_cols, col("modified_at").alias("landed_at"), "line"
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return a DataFrame that reads the output back.

    Commas, quotes, surrounding whitespace, line breaks and empty strings round-trip. Null strings become empty.
    """
    overwrite_writer(df, path).options(quoteAll=True, **_EXTRACT_OPTIONS).format(
        "csv"
    ).save()
    reader = df.sparkSession.read.schema(df.schema).options(
        multiLine=True, **_EXTRACT_OPTIONS
    )
    return reader.csv(path).fillna("")


def _file_name(uri_col: str) -> Column:
    # "+" is literal in a URI, so escape it to stop url_decode from turning it into a space.
    return url_decode(
        replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def _read_normalized_lines(
    spark: SparkSession, path: str, options: CsvOptions
) -> DataFrame:
    lines = read_text_lines(spark, path, options.line_end)
    return (
        with_columns_no_pushdown(lines, line=normalize_escapes("line"))
        if options.backslash_escapes
        else lines
    )
