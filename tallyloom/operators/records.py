"""Parse a ``line`` column of CSV text into named fields, individual cells or a validation status."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    concat,
    get,
    lit,
    posexplode,
    raise_error,
    sha2,
    transform,
    unhex,
    when,
)

from tallyloom.functions import csv
from tallyloom.functions.numbers import parse_double
from tallyloom.functions.text import trim
from tallyloom.layout import (
    FIELD_COUNT,
    FIELD_NAMES,
    FIELD_POSITIONS,
    HEADER_TEXTS,
    MISSING,
)
from tallyloom.operators.cleaning import with_columns_no_pushdown
from tallyloom.operators.joins import broadcast_if_small

VALID_STATUSES = ("ok", "header")
ERROR_STATUSES = ("blank", "bad_quoting", "too_short", "too_long", "bad_salary")

_RUN_LENGTH = 3

# Sentinel value that cannot occur as a field within a line.
_END_MARKER = "\n"


def parse_records(
    lines: DataFrame,
    names: Mapping[int, str] = FIELD_NAMES,
    *,
    strict: bool = False,
    width: int = FIELD_COUNT,
    header_texts: Mapping[int, str] = HEADER_TEXTS,
) -> DataFrame:
    """Replace ``line`` with one string column per position in ``names``.

    Header rows are dropped wherever they appear. Blank lines and lines with invalid quoting are skipped,
    and short lines are padded with empty fields. In ``strict`` mode, these three cases fail the job instead.
    """
    parsed = with_fields(
        _require_valid_lines(lines, width) if strict else lines, names, header_texts
    )
    return parsed.filter(col("line_kind") == "record").drop("line", "line_kind")


def parse_all_fields(
    lines: DataFrame, width: int = FIELD_COUNT, strict: bool = False
) -> DataFrame:
    """Like :func:`parse_records`, but keep headers and return the first ``width`` fields as ``c0``, ``c1``, ..."""
    valid_lines = (_require_valid_lines(lines, width) if strict else lines).filter(
        csv.is_record("line", header_texts={})
    )
    parsed = with_columns_no_pushdown(
        valid_lines, cells=transform(csv.split_raw_fields("line"), csv.unquote)
    )
    return parsed.selectExpr(
        *[
            f"coalesce(get(cells, {position}), '') AS c{position}"
            for position in range(width)
        ]
    )


def parse_positions(
    lines: DataFrame, positions: Sequence[int], width: int, strict: bool
) -> DataFrame:
    """Like :func:`parse_all_fields`, but extract and unquote only the fields at ``positions``."""
    names = {position: f"c{position}" for position in positions}
    return parse_records(lines, names, strict=strict, width=width, header_texts={})


def with_cells(
    lines: DataFrame,
    positions: Collection[int],
    header_texts: Mapping[int, str] = HEADER_TEXTS,
) -> DataFrame:
    """Add the raw ``cells`` at ``positions``, in ascending position order, scanning the full line only once.

    Also adds ``line_kind``: ``record``, ``header``, ``blank`` or ``bad_quoting``.
    """
    projected = with_columns_no_pushdown(
        lines, cells=csv.project_fields("line", positions)
    )
    line_kind = (
        when(~csv.has_valid_quoting("cells"), "bad_quoting")
        .when(csv.is_blank("line"), "blank")
        .when(csv.is_header("line", header_texts), "header")
        .otherwise("record")
    )
    return with_columns_no_pushdown(
        projected, line_kind=line_kind, cells=csv.split_raw_fields("cells")
    )


def with_fields(
    lines: DataFrame,
    names: Mapping[int, str],
    header_texts: Mapping[int, str] = HEADER_TEXTS,
) -> DataFrame:
    """Add ``line_kind`` and the unquoted, untrimmed value at each position in ``names``."""
    cell_index = {position: index for index, position in enumerate(sorted(names))}
    values = {
        name: csv.unquote(get("cells", cell_index[position]))
        for position, name in names.items()
    }
    return with_cells(lines, names, header_texts).withColumns(values).drop("cells")


def with_digest(lines: DataFrame) -> DataFrame:
    """Return the records with a SHA-256 ``digest`` of each line, a deduplication key about 1/20 of its size."""
    digest = when(csv.is_record("line"), unhex(sha2("line", 256)))
    return with_columns_no_pushdown(lines, digest=digest).filter(
        col("digest").isNotNull()
    )


def explode_cells(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode records into one row per field, with ``keep``, ``field_no`` and the raw ``cell`` (quotes preserved)."""
    cells = when(csv.is_record("line"), csv.split_raw_fields("line"))
    return lines.select(*keep, posexplode(cells).alias("field_no", "cell"))


def count_cells(
    lines: DataFrame, fields: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count records as ``n`` per ``by``, codebook row in ``fields`` and raw ``cell``; absent cells count as empty.

    Closed-ended questions have low cardinality, so even runs of adjacent cells repeat often. Pre-aggregating the
    runs and splitting only the distinct ones reduces the rows generated and hashed by a factor of the run length.
    """
    num_runs = fields.select(
        ceil((F.max("field_no") + 1) / _RUN_LENGTH).cast("int")
    ).scalar()
    raw_runs = when(csv.is_record("line"), csv.split_raw_fields("line", _RUN_LENGTH))
    padded_runs = F.slice(
        concat(raw_runs, array_repeat(lit(""), "needed")), 1, "needed"
    )
    runs = lines.withColumn("needed", num_runs).select(
        *by, posexplode(padded_runs).alias("run_no", "run")
    )
    run_counts = runs.groupBy(*by, "run_no", "run").count()
    run_cells = csv.split_raw_fields(csv.project_fields("run", range(_RUN_LENGTH)))
    cells = run_counts.select(
        *by, "run_no", "count", posexplode(run_cells).alias("offset", "cell")
    )
    field_no = col("run_no") * _RUN_LENGTH + col("offset")
    cell_counts = cells.groupBy(*by, field_no.alias("field_no"), "cell").agg(
        F.sum("count").alias("n")
    )
    return cell_counts.join(broadcast_if_small(fields), "field_no")


def classify_lines(lines: DataFrame, width: int = FIELD_COUNT) -> DataFrame:
    """Add ``n_fields`` (null if the line is unparseable) and ``status``, which reports the first failed check."""
    # Finding the appended sentinel at position ``width`` validates the field count in the same pass that
    # extracts the salary. Only the few lines that fail this check need a full field count.
    positions = sorted({FIELD_POSITIONS["salary"], width})
    projected = with_columns_no_pushdown(
        lines,
        kept=csv.project_fields(concat("line", lit(f",{_END_MARKER}")), positions),
    )
    has_expected_width = csv.field_at("kept", positions.index(width)) == _END_MARKER
    is_parseable = ~csv.is_blank("line") & csv.has_valid_quoting("kept")
    parsed = with_columns_no_pushdown(
        projected,
        n_fields=when(
            is_parseable,
            when(has_expected_width, width).otherwise(csv.field_count("line")),
        ),
        salary=trim(csv.field_at("kept", positions.index(FIELD_POSITIONS["salary"]))),
    )
    status = (
        when(csv.is_blank("line"), "blank")
        .when(col("n_fields").isNull(), "bad_quoting")
        .when(csv.is_header("line"), "header")
        .when(col("n_fields") < width, "too_short")
        .when(col("n_fields") > width, "too_long")
        .when(
            (col("salary") != MISSING) & parse_double("salary").isNull(), "bad_salary"
        )
        .otherwise("ok")
    )
    return with_columns_no_pushdown(parsed, status=status).drop("kept", "salary")


def scan_escaped_csv(lines: DataFrame) -> DataFrame:
    """Replace each non-blank ``line`` with its ``cells``, accepting doubled and backslash-escaped quotes.

    Fields are not trimmed or padded, and ``cells`` is null if the line still cannot be parsed.
    """
    return (
        lines.filter(~csv.is_blank("line"))
        .withColumn("cells", csv.parse_escaped_fields("line"))
        .drop("line")
    )


def _require_valid_lines(lines: DataFrame, width: int) -> DataFrame:
    line = col("line")
    error_message = (
        when(csv.is_blank(line), "blank line")
        .when(~csv.has_valid_quoting(line), concat(lit("wrongly quoted line: "), line))
        .when(
            csv.field_count(line) < width,
            concat(lit(f"line with fewer than {width} fields: "), line),
        )
    )
    return with_columns_no_pushdown(
        lines,
        line=when(error_message.isNull(), line).otherwise(raise_error(error_message)),
    )
