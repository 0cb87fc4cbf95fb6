"""Pure-Python cleaning rules for brute-force reference implementations of queries that SQL cannot express."""

import csv
import math
import re
from collections import defaultdict
from types import SimpleNamespace

import pyarrow.parquet as pq

PADDING = "".join(map(chr, range(33)))


def table(data_dir: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def responses(data_dir: str) -> list[SimpleNamespace]:
    return table(data_dir, "survey_responses")


def distinct_responses(data_dir: str) -> list[SimpleNamespace]:
    return list({row.response_id: row for row in responses(data_dir)}.values())


def trim(text: str | None) -> str | None:
    return None if text is None else text.strip(PADDING)


def known(text: str | None) -> str | None:
    return None if trim(text) == "NA" else trim(text)


def item_set(text: str | None) -> frozenset[str]:
    return frozenset(trim(item) for item in (text or "").split(";")) - {"", "NA"}


def tool_set(row: SimpleNamespace) -> frozenset[str]:
    answers = {"lang": row.languages, "ide": row.ides}
    return frozenset(
        f"{prefix}:{item}"
        for prefix, text in answers.items()
        for item in item_set(text)
    )


def parse_number(text: str | None) -> float | None:
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trim(text) or ""
    ):
        return None
    return float(trim(text)) if math.isfinite(float(trim(text))) else None


def salaries_by_country(data_dir: str, min_count: int = 10) -> dict[str, list[float]]:
    groups = defaultdict(list)
    for row in responses(data_dir):
        if known(row.country) is not None and parse_number(row.salary) is not None:
            groups[known(row.country)].append(parse_number(row.salary))
    return {
        country: sorted(salaries)
        for country, salaries in groups.items()
        if len(salaries) >= min_count
    }


def fields(line: str) -> list[str] | None:
    """The values of a CSV line, or None if it is wrongly quoted."""
    if not re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', line + ","):
        return None
    # Temporarily replace carriage returns, which the csv module treats as record terminators.
    values = next(csv.reader([line.replace("\r", "\uffff") + ","]))[:-1]
    return [value.replace("\uffff", "\r") for value in values]


def read_parsed_lines(data_dir: str) -> list[list[str]]:
    """The first 154 fields of each line that is neither blank nor wrongly quoted."""
    parsed = (
        fields(row.line) for row in table(data_dir, "survey_lines") if trim(row.line)
    )
    return [(values + [""] * 154)[:154] for values in parsed if values is not None]


def read_records(data_dir: str) -> list[list[str]]:
    lines = read_parsed_lines(data_dir)
    return [
        line
        for line in lines
        if trim(line[152]) != "Salary" and trim(line[146]) != "HighestEducationParents"
    ]
