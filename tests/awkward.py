"""A small survey dataset in which nearly every row is an edge case.

All data, including the malformed lines, is synthetic. It is deliberately skewed: a third of the
responses come from one account and a third from one country. Salaries are multiples of 0.25, so
floating-point sums, and therefore ranking ties, do not depend on summation order.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyloom.layout import COMPUTING_MAJORS
from tallyloom.sources.tables import SCHEMAS
from tests.support import HEADER, csv_line, make_response

PROFESSIONALS = ["Professional developer"] * 6 + [
    "Student",
    "Student",
    " Professional developer",
    "student",
    "NA",
    "",
]
COUNTRIES = ["United States"] * 7 + [
    " United States\t",
    "A, B",
    "A, B",
    "A_B",
    "A#B",
    'The "Isles"',
    "",
    "NA",
    " NA",
]
COUNTRIES += ["Ｚ", "😀", "\u00a0X", "tab\tbed", "a\\"]
EDUCATIONS = [
    "Bachelor",
    "Bachelor",
    "Master",
    "Master ",
    "",
    "NA",
    "College, unfinished",
]
MAJORS = [*COMPUTING_MAJORS, " " + COMPUTING_MAJORS[0], 'Self ("open") studies']
MAJORS += ["Art\\", "Art", "", "NA", " NA", "null"]
ITEMS = [
    "Go",
    "Go",
    " Go",
    "Rust",
    " Rust\t",
    "C",
    "C",
    "c",
    "C++",
    "Ｚ",
    "😀",
    "Rsut",
    "Žu",
    "žu",
    "NA",
    " NA",
    "",
    " ",
]
SALARIES = [
    "NA",
    "NA",
    " NA ",
    "",
    "nan",
    "inf",
    "1e999",
    "45k",
    "61,000",
    "5d",
    "0x10",
    "١٢",
    "1e",
    ".",
    "7\u00a0",
    "0",
    "-0",
    "-2500",
    "5.",
    ".5",
    "+48000",
    "52e+03",
    " 300000\t",
    "10000",
    "1.0E7",
    "2E9",
]
RATINGS = ["1", "2", "3", "4", "5", "5", " 3", "NA", "", "0", "6", "3.0"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choices_by_field = {
        "professional": ["Professional developer", "Student", "Retired"],
        "country": ["United States", "A, B", 'The "Isles"', "NA", ""],
        "education": ["Bachelor", "Master"],
        "languages": ["Rust", "Go", "C++", "C", "Žu", "Ｚ"],
        "mood": ["1", "2", "3", "4", "5"],
        "always": ["3"],
        "beyond": ["", "x"],
    }
    return {
        "survey_lines": _generate_lines(rng),
        "survey_responses": _generate_responses(rng),
        "survey_fields": [
            (name, position, name, section, kind)
            for name, position, section, kind in _FIELDS
        ],
        "survey_choices": [
            (name, choice, n)
            for name, choices in choices_by_field.items()
            for n, choice in enumerate(choices, 1)
        ],
        "country_profiles": [
            ("United States", "West", 1.0),
            ("A, B", "West", 0.5),
            ("A_B", None, 2.0),
            ("A#B", "unknown", float("nan")),
            ("", "East", float("inf")),
            ("😀", "East", 0.0),
            ("NA", "Nowhere", 1.0),
        ],
        "population_margins": [
            *[
                ("country", name, size)
                for name, size in [
                    ("United States", 900),
                    ("A, B", 50),
                    ("NA", 7),
                    ("", 3),
                ]
            ],
            *[("country", name, size) for name, size in [("A_B", 0), ("Unseen", 40)]],
            *[
                ("education", name, size)
                for name, size in [("Bachelor", 5), ("Master", 2), ("", -1)]
            ],
            *[
                ("professional", name, size)
                for name, size in [("Professional developer", 70), ("Student", 30)]
            ],
        ],
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, rows in rows_by_table.items():
        write_parquet_file(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_parquet_file(path: Path, table: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


# Two fields share position 40, "never" has no ratings, "always" is constant, and most lines end before "beyond".
_FIELDS = [
    ("form_no", 0, "about", "id"),
    ("professional", 1, "about", "single"),
    ("country", 3, "about", "single"),
    ("education", 6, "about", "single"),
    ("major", 7, "about/you", "text"),
    ("years", 11, "about", "number"),
    ("mood", 40, "views", "rating"),
    ("mood_again", 40, "views", "rating"),
    ("calm", 41, "views", "rating"),
    ("hope", 42, "views", "rating"),
    ("always", 43, "views", "rating"),
    ("never", 44, "views", "rating"),
    ("zeal", 45, "views", "rating"),
    ("languages", 88, "tools", "multi"),
    ("ides", 96, "tools", "multi"),
    ("salary", 152, "pay", "number"),
    ("beyond", 155, "pay", "single"),
]


def _random_answers(rng: random.Random) -> dict[str, str]:
    return {
        "professional": rng.choice(PROFESSIONALS),
        "country": rng.choice(COUNTRIES),
        "education": rng.choice(EDUCATIONS),
        "major": rng.choice(MAJORS),
        "languages": _random_item_list(rng),
        "ides": _random_item_list(rng),
        "parents_education": rng.choice([*EDUCATIONS, " NA"]),
        "salary": (
            rng.choice(SALARIES)
            if rng.random() < 0.35
            else str(rng.randrange(40, 400) * 250.25)
        ),
    }


def _random_item_list(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(
            [
                "NA",
                "",
                ";",
                ";;",
                " ; ",
                ";".join(f"w{rng.randrange(10**6)}" for _ in range(40)),
            ]
        )
    return ";".join(rng.choices(ITEMS, k=rng.randint(1, 6))) + rng.choice(
        ["", "", ";", ";;"]
    )


def _generate_responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in rng.sample(range(-50, 5000), 1500):
        wave = rng.choice([2021, 2023, 2024, 2025])
        received_at = datetime(wave, 2, 26, 23, tzinfo=UTC) + timedelta(
            hours=rng.randrange(100)
        )
        delay = rng.choice(
            [
                timedelta(hours=hours, microseconds=micros)
                for hours in (-3, 1, 48)
                for micros in (0, 1)
            ]
        )
        answers = _random_answers(rng) | {
            "wanted_languages": _random_item_list(rng),
            "years_coding": rng.choice([-1, 0, 3, 12, 999]),
            "submitted_at": received_at - delay,
        }
        respondent_id = (
            7
            if rng.random() < 1 / 3
            else rng.choice([None, *rng.sample(range(250), 6)])
        )
        populated_fields = {
            name: value for name, value in answers.items() if rng.random() > 0.04
        }
        row = make_response(
            response_id,
            respondent_id=respondent_id,
            wave=wave,
            received_at=received_at,
            **populated_fields,
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    rows += [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _generate_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for form_no in range(700):
        values_by_position = {
            position: rng.choice(RATINGS) for position in (40, 41, 42, 45)
        }
        values_by_position |= {
            0: str(form_no),
            11: rng.choice(["2", "30", "x"]),
            43: "3",
            155: "x",
        }
        line = csv_line(
            values_by_position,
            rng.choice([154] * 12 + [2, 42, 100, 153, 156]),
            **_random_answers(rng),
        )
        edge_case_lines = [
            "",
            " \t",
            HEADER,
            '"' + HEADER.replace(",", '"," ') + '"',
            line[: rng.randrange(len(line))],
            line + ',"open',
            line.replace("NA", 'N"A', 1),
            line.replace("NA", '"N"A', 1),
            line.replace("NA", ' "NA"', 1),
            line.replace('""', '\\"'),
            line.replace("NA", '"NA"'),
            line.replace("NA", '""'),
            line.replace("Bachelor", "Salary"),
            line.replace("Master", "Mas\rter"),
            line + ',"' + 'long, ""text"" ' * 3000 + '"',
            rng.choice(lines or [line]),
        ]
        lines.append(rng.choice(edge_case_lines) if rng.random() < 0.3 else line)
    lines += [csv_line(country="A, B", salary="1000")] * 60
    rng.shuffle(lines)
    new_year = datetime(2024, 1, 1, tzinfo=UTC)
    files = ["big.csv", "big.csv", "b c+d.csv", "Ｚ.csv", "😀.csv"]
    arrival_times = [
        new_year,
        new_year - timedelta(microseconds=1),
        new_year + timedelta(days=800),
    ]
    rows = [
        (rng.choice(files), line_no, rng.choice(arrival_times), text)
        for line_no, text in enumerate(lines, 1)
    ]
    return [*rows, ("only_header.csv", 1, new_year, HEADER)]
