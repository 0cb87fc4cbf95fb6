"""PII detection and redaction using regex matching, validators and context-based confidence scores."""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tallyloom.llm.batches import add_columns, temp_column_name, whole_text

MIN_SCORE = 0.4

# Context window size (characters on each side of a span), and the score boost and penalty for context words.
_CONTEXT, _SUPPORT, _DOUBT = 40, 0.3, 0.2

_WORD = regex.compile(r"\p{L}+")
_NOT_DIGIT = regex.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``hint`` is an RE2 prefilter that must match every text that ``pattern`` matches; other texts are never scanned
    in Python. ``supporting`` and ``doubting`` are space-separated context words that raise and lower the score.
    A ``fallback`` span is dropped if it is contained in another span.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[str], bool]
    score: float
    supporting: str = ""
    doubting: str = ""
    fallback: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation. Invalid matches are not rescanned."""
        for match in regex.finditer(self.pattern, text):
            if self.is_valid(match[0]):
                start, end = match.span()
                context = f"{text[max(start - _CONTEXT, 0) : start]} {text[end : end + _CONTEXT]}"
                words = set(_WORD.findall(context.lower()))
                score = self.score + _SUPPORT * bool(
                    words.intersection(self.supporting.split())
                )
                score -= _DOUBT * bool(words.intersection(self.doubting.split()))
                yield Span(self.kind, start, end, round(min(max(score, 0.0), 1.0), 6))


def is_card_number(text: str) -> bool:
    """Return whether the text has 14 to 19 digits and passes the Luhn check."""
    digits = _NOT_DIGIT.sub("", text)
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def is_iban(text: str) -> bool:
    """Return whether the text has 15 to 34 alphanumeric characters and passes the ISO 13616 mod-97 check."""
    code = text.replace(" ", "")
    return (
        15 <= len(code) <= 34
        and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    )


def _is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", text)) <= 15


def _is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Positive and negative context words for each kind of number.
_IP_CONTEXT_WORDS = (
    "ip address host server client login",
    "version release section chapter",
)
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex payment karte carte tarjeta",
    "order invoice tracking serial isbn",
)
_PHONE_CONTEXT_WORDS = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono",
    "order invoice serial isbn",
)

# (*SKIP) and the lookbehinds keep matching linear-time on long runs of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
        "@",
        bool,
        0.8,
        "email mail contact write courriel correo",
        "git ssh",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\d\.\d+\.\d+\.\d",
        _is_ipv4,
        0.6,
        *_IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]++)++",
        r"(\d[ -]?){14}",
        is_card_number,
        0.7,
        *_CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+\d",
        _is_phone_number,
        0.65,
        *_PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?![A-Z]+\b)[A-Z0-9]{4}){1,6}(?: [0-9]{1,3})?)\b",
        r"[A-Z]{2}\d\d",
        is_iban,
        0.8,
        "iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        r"\d-\d\d-\d{4}",
        _is_social_security_number,
        0.3,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "long_ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        r":[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
        0.6,
        *_IP_CONTEXT_WORDS,
    ),
    # Fallbacks for card numbers adjacent to another number and phone numbers without a country code.
    Recognizer(
        "grouped_card",
        r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
        r"(\d[ -]?){14}",
        is_card_number,
        0.5,
        *_CARD_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9-])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!-?[0-9])",
        r"\d{3}[.-]\d{4}",
        _is_phone_number,
        0.4,
        *_PHONE_CONTEXT_WORDS,
        fallback=True,
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of every match scoring at least ``min_score``.

    Offsets are in code points, with ``end`` exclusive. Spans are sorted by start offset, then by recognizer order;
    spans of different kinds may overlap. At the default ``min_score``, a valid ``email``, ``ip``, ``card``, ``phone``
    or ``iban`` is reported regardless of context, while an ``ssn`` requires a positive context word. Null and empty
    texts have no spans.
    """
    schema = (
        "spans array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    )
    return add_columns(
        docs,
        lambda texts: [_find_spans(texts, min_score, recognizers)],
        schema,
        whole_text(),
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts without spans, including nulls, are
    unchanged.
    """

    def redact(texts: pa.Array) -> Sequence:
        spans_by_row = _find_spans(texts, min_score, recognizers)
        return [
            [
                _mask(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, spans_by_row)
            ]
        ]

    redacted_col = temp_column_name()
    redacted = add_columns(docs, redact, f"{redacted_col} string", whole_text())
    return redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _find_spans(
    texts: pa.Array, min_score: float, recognizers: Sequence[Recognizer]
) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            spans_by_row[row] += (
                span
                for span in recognizer.find(texts[row].as_py())
                if span.score >= min_score
            )
    fallback_kinds = {
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    }
    return [
        list(_sort_and_filter_spans(spans, fallback_kinds)) for spans in spans_by_row
    ]


def _sort_and_filter_spans(
    spans: list[Span], fallback_kinds: set[str]
) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.end > max_end or span.kind not in fallback_kinds:
            yield span
        max_end = max(max_end, span.end)


def _mask(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += text[max_end : span.start], f"[{span.kind.upper()}]"
        max_end = max(max_end, span.end)
    return "".join(parts) + text[max_end:]
