"""Fuzzy licence notice detection using exact seed matching and bounded edit-distance verification.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle at least one seed matches
exactly, so a single Aho-Corasick pass finds every candidate position. Fuzzy matching with the ``regex`` library
then verifies only a small window around each seed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from tallyloom.llm.batches import add_columns, whole_text


class Notice(NamedTuple):
    """A short phrase that identifies a licence, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int


# Names and boilerplate of common licences. Short codes must match exactly, as one edit could yield another licence's.
NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("mit", "permission is hereby granted, free of charge", 4),
    Notice("apache", "apache license", 2),
    Notice("apache", "apache software license", 2),
    Notice("gpl", "general public license", 3),
    Notice("gpl", "gnu gpl", 0),
    Notice("lgpl", "lesser general public license", 3),
    Notice("agpl", "affero general public license", 3),
    Notice("mpl", "mozilla public license", 3),
    Notice("epl", "eclipse public license", 3),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "isc license", 0),
    Notice("unlicense", "free and unencumbered software", 3),
    Notice("cc0", "cc0 1.0", 0),
    Notice("cc-by", "cc by", 0),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-sa", "cc by-sa", 0),
    Notice("cc-by-sa", "creative commons attribution-sharealike", 3),
    Notice("cc-by-nd", "cc by-nd", 0),
    Notice("cc-by-nd", "creative commons attribution-noderivatives", 3),
    Notice("cc-by-nc", "cc by-nc", 0),
    Notice("cc-by-nc", "creative commons attribution-noncommercial", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)

_SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<label: string, phrase: string, start: bigint, end: bigint, "
    "word: bigint, edits: int, score: double, nested: boolean>>"
)

_SPACE = ord(" ")
_NORMALIZED_ASCII = np.array(
    [ord(chr(code).lower()) if chr(code).isalnum() else _SPACE for code in range(128)],
    np.uint32,
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, the matched ``notices``, their sorted distinct ``labels``, and the best ``score`` (0 if none).

    Texts and phrases are normalized first: A-Z is lowercased, and runs of non-alphanumeric ASCII characters collapse
    to one space. Matches align to word boundaries. Each match has its span in the original text (code points,
    ``end`` exclusive), the index of its first ``word``, its ``edits``, and a ``score`` of 1 - edits / phrase length.
    When matches of the same phrase overlap, those with the fewest edits are reported, and ties between fuzzy matches
    go to the leftmost. A match contained in a longer one is flagged ``nested`` and contributes no label.

    A null or empty text has no words and no notices. Rows are scanned independently, so duplicates are preserved.
    """
    scanner = Scanner(notices)

    def scan_batch(texts: pa.Array) -> Sequence:
        return list(zip(*map(scanner.scan, texts.to_pylist())))

    outermost = F.filter("notices", lambda notice: ~notice["nested"])
    return add_columns(docs, scan_batch, _SCAN_SCHEMA, whole_text()).withColumns(
        {
            "labels": array_sort(array_distinct(outermost["label"])),
            "score": coalesce(array_max("notices.score"), lit(0.0)),
        }
    )


def _normalize_text(text: str) -> tuple[str, np.ndarray]:
    """Return the normalized words, joined and padded with single spaces, and each character's offset in ``text``."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    code_points = np.where(
        code_points < 128, _NORMALIZED_ASCII.take(code_points, mode="clip"), code_points
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    keep_indices = np.flatnonzero(keep_mask)
    return code_points[keep_indices].tobytes().decode("utf-32-le"), keep_indices - 1


class NoticeMatch(NamedTuple):
    label: str
    phrase: str
    start: int
    end: int
    word: int
    edits: int
    score: float
    nested: bool


class _Match(NamedTuple):
    start: int
    end: int
    edits: int
    notice: Notice


class Scanner:
    """Matches notices using an Aho-Corasick automaton of seeds and fuzzy verification patterns."""

    def __init__(self, notices: Sequence[Notice]):
        if not notices:
            raise ValueError("there are no notices to look for")
        self.patterns = {}
        seed_index = defaultdict(list)
        for raw_notice in notices:
            notice = raw_notice._replace(
                phrase=_normalize_text(raw_notice.phrase)[0].strip(" ")
            )
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            if not 0 < n_seeds <= len(phrase):
                raise ValueError(
                    f"{raw_notice.phrase!r} cannot be matched with {raw_notice.max_edits} edits"
                )
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                seed_index[phrase[start:end]].append((notice, start))
            self.patterns[notice] = [
                regex.compile(
                    rf" (?! )((?:{regex.escape(phrase)}){{e<={edits}}})(?<! ) "
                )
                for edits in range(n_seeds)
            ]
        self.seeds = ahocorasick.Automaton()
        for seed, occurrences in seed_index.items():
            self.seeds.add_word(
                seed, [(notice, start + len(seed) - 1) for notice, start in occurrences]
            )
        self.seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[NoticeMatch]]:
        """Return the word count and the matched notices, ordered by position."""
        normalized, offsets = _normalize_text(text)
        matches = []
        outer_span = (0, 0)
        word_idx = 0
        prev_start = 1
        for start, end, edits, notice in sorted(
            self._matches(normalized), key=lambda m: (m.start, -m.end, m.notice)
        ):
            word_idx = word_idx + normalized.count(" ", prev_start, start)
            prev_start = start
            if end > outer_span[1]:
                outer_span = (start, end)
            span = int(offsets[start]), int(offsets[end - 1]) + 1
            score = 1 - edits / len(notice.phrase)
            matches.append(
                NoticeMatch(
                    notice.label,
                    notice.phrase,
                    *span,
                    word_idx,
                    edits,
                    score,
                    (start, end) != outer_span,
                )
            )
        return normalized.count(" ") - 1, matches

    def _matches(self, normalized: str) -> Iterator[_Match]:
        candidates = defaultdict(set)
        for seed_end, occurrences in self.seeds.iter(normalized):
            for notice, end_offset in occurrences:
                candidates[notice].add(seed_end - end_offset)
        for notice, starts in candidates.items():
            verified = {self._verify(normalized, notice, start) for start in starts} - {
                None
            }
            matched_positions = set()
            for match in sorted(
                verified, key=lambda match: (match.edits, match.start, match.end)
            ):
                if match.edits == 0 or matched_positions.isdisjoint(
                    range(match.start, match.end)
                ):
                    matched_positions.update(range(match.start, match.end))
                    yield match

    def _verify(self, normalized: str, notice: Notice, start: int) -> _Match | None:
        """Return the match with the fewest edits near ``start`` (where an exact match would begin), or None."""
        best_match = None
        for edits in range(notice.max_edits, -1, -1):
            window = max(start - edits - 1, 0), max(
                start + len(notice.phrase) + edits + 1, 0
            )
            match = self.patterns[notice][edits].search(normalized, *window)
            if match is None:
                break
            best_match = _Match(*match.span(1), edits, notice)
        return best_match
