"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that also occur in a language sample, using a suffix automaton
of the sample with one transition per byte. Larger samples produce longer matches by chance, so the phrase count is
multiplied by the log of the sample size. This estimates the cross entropy; the language with the lowest is predicted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from tallyloom.llm.batches import (
    add_columns,
    sizes_to_offsets,
    expand_ranges,
    flatten_bytes,
    whole_text,
)
from tallyloom.operators.ordering import top_k_per_group
from tallyloom.workspace import collect_bounded, materialize

UNDETERMINED = "und"

# Chunk size and warm-up length, in bytes. Parsing is vectorized across chunks, and each chunk's start state is
# estimated by a warm-up over the tail of the previous chunk. Neither value affects the results.
STRETCH, _RUN_UP = 256, 48

_PASSAGE_CHARS = 256
_LETTER = r"\p{L}"
_SPACE = ord(" ")
# Pads the last chunk of each text. This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
_NORMALIZED_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 are exactly the substrings of a sample.

    Each row of ``edges`` is a transition: (source state, byte, target state).
    """

    edges: np.ndarray
    states: int
    sample_size: int

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton incrementally from ``sample`` in linear time (Blumer et al., 1985)."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = transitions[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = clone, suffix_links[state]
        edges = [
            (state, byte, target)
            for state, row in enumerate(transitions)
            for byte, target in row.items()
        ]
        return cls(
            np.array(edges, np.int32).reshape(-1, 3), len(transitions), len(sample)
        )

    def count_phrases(
        self, chunks: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the longest matches starting in each column of ``chunks``. A byte not in the sample is one phrase.

        A chunk flagged in ``is_continuation`` starts in the previous chunk's end state. Greedy parses from different
        offsets converge quickly, so a short warm-up almost always finds that state. When it does not, the chunk is
        reparsed from the correct state, which keeps the count exact and the running time linear.
        """
        symbols, table, first_restart = self._parsing_table()

        def parse_chunks(
            states: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = np.zeros_like(states)
            for row in rows:
                states = table.take(states + symbols.take(row))
                counts += states >= first_restart
            return states, counts

        def parse_chunk(state: int, chunk: np.ndarray) -> tuple[int, int]:
            transitions, count = memoryview(table), 0
            for symbol in symbols.take(chunk).tolist():
                state = transitions[state + symbol]
                count += state >= first_restart
            return state, count

        initial_states = np.full(len(is_continuation), first_restart, np.int32)
        warmup_states, _ = parse_chunks(initial_states, chunks[-_RUN_UP:])
        start_states = np.where(
            is_continuation, np.roll(warmup_states, 1), initial_states
        )
        end_states, phrase_counts = parse_chunks(start_states, chunks)
        for i in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                i < len(is_continuation)
                and is_continuation[i]
                and start_states[i] != end_states[i - 1]
            ):
                start_states[i] = end_states[i - 1]
                end_states[i], phrase_counts[i] = parse_chunk(
                    int(start_states[i]), chunks[:, i]
                )
                i += 1
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-symbol map, the flattened transition table, and the offset of the first restart row.

        A missing edge starts a new phrase: the table points to the symbol's restart row, a copy of the state reached
        by reading only that symbol. Symbol 0 represents all bytes that are not in the sample.
        """
        sources, labels, targets = self.edges.T
        alphabet = labels[sources == 0]
        width = int((sources == 0).sum()) + 1
        symbols = np.zeros(256, np.int32)
        symbols[alphabet] = np.arange(1, width)
        restart_offsets = (self.states + np.arange(width, dtype=np.int32)) * width
        table = np.tile(restart_offsets, (self.states + width, 1))
        table[sources, symbols[labels]] = targets * width
        table[self.states + 1 :] = table[targets[sources == 0]]
        return symbols, table.ravel(), self.states * width


def fit_languages(
    labelled_docs: DataFrame, passages: int = 256, max_languages: int = 500
) -> dict[str, SuffixAutomaton]:
    """Build an automaton for each value of ``lang``, from at most ``passages`` passages of 256 characters.

    Passages are sampled by content hash from as many distinct texts as possible, so duplicates count once. Rows with
    a null language or no letters are ignored. Raises an error if there are more than ``max_languages`` languages.
    """
    texts = (
        labelled_docs.select(col("lang").cast("string"), whole_text().alias("text"))
        .filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
        .withColumn("draw", xxhash64("text"))
    )
    # Keep the minimum hash per bucket, which bounds the sample size and allows map-side aggregation.
    buckets = texts.groupBy("lang", pmod("draw", lit(4 * passages)))
    sampled_hashes = materialize(
        buckets.agg(F.min("draw").alias("draw")).select("lang", "draw")
    )
    collect_bounded(
        sampled_hashes.select("lang").distinct(), max_languages, "languages"
    )
    text_passages = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    shuffled = array_sort(
        transform(text_passages, lambda x: struct(xxhash64(x), x.alias("passage")))
    )
    candidates = (
        texts.join(broadcast(sampled_hashes), ["lang", "draw"], "left_semi")
        .distinct()
        .select("lang", posexplode(shuffled["passage"]).alias("turn", "passage"))
        .filter(col("passage").rlike(_LETTER))
    )
    sample = top_k_per_group(
        candidates, ["lang"], ["turn", xxhash64("passage")], passages
    )
    schema = "lang string, edges binary, states bigint, size bigint"
    return {
        row.lang: SuffixAutomaton(
            np.frombuffer(row.edges, np.int32).reshape(-1, 3), row.states, row.size
        )
        for row in sample.groupBy("lang")
        .applyInArrow(_build_automaton, schema)
        .collect()
    }


def identify_languages(
    docs: DataFrame, automata: Mapping[str, SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred`` with its confidence ``score`` (0 to 1), ``bits_per_byte`` and ``match_length``.

    Matching is case-insensitive, and runs of non-letter ASCII characters collapse to one space. Ties are broken by
    language name. The result is ``und`` with score 0 if the text is null or has no letters, or ``automata`` is empty.
    """
    languages = sorted(automata)

    def identify_batch(texts: pa.Array) -> Sequence:
        if not languages:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, None)]
        data, sizes = _normalize_texts(texts)
        phrase_counts = cross_parse(data, sizes, [automata[lang] for lang in languages])
        bits_per_phrase = np.log2(
            [automata[lang].sample_size + 256 for lang in languages]
        )
        bits = phrase_counts * bits_per_phrase
        best_idx = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        # Softmax: each additional phrase reduces a language's likelihood by a factor of e.
        scores = 1 / np.exp((min_bits[:, None] - bits) / bits_per_phrase.mean()).sum(
            axis=1
        )
        has_no_letters = ~pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        return (
            np.where(
                has_no_letters, UNDETERMINED, np.array(languages, object)[best_idx]
            ),
            np.where(has_no_letters, 0.0, scores),
            pa.array(min_bits / np.maximum(sizes, 1), mask=has_no_letters),
            pa.array(
                sizes
                / np.maximum(phrase_counts[np.arange(len(best_idx)), best_idx], 1),
                mask=has_no_letters,
            ),
        )

    schema = "lang_pred string, score double, bits_per_byte double, match_length double"
    return add_columns(docs, identify_batch, schema, whole_text())


def cross_parse(
    data: np.ndarray, sizes: np.ndarray, automata: Sequence[SuffixAutomaton]
) -> np.ndarray:
    """Count phrases per text and automaton. ``data`` holds the concatenated texts and ``sizes`` their lengths."""
    chunk_offsets = sizes_to_offsets(-(-sizes // STRETCH))
    padded = np.full(chunk_offsets[-1] * STRETCH, _PAD_BYTE, np.uint8)
    padded[expand_ranges(chunk_offsets[:-1] * STRETCH, sizes)] = data
    chunks = np.ascontiguousarray(padded.reshape(-1, STRETCH).T)
    pad_sizes = np.diff(chunk_offsets) * STRETCH - sizes
    is_continuation = np.isin(np.arange(chunk_offsets[-1]), chunk_offsets, invert=True)
    phrase_counts = (
        automaton.count_phrases(chunks, is_continuation) for automaton in automata
    )
    return np.column_stack(
        [
            np.diff(sizes_to_offsets(counts)[chunk_offsets]) - pad_sizes
            for counts in phrase_counts
        ]
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse separators after a word to one space. Return the concatenated bytes and sizes."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = _NORMALIZED_BYTES.take(data)
    follows_letter = np.concatenate([[False], data != _SPACE])
    follows_letter[offsets] = False
    keep_indices = np.flatnonzero((data != _SPACE) | follows_letter[:-1])
    return data[keep_indices], np.diff(np.searchsorted(keep_indices, offsets))


def _build_automaton(sample: pa.Table) -> pa.Table:
    text = " ".join(sample.sort_by("place")["passage"].to_pylist())
    automaton = SuffixAutomaton.of(_normalize_texts(pa.array([text]))[0].tobytes())
    row = {
        "edges": automaton.edges.tobytes(),
        "states": automaton.states,
        "size": automaton.sample_size,
    }
    return pa.Table.from_pylist([{"lang": sample["lang"][0].as_py(), **row}])
