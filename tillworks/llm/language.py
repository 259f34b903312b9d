"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily parsed into the longest phrases that occur in a language's sample. The better the sample predicts
the text, the fewer phrases are needed; the phrase count times the encoding cost per phrase estimates cross entropy.

The suffix automaton of a sample accepts exactly its substrings, so parsing is one table lookup per byte and
language. Texts are split into segments to vectorize parsing across thousands at once. Phrases can span segments.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    lit,
    row_number,
    substring,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.frames import (
    stored,
    use_small_batches,
    text_or_empty,
    with_struct_fields,
)
from tillworks.settings import require_between

UNDETERMINED = "und"
LETTER = r"\p{L}"
SEGMENT_BYTES = 256
CHUNK_BYTES = 2**21

# Parses that start at different offsets nearly always converge within this many bytes.
WARMUP_BYTES = 64

# Pads the last segment of a text. UTF-8 never uses this byte.
PADDING = 0xFF

# A phrase is encoded as an offset into the sample plus this many bits for its length.
LENGTH_BITS = 8

# Spark only pushes a window group limit below the shuffle for limits up to this many rows.
MAX_SAMPLE_DOCUMENTS = 1000

MAX_MODEL_BYTES = 512 * 2**20
AUTOMATON_SCHEMA = (
    "lang string, sample_bytes int, columns binary, moves binary, first_opening int"
)


@dataclass(frozen=True)
class LanguageModel:
    """One automaton per language, stored as ``AUTOMATON_SCHEMA`` rows sorted by language name."""

    automata: list[dict]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1: the fraction of bits saved over the next best language.

        Predictions depend only on ``text``, which is never truncated, so duplicate rows get the same result. Null
        texts and texts without letters are ``und`` with score 0, as is every text if the model has no languages.
        Ties go to the language that sorts first. Empty input gives empty output. Other columns are preserved unless
        a result column overwrites them.
        """
        use_small_batches(documents)
        automata_bc = documents.sparkSession.sparkContext.broadcast(self.automata)

        @arrow_udf("lang_pred string, score double")
        def detect_language(texts: pa.Array) -> pa.Array:
            predictions = [
                _predict_languages(texts[chunk], automata_bc.value)
                for chunk in arrays.chunk_slices(texts, CHUNK_BYTES)
            ]
            return pa.concat_arrays(predictions)

        return with_struct_fields(documents, detect_language(text_or_empty()))


def fit_languages(
    labelled: DataFrame, sample_documents: int = 128, sample_bytes: int = 32_768
) -> LanguageModel:
    """Fit an automaton for each non-null ``lang`` using the texts that contain a letter.

    Each language's sample is capped at ``sample_bytes`` in total, taken from ``sample_documents`` rows selected by
    hash. Each task shuffles at most that many rows per language, however common the language is.
    """
    require_between("sample_documents", sample_documents, 1, MAX_SAMPLE_DOCUMENTS)
    valid_documents = labelled.filter(
        col("lang").isNotNull() & text_or_empty().rlike(LETTER)
    )
    excerpt_start = greatest((F.length("text") - sample_bytes) / 2, lit(1)).cast("int")
    excerpts = valid_documents.select(
        col("lang").cast("string"),
        xxhash64("doc_id", "text").alias("draw"),
        substring(text_or_empty(), excerpt_start, sample_bytes).alias("text"),
    )
    excerpts = excerpts.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )

    def fit_group(group: pa.Table) -> pa.Table:
        sample = _sample_texts(pc.unique(group.sort_by("draw")["text"]), sample_bytes)
        row = {
            "lang": group["lang"][0].as_py(),
            "sample_bytes": np.int32(len(sample)),
        } | parsing_table(sample)
        return pa.Table.from_pylist([row])

    automata = (
        excerpts.filter(col("rank") <= sample_documents)
        .groupBy("lang")
        .applyInArrow(fit_group, AUTOMATON_SCHEMA)
    )
    return LanguageModel(_collect_automata(automata))


def _collect_automata(automata: DataFrame) -> list[dict]:
    automata = stored(automata)
    if (automata.agg(F.sum(F.length("moves"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError(
            "The automata of so many languages are too large to broadcast. Lower sample_bytes."
        )
    return automata.toArrow().sort_by("lang").to_pylist()


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton for ``sample`` (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in sample:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def parsing_table(sample: bytes) -> dict:
    """Build a dense transition table in which a byte that cannot extend the current phrase starts a new one.

    The table has an extra phrase-start row per symbol, so counting visits to those rows counts the phrases.
    Column 0 represents all unknown bytes and the last column represents padding. Entries are flat row offsets.
    """
    states = build_suffix_automaton(sample)
    alphabet = sorted(set(sample))
    width = len(alphabet) + 2
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[[*alphabet, PADDING]] = np.arange(1, width)

    rows = [*states, {}, *(states[states[0][symbol]] for symbol in alphabet)]
    table = np.tile(len(states) + np.arange(width, dtype="<i4"), (len(rows), 1))
    table[:, -1] = 0
    for row, transitions in enumerate(rows):
        for symbol, target in transitions.items():
            table[row, byte_to_column[symbol]] = target
    phrase_start_offset = np.int32(len(states) * width)
    return {
        "columns": byte_to_column.tobytes(),
        "moves": (table * width).tobytes(),
        "first_opening": phrase_start_offset,
    }


def count_phrases(texts: pa.Array, automata: list[dict]) -> np.ndarray:
    """Count the phrases in the greedy parse of each full text for each language."""
    data, offsets = _normalize_texts(texts)
    segment_offsets = arrays.lengths_to_offsets(-(-np.diff(offsets) // SEGMENT_BYTES))
    text_indices = arrays.offsets_to_row_indices(segment_offsets)
    starts = offsets[text_indices] + SEGMENT_BYTES * (
        np.arange(len(text_indices)) - segment_offsets[text_indices]
    )
    segments = sliding_window_view(np.pad(data, (0, SEGMENT_BYTES)), SEGMENT_BYTES)[
        starts
    ]
    segments[
        np.arange(SEGMENT_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]
    ] = PADDING
    transposed_bytes = segments.T.tobytes()
    is_continuation = starts > offsets[text_indices]

    counts = np.zeros((len(texts), len(automata)))
    for lang_idx, automaton in enumerate(automata):
        symbols = np.frombuffer(
            transposed_bytes.translate(automaton["columns"]), np.uint8
        ).reshape(SEGMENT_BYTES, -1)
        counts[:, lang_idx] = np.bincount(
            text_indices,
            _count_phrase_starts(symbols, is_continuation, automaton),
            len(texts),
        )
    return counts


def _count_phrase_starts(
    symbols: np.ndarray, is_continuation: np.ndarray, automaton: dict
) -> np.ndarray:
    """Count the phrases that start in each segment (one column of ``symbols``).

    A segment flagged in ``is_continuation`` starts in the previous segment's final state. That state is predicted
    from a short warm-up, and the few mispredicted segments are reparsed sequentially. Runtime stays linear even if
    every prediction is wrong.
    """
    transitions = np.frombuffer(automaton["moves"], "<i4")
    phrase_start_offset = int(automaton["first_opening"])
    states = np.full(len(is_continuation), phrase_start_offset, np.int32)
    counts = np.zeros(len(is_continuation), np.uint16)
    for step_symbols in symbols[-WARMUP_BYTES:]:
        states = transitions.take(states + step_symbols)
    states = initial_states = np.where(
        is_continuation, np.roll(states, 1), phrase_start_offset
    )
    for step_symbols in symbols:
        states = transitions.take(states + step_symbols)
        counts += states >= phrase_start_offset

    for idx in np.flatnonzero(is_continuation & (initial_states != np.roll(states, 1))):
        while (
            idx < len(is_continuation)
            and is_continuation[idx]
            and initial_states[idx] != states[idx - 1]
        ):
            state, count = states.item(idx - 1), 0
            initial_states[idx] = state
            for symbol in symbols[:, idx].tolist():
                state = transitions.item(state + symbol)
                count += state >= phrase_start_offset
            states[idx], counts[idx] = state, count
            idx += 1
    return counts


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, with leading non-letters dropped and other runs collapsed to one space."""
    data, offsets = arrays.flatten_bytes(pc.utf8_lower(texts))
    is_letter = arrays.is_letter(data)
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    return np.where(is_letter, data, ord(" "))[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _sample_texts(texts: pa.Array, max_bytes: int) -> bytes:
    """Sample evenly from the middle of each text to avoid headers and footers. Unused quota goes to longer texts."""
    data, offsets = _normalize_texts(texts)
    sample = b""
    for n_sampled, text in enumerate(sorted(np.split(data, offsets[1:-1]), key=len)):
        quota = (max_bytes - len(sample)) // (len(texts) - n_sampled)
        sample += (text[max(len(text) - quota, 0) // 2 :].tobytes().rstrip() + b" ")[
            :quota
        ]
    return sample


def _predict_languages(texts: pa.Array, automata: list[dict]) -> pa.Array:
    labels = np.array(
        [automaton["lang"] for automaton in automata] + [UNDETERMINED], object
    )
    best_idx = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if automata:
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        bits_per_phrase = (
            np.log2([automaton["sample_bytes"] for automaton in automata]) + LENGTH_BITS
        )
        total_bits = count_phrases(texts, automata)[has_letter] * bits_per_phrase
        sorted_bits = np.sort(
            np.pad(total_bits, [(0, 0), (0, 1)], constant_values=np.inf)
        )
        best_idx[has_letter], scores[has_letter] = (
            total_bits.argmin(axis=1),
            1 - sorted_bits[:, 0] / sorted_bits[:, 1],
        )
    return pa.StructArray.from_arrays(
        [pa.array(labels[best_idx], pa.string()), scores], ["lang_pred", "score"]
    )
