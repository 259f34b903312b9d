"""Tokenization and feature extraction for the secret tagger: token shape, context window and file kind."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import arrays

# These symbols occur inside keys, so they do not end a token. Every other symbol is a separate token.
JOINERS = b"_-+/"

# A token's shape encodes its character classes, its length and its number of digit/letter transitions.
DIGIT, HEX_LETTER, LOWER, UPPER, FOREIGN = (1 << bit for bit in range(5))
LENGTH_BINS = (3, 8, 12, 16, 20, 32, 48)
ALTERNATION_BINS = (1, 2, 4)
WORD_SHAPES = 32 * 8 * 4
GAP_SHAPE = WORD_SHAPES + 128
SHAPES = GAP_SHAPE + 1

# Files are classified by code symbol density (prose, mixed, code) and digit density (low, high).
CODE_SYMBOLS = b"=:;{}_"
CODE_DENSITY_BINS = (0.005, 0.03)
HIGH_DIGIT_DENSITY = 0.1
FILE_KINDS = 6

WORD_BITS = 15

# Context windows for the shape and word features, as offsets from the current token.
SHAPE_OFFSETS = (-1, 0, 1)
WORD_OFFSETS = (-4, -3, -2, -1, 1)
GAP_TOKENS = -min(WORD_OFFSETS)

TEMPLATE_SIZES = (
    [SHAPES] * len(SHAPE_OFFSETS)
    + [2**WORD_BITS] * len(WORD_OFFSETS)
    + [4 * SHAPES, FILE_KINDS * SHAPES]
)
NUM_FEATURES = sum(TEMPLATE_SIZES)


class Tokens(NamedTuple):
    """A batch of texts as one token sequence, padded so that context windows do not cross text boundaries.

    ``starts`` and ``ends`` are byte offsets within each text. ``firsts`` holds the index of each text's first token.
    """

    features: list[np.ndarray]
    gaps: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def classify_file_kinds(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)

    def density(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    is_numeric = density(arrays.between(data, "0", "9")) > HIGH_DIGIT_DENSITY
    return (
        2 * np.digitize(density(_is_any_of(data, CODE_SYMBOLS)), CODE_DENSITY_BINS)
        + is_numeric
    )


def tokenize(texts: pa.Array, file_kinds: np.ndarray) -> Tokens:
    data, offsets = arrays.flatten_bytes(texts)
    is_digit = arrays.between(data, "0", "9")
    is_letter = arrays.is_letter(data)
    is_non_space = ~arrays.is_space(data)
    symbol_indices = np.flatnonzero(
        is_non_space & ~(is_digit | is_letter | _is_any_of(data, JOINERS))
    )
    starts, ends = arrays.find_runs(
        is_non_space, np.concatenate([offsets, symbol_indices, symbol_indices + 1])
    )

    shapes = _word_shapes(data, starts, ends, is_digit, is_letter)
    shapes[np.searchsorted(starts, symbol_indices)] = WORD_SHAPES + data[
        symbol_indices
    ].astype(np.int64)
    lower_case, _ = arrays.flatten_bytes(pc.ascii_lower(texts))
    word_hashes = (
        arrays.span_hashes(lower_case, starts, ends) >> np.uint64(64 - WORD_BITS)
    ).view(np.int64)

    bounds = np.searchsorted(starts, offsets)
    row_indices = arrays.offsets_to_row_indices(bounds)
    padded_indices = np.arange(len(row_indices)) + GAP_TOKENS * (row_indices + 1)

    def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
        padded = np.full(len(row_indices) + GAP_TOKENS * len(offsets), fill_value)
        padded[padded_indices] = values
        return padded

    shapes, word_hashes = pad(shapes, GAP_SHAPE), pad(word_hashes, 0)
    starts = pad(starts - offsets[row_indices], -1)
    ends = pad(ends - offsets[row_indices], -2)
    adjacent_to_prev = starts == np.roll(ends, 1)
    features = [
        *(np.roll(shapes, -offset) for offset in SHAPE_OFFSETS),
        *(np.roll(word_hashes, -offset) for offset in WORD_OFFSETS),
        4 * shapes + 2 * adjacent_to_prev + np.roll(adjacent_to_prev, -1),
        FILE_KINDS * shapes + pad(file_kinds[row_indices], 0),
    ]
    for feature_ids, template_offset in zip(
        features, arrays.lengths_to_offsets(TEMPLATE_SIZES)
    ):
        feature_ids += template_offset
    return Tokens(
        features,
        shapes == GAP_SHAPE,
        starts,
        ends,
        bounds + GAP_TOKENS * np.arange(1, len(offsets) + 1),
    )


def _is_any_of(data: np.ndarray, symbols: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == symbol for symbol in symbols])


def _word_shapes(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_digit: np.ndarray,
    is_letter: np.ndarray,
) -> np.ndarray:
    ranges = {
        DIGIT: "09",
        HEX_LETTER: "af",
        LOWER: "gz",
        UPPER: "AZ",
        FOREIGN: "\x80\xff",
    }
    classes = sum(
        arrays.between(data, *bounds).view(np.uint8) * np.uint8(bit)
        for bit, bounds in ranges.items()
    )
    # Whitespace has no character class, so each reduction can safely extend to the start of the next token.
    class_bits = np.bitwise_or.reduceat(classes, starts).astype(np.int64)
    transitions = (
        np.flatnonzero(is_digit[1:] & is_letter[:-1] | is_letter[1:] & is_digit[:-1])
        + 1
    )
    token_indices = np.searchsorted(starts, transitions, "right") - 1
    alternations = np.bincount(
        token_indices[starts[token_indices] < transitions], minlength=len(starts)
    )
    return (
        class_bits << 5
        | _bucketize(ends - starts, LENGTH_BINS) << 2
        | _bucketize(alternations, ALTERNATION_BINS)
    )


def _bucketize(values: np.ndarray, bins: tuple[int, ...]) -> np.ndarray:
    return np.digitize(np.arange(bins[-1] + 1), bins).take(values, mode="clip")
