"""Words and hashes of a batch of texts as NumPy arrays, for use inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in chunks of about this size, which bounds a task's memory and suits the processor's cache.
CHUNK_BYTES = 2**20

# The odd multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIX, SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

# Longer words are rare, and are hashed one by one.
LONG_WORD_BYTES = 48
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of rows that hold about ``size`` bytes of text. A text is never cut."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def slices_by_size(lengths: np.ndarray, size: int) -> Iterator[slice]:
    """Runs of rows whose lengths add up to about ``size``."""
    bounds = [
        *np.flatnonzero(
            is_run_start(lengths_to_offsets(lengths)[:-1] // size)
        ).tolist(),
        len(lengths),
    ]
    return map(slice, bounds, bounds[1:])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets at which they begin and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the raw values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """For each value, the number of the row that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """ASCII letters, and every byte of a character beyond ASCII."""
    return between(data | np.uint8(0x20), "a", "z") | (data >= 0x80)


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of marked bytes. No run crosses from one text into the next."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(inside & ~joined[:-1]),
        np.flatnonzero(inside & ~joined[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * FIRST_MIX
    values ^= values >> np.uint64(27)
    values *= SECOND_MIX
    values ^= values >> np.uint64(31)
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taken eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (eights[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        hashes[longer] = mix64(
            hashes[longer]
            + (eights[starts[longer] + done] & _BYTE_MASKS[np.minimum(left, 8)])
        )
        longer = longer[left > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] : ends[span]])
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words between ASCII white space, and the offsets of each text's words among them."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_runs(~is_space(data), offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by doubling the covered stretch."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = mix64(hashes[:-step] * GOLDEN + hashes[step:])
        covered += step
    return hashes
