"""Executor-side shingling, MinHash signatures and similarity checks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillworks.llm import arrays
from tillworks.models.matrices import from_matrix

# Skip pairs whose signature agreement is more than this many standard deviations below that expected at the threshold.
SIGNATURE_DEVIATIONS = 6

# Count overlaps in batches of this many shingles to bound memory and keep the counts exact in float32.
SHINGLES_PER_PRODUCT = 8192

CHUNK_BYTES = 2**18
SKETCH_SCHEMA = "n_shingles bigint, set_hash binary, buckets array<bigint>, signature binary, shingles array<bigint>"


class TileMember(NamedTuple):
    """A shingle set in a tile. Every query (``asks`` is true) is compared with every target (``asks`` is false)."""

    tile: int
    asks: bool
    component: int
    signature: bytes
    shingles: np.ndarray


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH. Texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.

    With the default 25 bands of 5 rows, the false negative rate is 1 in 20,000 at exactly 80% similarity and 1 in
    2 million at 85%.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "percent must lie between 1 and 100, and all sizes must be positive."
            )

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching MinHash values for a pair to remain a candidate."""
        n_hashes = self.bands * self.band_rows
        threshold = self.percent / 100
        return (
            n_hashes * threshold
            - SIGNATURE_DEVIATIONS * (n_hashes * threshold * (1 - threshold)) ** 0.5
        )

    def sketch(
        self, batches: Iterator[pa.RecordBatch], with_shingles: bool
    ) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with the ``SKETCH_SCHEMA`` columns. ``shingles`` is null unless ``with_shingles`` is set.

        ``buckets`` holds one hash per LSH band, and ``signature`` holds one byte of each MinHash value.
        """
        for batch in batches:
            for chunk in arrays.chunk_slices(batch["text"], CHUNK_BYTES):
                shingles, offsets = self._shingle_sets(batch["text"][chunk])
                shingle_sets = pa.ListArray.from_arrays(offsets, shingles)
                minhashes, passthrough = self._minima(shingles, offsets), batch[
                    chunk
                ].drop_columns("text")
                columns = {
                    "n_shingles": np.diff(offsets),
                    "set_hash": list(
                        map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                    ),
                    "buckets": from_matrix(self._buckets(minhashes)),
                    "signature": [
                        signature.tobytes() for signature in minhashes.astype(np.uint8)
                    ],
                    "shingles": (
                        shingle_sets
                        if with_shingles
                        else pa.nulls(len(shingle_sets), shingle_sets.type)
                    ),
                }
                yield pa.record_batch(
                    dict(zip(passthrough.column_names, passthrough.columns)) | columns
                )

    def screen(self, signatures: pa.Array) -> pa.Array:
        """For each bucket, return the indices of the signatures that form a candidate pair with another in it."""
        matrix = arrays.flatten_bytes(signatures.flatten())[0].reshape(
            -1, self.bands * self.band_rows
        )
        buckets = np.split(
            matrix, np.cumsum(signatures.value_lengths().to_numpy())[:-1]
        )
        candidate_masks = (
            (bucket[:, None] == bucket).sum(axis=2) >= self.least_agreement
            for bucket in buckets
        )
        return pa.array(
            [
                np.flatnonzero(mask.sum(axis=1) > 1).astype(np.int32)
                for mask in candidate_masks
            ]
        )

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of edges between near-duplicate components per tile. Input must be sorted by tile."""
        for _, members in groupby(_iter_members(batches), attrgetter("tile")):
            if edges := list(self._link_tile(list(members))):
                yield pa.record_batch(list(np.array(edges, np.int64).T), ["a", "b"])

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their offsets."""
        word_hashes, offsets = arrays.word_hashes(pc.ascii_lower(texts))
        lengths = np.diff(offsets)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that one shorter than the shingle size still produces a single shingle.
        starts = offsets[:-1] + pad_width * np.arange(len(texts))
        padded = np.zeros(len(word_hashes) + pad_width * len(texts), np.uint64)
        padded[arrays.concat_ranges(starts, lengths)] = word_hashes
        counts = np.maximum(lengths - pad_width, lengths > 0)
        shingles = arrays.window_hashes(padded, self.shingle_words)[
            arrays.concat_ranges(starts, counts)
        ].view(np.int64)

        offsets = arrays.lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_mask = arrays.is_run_start(
            shingles, arrays.offsets_to_row_indices(offsets)
        )
        return (
            shingles[distinct_mask],
            arrays.lengths_to_offsets(distinct_mask)[offsets],
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHashes with the universal family ``(a * x + b) mod 2**64 div 2**32`` (Dietzfelbinger, 1996)."""
        n_hashes = self.bands * self.band_rows
        factors, addends = arrays.mix64(
            np.arange(1, 2 * n_hashes + 1, dtype=np.uint64) * arrays.GOLDEN
        ).reshape(2, -1)
        keys = shingles.view(np.uint64) & np.uint64(2**32 - 1)
        nonempty = np.flatnonzero(np.diff(offsets))
        minhashes = np.zeros((len(offsets) - 1, n_hashes), np.uint64)
        hashes = np.empty_like(keys)
        starts = offsets[nonempty]
        for hash_idx in range(n_hashes):
            np.multiply(keys, factors[hash_idx], out=hashes)
            hashes += addends[hash_idx]
            minhashes[nonempty, hash_idx] = np.minimum.reduceat(hashes, starts)
        return minhashes >> np.uint64(32)

    def _buckets(self, minhashes: np.ndarray) -> np.ndarray:
        buckets = np.arange(self.bands, dtype=np.uint64) * arrays.GOLDEN
        for row in range(self.band_rows):
            buckets = arrays.mix64(buckets + minhashes[:, row :: self.band_rows])
        return buckets.view(np.int64)

    def _link_tile(self, tile: list[TileMember]) -> Iterator[tuple[int, int]]:
        signatures = np.frombuffer(
            b"".join(member.signature for member in tile), np.uint8
        ).reshape(len(tile), -1)
        components = np.array([member.component for member in tile])
        is_query = np.array([member.asks for member in tile])

        agreement = (signatures[is_query, None] == signatures[~is_query]).sum(axis=2)
        is_candidate = (agreement >= self.least_agreement) & (
            components[is_query, None] != components[~is_query]
        )
        if not is_candidate.any():
            return
        queries = np.flatnonzero(is_query)[is_candidate.any(axis=1)]
        targets = np.flatnonzero(~is_query)[is_candidate.any(axis=0)]
        shingle_sets = [
            [tile[idx].shingles for idx in indices] for indices in (queries, targets)
        ]
        for query, is_similar in zip(queries, self._alike(*shingle_sets)):
            matched_components = list(
                set(components[targets[is_similar]]) - {components[query]}
            )
            yield from (
                (components[query], component) for component in matched_components
            )
            components[np.isin(components, matched_components)] = components[query]

    def _alike(
        self, queries: list[np.ndarray], targets: list[np.ndarray]
    ) -> np.ndarray:
        """Check every query-target pair against the Jaccard threshold exactly, using the full shingle sets."""
        overlaps = count_shared_shingles(queries, targets)
        size_sums = np.add.outer(list(map(len, queries)), list(map(len, targets)))
        return 100 * overlaps >= self.percent * (size_sums - overlaps)


def count_shared_shingles(
    left_sets: list[np.ndarray], right_sets: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes between two lists of sorted shingle sets using a matrix product."""

    def union(sets: list[np.ndarray]) -> np.ndarray:
        shingles = np.sort(np.concatenate(sets))
        return shingles[arrays.is_run_start(shingles)]

    def encode_membership(sets: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
        return np.array(
            [
                row.take(row.searchsorted(shingles), mode="clip") == shingles
                for row in sets
            ],
            np.float32,
        )

    shared_shingles = np.intersect1d(
        union(left_sets), union(right_sets), assume_unique=True
    )
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for start in range(0, len(shared_shingles), SHINGLES_PER_PRODUCT):
        chunk = shared_shingles[start : start + SHINGLES_PER_PRODUCT]
        overlaps += (
            encode_membership(left_sets, chunk) @ encode_membership(right_sets, chunk).T
        ).astype(np.int64)
    return overlaps


def _iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[TileMember]:
    for batch in batches:
        fields = [batch[name].to_pylist() for name in TileMember._fields[:-1]]
        yield from map(
            TileMember,
            *fields,
            (shingles.values.to_numpy() for shingles in batch["shingles"]),
        )
