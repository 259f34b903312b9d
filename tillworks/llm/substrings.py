"""Substring deduplication with a prefix-partitioned suffix tree (based on Mansour et al., VLDB 2011).

The tree holds every word-aligned suffix of the corpus, truncated to the minimum duplicate length.
It is far too large for one machine, so it is built as independent subtrees:

1. A sampling pass estimates the distinct suffixes per prefix. Each prefix is extended until they fit in memory.
2. Each suffix is shuffled to the task that owns its prefix. The task builds the subtree in array form: the sorted
   leaves, and the depth at which each one diverges from its neighbour.
3. Leaves under the same full-depth internal node are occurrences of the same substring. All but the earliest are
   reported, and consecutive ones are merged into maximal duplicate spans per document.

Steps 2 and 3 run in waves of adjacent subtrees. Each wave materializes its duplicates and releases its shuffle
before the next begins, so executor disks hold only that wave's suffixes and losing an executor affects only that wave.

Including the words in each suffix would shuffle twenty times the corpus size. Instead, a suffix is encoded in 96
bits: a path with one 2-bit symbol per word, followed by a 56-bit fingerprint of the words that distinguishes leaves
with the same symbols. Two different passages collide only if all 96 bits match.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.frames import (
    broadcast_if_small,
    doc_id_or_max,
    stored,
    use_small_batches,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from tillworks.session import MAX_SHUFFLE_PARTITIONS, parallelism

SUFFIX_DTYPE = np.dtype(
    [
        ("path", "<u8"),
        ("tail", "<u4"),
        ("id", "<i8"),
        ("version", "<i4"),
        ("start", "<i4"),
    ]
)
SPAN_DTYPE = np.dtype(
    [("id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("length", "<i4")]
)

# A path stores the symbols in its high bits and the first part of the fingerprint in its low bits.
SYMBOL_BITS = 2
PREFIX_WORDS = 20
NON_PREFIX_BITS = 64 - SYMBOL_BITS * PREFIX_WORDS

# Approximate number of suffixes sampled (by fingerprint) per subtree to estimate its size.
WITNESSES = 1000

# Caps the size of the broadcast prefix list; beyond this limit the subtrees grow instead.
MAX_SUBTREES = 2**22

# Maximum number of blocks per chunk; with more, each would hold too few records to compress well.
MAX_FAN_OUT = 8192

CHUNK_BYTES = 4 * 2**20
BLOCK_SCHEMA = "part int, settled boolean, size int, block binary"
SPANS_TYPE = "array<struct<start: int, end: int>>"


class PartitionRouter(NamedTuple):
    """Assigns records to partitions: suffixes by subtree, and spans by document hash bucket.

    When there are too many partitions to address directly, adjacent ones share a block that is split after an
    intermediate (relay) shuffle.
    """

    bounds: Broadcast
    buckets: int
    parts_per_relay: int

    def parts(self, records: np.ndarray) -> np.ndarray:
        if records.dtype == SUFFIX_DTYPE:
            return np.searchsorted(self.bounds.value, records["path"], "right") - 1
        return arrays.mix64(
            (records["id"] + records["version"]).astype(np.uint64)
        ) % np.uint64(self.buckets)

    def within(self, subtrees: range, suffixes: np.ndarray) -> np.ndarray:
        bounds = self.bounds.value
        in_range = suffixes["path"] >= bounds[subtrees.start]
        if subtrees.stop < len(bounds):
            in_range &= suffixes["path"] < bounds[subtrees.stop]
        return suffixes.compress(in_range)

    def blocks(self, records: np.ndarray) -> pa.RecordBatch:
        return _encode_blocks(records, self.parts(records) // self.parts_per_relay)


def remove_duplicate_substrings(
    documents: DataFrame,
    min_words: int = 20,
    subtree_suffixes: int = 1_000_000,
    waves: int = 2,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs under a smaller id or earlier in the same document.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the input,
    not on the text left after removal. Returns the deduplicated ``text``, the original ``n_words``, ``n_removed``,
    and ``removed_spans`` (zero-based word offsets, end exclusive). Words are removed with their trailing whitespace.
    More ``waves`` reduce scratch disk usage at the cost of one extra scan each; the result is the same.

    Null text stays null and has no words. Identical rows are not deduplicated against each other. Different texts
    with the same id are ordered by hash, and null ids sort last. Memory usage grows linearly with text length.
    Empty input gives empty output. Other columns are preserved unless a result column overwrites them.
    """
    if min(min_words, subtree_suffixes, waves) < 1:
        raise ValueError(
            "A repeat has at least one word, a subtree one suffix, and a search one wave."
        )
    use_small_batches(documents)
    # A version would add to the size of every suffix, so it is left at zero if the ids are unique.
    ids_unique = (
        documents.groupBy(doc_id_or_max()).count().filter("count > 1").isEmpty()
    )
    key = struct(
        doc_id_or_max().alias("id"),
        (lit(0) if ids_unique else F.hash(text_or_empty())).alias("version"),
    )
    texts = documents.select(key.alias("key"), text_or_empty().alias("text")).select(
        "key.*", "text"
    )

    spans = stored(find_duplicate_spans(texts, min_words, subtree_suffixes, waves))
    joined_df = join_document_results(
        documents, broadcast_if_small(spans, F.size("removed_spans")), key
    )
    joined_df = joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_TYPE))
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    return with_struct_fields(
        joined_df, remove_spans_udf(col("text").cast("string"), "removed_spans")
    )


def find_duplicate_spans(
    texts: DataFrame, depth: int, subtree_suffixes: int, waves: int
) -> DataFrame:
    """Return ``removed_spans`` per ``document`` with duplicates, given rows of ``id``, ``version`` and ``text``."""
    spark = texts.sparkSession
    one_in = max(1, subtree_suffixes // WITNESSES)
    sampled_paths = texts.mapInArrow(
        partial(_sample_suffix_paths, depth=depth, one_in=one_in), "path bigint"
    )
    sampled_paths = stored(sampled_paths.groupBy("path").count())
    n_distinct, n_total = sampled_paths.agg(
        F.count("*"), coalesce(F.sum("count"), lit(0))
    ).first()

    def estimate_partitions(count: int) -> int:
        return min(
            max(math.ceil(count * one_in / subtree_suffixes), parallelism(spark)),
            MAX_SUBTREES,
        )

    capacity = max(1, math.ceil(n_distinct / estimate_partitions(n_distinct)))
    buckets = estimate_partitions(n_total)
    bounds = _partition_boundaries(
        split_prefixes(sampled_paths, capacity, n_distinct), capacity
    )
    routes = PartitionRouter(
        spark.sparkContext.broadcast(bounds),
        buckets,
        math.ceil(max(len(bounds), buckets) / MAX_FAN_OUT),
    )

    def search_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_subtree_duplicates(batches, depth, routes, subtree_suffixes)

    def route_blocks(blocks: DataFrame, kind: np.dtype) -> DataFrame:
        if routes.parts_per_relay == 1:
            return blocks
        salt = pmod(xxhash64("block"), lit(routes.parts_per_relay))
        relay_df = blocks.repartition(
            min(buckets, MAX_SHUFFLE_PARTITIONS), "part", salt
        ).sortWithinPartitions("part")
        return relay_df.mapInArrow(
            partial(
                _repartition_blocks, kind=kind, routes=routes, capacity=subtree_suffixes
            ),
            BLOCK_SCHEMA,
        )

    def search_wave(wave: range) -> DataFrame:
        blocks = texts.mapInArrow(
            partial(_partition_suffixes, depth=depth, routes=routes, wave=wave),
            BLOCK_SCHEMA,
        )
        subtrees = route_blocks(blocks, SUFFIX_DTYPE).repartitionById(
            min(len(wave), MAX_SHUFFLE_PARTITIONS), "part"
        )
        return stored(
            subtrees.groupBy("part").applyInArrow(search_subtree, BLOCK_SCHEMA)
        )

    wave_bounds = sorted({len(bounds) * i // waves for i in range(waves + 1)})
    duplicates = route_blocks(
        reduce(
            DataFrame.union,
            [search_wave(range(*pair)) for pair in pairwise(wave_bounds)],
        ),
        SPAN_DTYPE,
    )
    spans = duplicates.groupBy("part").applyInArrow(
        _group_spans_by_document, f"id bigint, version int, removed_spans {SPANS_TYPE}"
    )
    return spans.select(struct("id", "version").alias("document"), "removed_spans")


def split_prefixes(
    paths: DataFrame, capacity: int, n_paths: int
) -> list[tuple[int, int, int]]:
    """Find prefixes that each cover at most ``capacity`` of the ``n_paths`` distinct paths.

    Returns (first path, prefix length, path count) tuples. Only prefixes over capacity are extended by another
    symbol, so the most frequent ones end up longest.
    """
    prefixes = []
    min_length = max(1, math.ceil(math.log2(max(n_paths / capacity, 1)) / SYMBOL_BITS))
    for length in range(min_length, 64 // SYMBOL_BITS + 1):
        shift = 64 - SYMBOL_BITS * length
        paths = paths.select("path", shiftrightunsigned("path", shift).alias("prefix"))
        sizes = paths.groupBy("prefix").count()
        within_capacity = sizes.filter(col("count") <= capacity).toArrow().to_pydict()
        prefixes += [
            ((prefix << shift) % 2**64, length, size)
            for prefix, size in zip(*within_capacity.values())
        ]
        n_paths -= sum(within_capacity["count"])
        if not n_paths:
            break
        paths = stored(
            paths.join(
                broadcast(sizes.filter(col("count") > capacity)), "prefix", "left_semi"
            )
        )
    return sorted(prefixes)


def _partition_boundaries(
    prefixes: list[tuple[int, int, int]], capacity: int
) -> np.ndarray:
    """Return the lower bound of each partition, coalescing adjacent small subtrees."""
    bounds, partition_size = [0], 0
    for first_path, _, size in prefixes:
        if partition_size + size > capacity:
            bounds.append(first_path)
            partition_size = 0
        partition_size += size
    return np.array(bounds, np.uint64)


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[np.ndarray]:
    """Yield each chunk's suffixes of at least ``depth`` words, in text order."""
    for batch in batches:
        for rows in arrays.chunk_slices(batch["text"], CHUNK_BYTES):
            hashes, offsets = arrays.word_hashes(batch["text"][rows])
            counts = np.maximum(np.diff(offsets) - depth + 1, 0)
            positions = arrays.concat_ranges(offsets[:-1], counts)
            fingerprints = arrays.window_hashes(hashes, depth)[positions]
            suffixes = np.empty(len(positions), SUFFIX_DTYPE)
            suffixes["path"] = _encode_paths(hashes, depth)[
                positions
            ] | fingerprints >> np.uint64(64 - NON_PREFIX_BITS)
            suffixes["tail"] = fingerprints
            suffixes["start"] = positions - np.repeat(offsets[:-1], counts)
            for name in ("id", "version"):
                suffixes[name] = np.repeat(batch[name][rows].to_numpy(), counts)
            yield suffixes


def _encode_paths(word_hashes: np.ndarray, depth: int) -> np.ndarray:
    """Pack the symbols of the words starting at each position into the high bits of a path."""
    paths = word_hashes >> np.uint64(64 - SYMBOL_BITS)
    length = 1
    target_length = min(depth, PREFIX_WORDS)
    while length < target_length:
        step = min(length, target_length - length)
        paths = paths[:-step] << np.uint64(SYMBOL_BITS * step) | paths[step:]
        length += step
    return paths << np.uint64(64 - SYMBOL_BITS * target_length)


def _sample_suffix_paths(
    batches: Iterator[pa.RecordBatch], depth: int, one_in: int
) -> Iterator[pa.RecordBatch]:
    for suffixes in _iter_suffixes(batches, depth):
        yield pa.record_batch(
            {"path": suffixes["path"][suffixes["tail"] % one_in == 0].view(np.int64)}
        )


def _partition_suffixes(
    batches: Iterator[pa.RecordBatch], depth: int, routes: PartitionRouter, wave: range
) -> Iterator[pa.RecordBatch]:
    """Partition a wave's suffixes by subtree, deduplicating map-side so a hot key is shuffled once per chunk."""
    for suffixes in _iter_suffixes(batches, depth):
        yield from map(
            routes.blocks, _deduplicate_suffixes(routes.within(wave, suffixes), depth)
        )


def _repartition_blocks(
    batches: Iterator[pa.RecordBatch],
    kind: np.dtype,
    routes: PartitionRouter,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup records of dtype ``kind`` by final partition, about ``capacity`` at a time. Others pass through."""
    buffer, n_buffered = [np.empty(0, kind)], 0

    def encode_buffer() -> pa.RecordBatch:
        records = np.concatenate(buffer)
        return _encode_blocks(records, routes.parts(records))

    for batch in batches:
        matches_kind = pc.equal(batch["settled"], kind == SPAN_DTYPE)
        yield batch.filter(pc.invert(matches_kind))
        for decoded in _decode_blocks(batch.filter(matches_kind), kind):
            if n_buffered >= capacity:
                yield encode_buffer()
                buffer, n_buffered = [], 0
            buffer.append(decoded)
            n_buffered += len(decoded)
    yield encode_buffer()


def _find_subtree_duplicates(
    batches: Iterator[pa.RecordBatch],
    depth: int,
    routes: PartitionRouter,
    capacity: int,
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in one subtree, deduplicating incrementally so memory scales with its distinct suffixes."""
    leaves, n_added = [np.empty(0, SUFFIX_DTYPE)], 0
    for batch in batches:
        yield batch.filter(batch["settled"])
        for suffixes in _decode_blocks(
            batch.filter(pc.invert(batch["settled"])), SUFFIX_DTYPE
        ):
            if n_added > 1.5 * capacity:
                earliest, duplicates = _deduplicate_suffixes(
                    np.concatenate(leaves), depth
                )
                leaves, n_added = [earliest], 0
                yield routes.blocks(duplicates)
            leaves.append(suffixes)
            n_added += len(suffixes)
    yield routes.blocks(_deduplicate_suffixes(np.concatenate(leaves), depth)[1])


def _deduplicate_suffixes(
    suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence of each distinct suffix and the spans covered by later occurrences."""
    paths = np.ascontiguousarray(suffixes["path"])
    leaves = np.argsort(paths)
    # Adjacent leaves diverge at their first differing symbol. If there is none, they share a full-depth node.
    is_node_start = arrays.is_run_start(paths[leaves] >> np.uint64(NON_PREFIX_BITS))
    leaves = leaves[~(is_node_start & np.roll(is_node_start, -1))]

    candidates = suffixes.take(leaves)
    order = np.lexsort([candidates[name] for name in reversed(SUFFIX_DTYPE.names)])
    leaves, candidates = leaves[order], candidates.take(order)
    is_first = arrays.is_run_start(candidates["path"], candidates["tail"])
    duplicates = candidates[
        ~is_first
        & arrays.is_run_start(
            candidates["id"], candidates["version"], candidates["start"]
        )
    ]

    spans = np.empty(len(duplicates), SPAN_DTYPE)
    spans["length"] = depth
    for name in ("id", "version", "start"):
        spans[name] = duplicates[name]
    return suffixes.take(
        np.delete(np.arange(len(suffixes)), leaves[~is_first])
    ), _merge_spans(spans)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Sort spans and merge those that are adjacent or overlapping within a document."""
    spans = spans.take(np.lexsort([spans["start"], spans["version"], spans["id"]]))
    # Offset each document into a disjoint range so a single running maximum works across all documents.
    starts = (
        np.cumsum(arrays.is_run_start(spans["id"], spans["version"])) << 32
    ) + spans["start"]
    max_ends = np.maximum.accumulate(starts + spans["length"])
    is_span_start = starts > np.concatenate([[-1], max_ends])[:-1]
    merged = spans[is_span_start]
    merged["length"] = max_ends[np.roll(is_span_start, -1)] - starts[is_span_start]
    return merged


def _encode_blocks(records: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Encode one compressed row per partition. Delta encoding and byte shuffling keep the positions compact."""
    order = np.argsort(
        parts.astype(np.min_scalar_type(parts.max(initial=0))), kind="stable"
    )
    records, parts = records.take(order), parts[order]
    group_starts = np.flatnonzero(arrays.is_run_start(parts))
    groups = np.split(records, group_starts)[1:]
    blocks = []
    for group in groups:
        for name in ("id", "start"):
            group[name][1:] = np.diff(group[name])
        planes = group.view(np.uint8).reshape(len(group), -1).T
        blocks.append(pa.compress(planes.tobytes(), "zstd", asbytes=True))
    return pa.record_batch(
        {
            "part": pa.array(parts[group_starts], pa.int32()),
            "settled": pa.array(
                [records.dtype == SPAN_DTYPE] * len(groups), pa.bool_()
            ),
            "size": pa.array(map(len, groups), pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _decode_blocks(
    blocks: pa.RecordBatch | pa.Table, kind: np.dtype
) -> Iterator[np.ndarray]:
    for size, block in zip(blocks["size"].to_pylist(), blocks["block"]):
        planes = np.frombuffer(
            pa.decompress(block.as_buffer(), size * kind.itemsize, "zstd"), np.uint8
        )
        records = planes.reshape(-1, size).T.flatten().view(kind)
        for name in ("id", "start"):
            records[name] = np.cumsum(records[name])
        yield records


def _group_spans_by_document(blocks: pa.Table) -> pa.Table:
    spans = _merge_spans(np.concatenate(list(_decode_blocks(blocks, SPAN_DTYPE))))
    doc_starts = np.flatnonzero(arrays.is_run_start(spans["id"], spans["version"]))
    bounds = pa.StructArray.from_arrays(
        [spans["start"], spans["start"] + spans["length"]], ["start", "end"]
    )
    span_lists = pa.ListArray.from_arrays(np.append(doc_starts, len(spans)), bounds)
    return pa.table(
        {
            "id": spans["id"][doc_starts],
            "version": spans["version"][doc_starts],
            "removed_spans": span_lists,
        }
    )


def _remove_spans(texts: pa.Array, removed_spans: pa.Array) -> pa.Array:
    cleaned_chunks, n_words, n_removed = [], [], []
    for rows in arrays.chunk_slices(texts):
        data, offsets = arrays.flatten_bytes(texts[rows].fill_null(""))
        starts, _ = arrays.find_runs(~arrays.is_space(data), offsets)
        word_offsets = np.searchsorted(starts, offsets)
        chunk = texts[rows].cast(pa.binary()).to_pylist()
        for row, spans in enumerate(removed_spans[rows].to_pylist()):
            n_removed.append(sum(span["end"] - span["start"] for span in spans))
            if spans:
                byte_pos = (
                    np.append(
                        starts[word_offsets[row] : word_offsets[row + 1]],
                        offsets[row + 1],
                    )
                    - offsets[row]
                )
                bounds = [
                    0,
                    *(
                        byte_pos[span[field]]
                        for span in spans
                        for field in ("start", "end")
                    ),
                    byte_pos[-1],
                ]
                chunk[row] = b"".join(
                    chunk[row][start:end]
                    for start, end in zip(bounds[::2], bounds[1::2])
                )
        cleaned_chunks.append(pa.array(chunk, pa.binary()).view(pa.string()))
        n_words += np.diff(word_offsets).tolist()
    columns = [
        pa.concat_arrays(cleaned_chunks),
        pa.array(n_words, pa.int64()),
        pa.array(n_removed, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
