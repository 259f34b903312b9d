"""Packing of tokenized documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Documents are tokenized and packed in pools of a few thousand, within the task that reads them. A pool of that size
already fills its sequences almost completely, so no shuffle is needed and each text is read once.
"""

import heapq
import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from tillworks.llm import arrays
from tillworks.llm.encoders import Encoder, WordEncoder
from tillworks.llm.frames import stored, use_small_batches, text_or_empty

POOL_BYTES = 12 * 2**20
PIECES_PER_BATCH = 1024

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Window(NamedTuple):
    """A partially packed sequence: its token count and the indices of its pieces."""

    load: int
    pieces: tuple[int, ...]


class Piece(NamedTuple):
    """A contiguous token span from one document in a pool."""

    row: int
    start: int
    length: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``doc_id``, ``start`` and ``length`` in the document, its ``ids`` as little-endian
    32-bit integers, the document's total ``doc_tokens``, its ``sequence_id``, and its ``offset`` in that sequence.
    Sequence ids are unique but not consecutive, and depend on how the input is partitioned.

    ``tokenizer_file`` is a JSON file for the ``tokenizers`` library; a bare name is looked up in ``TOKENIZER_DIR``.
    Set ``by_word`` if the tokenizer drops whitespace: a worker then encodes each distinct word only once.

    A null or empty text yields only the end id, and a very long one spans many sequences. Every row is packed, even
    with a null or duplicate id. Pieces of equal length keep their order. Empty input returns no pieces, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")
    use_small_batches(documents)
    tokenizer_json = Path(
        os.environ.get("TOKENIZER_DIR", ""), tokenizer_file
    ).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    pack = partial(
        _pack_partition,
        shared=tokenizer_broadcast,
        end_id=end_id,
        capacity=capacity,
        by_word=by_word,
    )
    return documents.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(pack, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training rows: ``sequence_id``, ``length`` in tokens, and ``ids`` padded to capacity.

    The pieces are materialized first. A retried task may receive its rows in a different order and pack them
    differently, and a shuffle would then mix pieces from both attempts.
    """
    sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return (
        stored(pieces)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), padded.alias("ids"))
    )


def balance_windows(lengths: list[int], count: int) -> list[Window]:
    """Distribute pieces over at most ``count`` windows of nearly equal load.

    Each piece starts in its own partition, whose other windows are empty and left implicit. The two most imbalanced
    partitions are merged, pairing the fullest window of one with the emptiest of the other, until one remains.
    """
    partitions = [
        (-length, idx, length, [Window(length, (idx,))])
        for idx, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, idx, max_load, left), (_, _, right_max_load, right) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        smaller, merged = sorted((left, right), key=len)
        # The smaller partition's fullest windows pair with empty ones; the rest pair with the emptiest non-empty ones.
        least_loaded = [
            heapq.heappop(merged) for _ in range(len(merged) + len(smaller) - count)
        ]
        for window in sorted(smaller):
            if least_loaded:
                partner = least_loaded.pop()
                window = Window(
                    window.load + partner.load, window.pieces + partner.pieces
                )
            heapq.heappush(merged, window)
            max_load = max(max_load, right_max_load, window.load)
        imbalance = max_load - (merged[0].load if len(merged) == count else 0)
        heapq.heappush(partitions, (-imbalance, idx, max_load, merged))
    return partitions[0][3] if partitions else []


def fill_windows(doc_tokens: list[int], capacity: int) -> list[list[Piece]]:
    """Return the pieces of each sequence, given the token count of each document.

    Long documents first fill whole sequences. The remainders are balanced over the fewest windows that could hold
    them. While any window exceeds the capacity, the window count is increased and balancing is retried; the
    overflow of each such window is split off, so that there are small pieces to even out the next attempt.
    """
    full_sequences = [
        [Piece(row, start, capacity)]
        for row, length in enumerate(doc_tokens)
        for start in range(0, length - capacity + 1, capacity)
    ]
    pieces = [
        Piece(row, length - tail, tail)
        for row, length in enumerate(doc_tokens)
        if (tail := length % capacity)
    ]
    n_windows = math.ceil(sum(piece.length for piece in pieces) / capacity)
    while True:
        lengths = [piece.length for piece in pieces]
        windows = balance_windows(lengths, n_windows)
        overfull = [window for window in windows if window.load > capacity]
        if not overfull:
            return full_sequences + [
                sorted(pieces[idx] for idx in window.pieces) for window in windows
            ]
        n_windows += math.ceil(n_windows / capacity)
        for load, piece_indices in overfull:
            overflow = load - capacity
            if splittable := [idx for idx in piece_indices if lengths[idx] > overflow]:
                idx = min(splittable, key=lengths.__getitem__)
                row, start, length = pieces[idx]
                pieces[idx] = Piece(row, start, length - overflow)
                pieces.append(Piece(row, start + length - overflow, overflow))


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    end_id: int,
    capacity: int,
    by_word: bool,
) -> Iterator[pa.RecordBatch]:
    # Workers keep broadcast values across tasks, so the encoder and its word cache are reused too.
    if "encoder" not in shared.value:
        shared.value["encoder"] = (WordEncoder if by_word else Encoder)(
            shared.value["definition"]
        )
    next_sequence_id = TaskContext.get().partitionId() << 32
    end_bytes = end_id.to_bytes(4, "little")
    for pool in _rebatch_by_size(batches):
        ids = [
            encoded + end_bytes
            for chunk in shared.value["encoder"].encode(pool["text"])
            for encoded in chunk.to_pylist()
        ]
        windows = fill_windows([len(encoded) // 4 for encoded in ids], capacity)
        yield from _iter_piece_batches(pool["doc_id"], ids, windows, next_sequence_id)
        next_sequence_id += len(windows)
        del ids
        pa.default_memory_pool().release_unused()


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``POOL_BYTES``, regardless of Spark's batch boundaries."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = arrays.chunk_slices(combined["text"], POOL_BYTES)
        pending = [combined[last_slice]]
        yield from (combined[row_slice] for row_slice in full_slices)
    yield from pending


def _iter_piece_batches(
    doc_ids: pa.Array,
    ids: list[bytes],
    windows: list[list[Piece]],
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    pieces = list(chain.from_iterable(windows))
    rows, starts, lengths = np.array(pieces, np.int64).T
    window_offsets = arrays.lengths_to_offsets(list(map(len, windows)))
    token_offsets = arrays.lengths_to_offsets(lengths)
    window_indices = arrays.offsets_to_row_indices(window_offsets)
    metadata = pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": lengths,
            "doc_tokens": np.array(list(map(len, ids)))[rows] // 4,
            "sequence_id": first_sequence_id + window_indices,
            "offset": token_offsets[:-1]
            - token_offsets[window_offsets[window_indices]],
        }
    )
    for batch_start in range(0, len(pieces), PIECES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + PIECES_PER_BATCH)
        token_bytes = [
            ids[row][4 * start : 4 * (start + length)]
            for row, start, length in pieces[batch_slice]
        ]
        yield metadata[batch_slice].add_column(
            3, "ids", pa.array(token_bytes, pa.binary())
        )
