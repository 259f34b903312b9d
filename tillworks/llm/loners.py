"""Linear-time detection of shingle sets that cannot be near-duplicates of any set in another component."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import arrays

ENTRY_DTYPE = np.dtype([("shingle", "<i8"), ("component", "<i8"), ("node", "<i8")])
ENTRIES_PER_TASK = 1_000_000

# Sentinel component and node id for a shingle that is not exclusive to one component.
SHARED = -1

# Shingles in more sets than this are always treated as shared. This can only reduce pruning, and bounds hot keys.
MAX_HOLDERS = 16


def find_isolated_nodes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``node`` that shares less than ``percent`` of its shingles with all other components combined.

    ``shingle_sets`` must have the columns ``node``, ``component``, ``n_shingles`` and ``shingles``.
    """
    parts = max(
        math.ceil(
            (shingle_sets.agg(F.sum("n_shingles")).first()[0] or 0) / ENTRIES_PER_TASK
        ),
        1,
    )
    partitioned = shingle_sets.mapInArrow(
        partial(_partition_entries, parts=parts), "part bigint, entries binary"
    )
    exclusive_counts = partitioned.groupBy("part").applyInArrow(
        _count_exclusive_shingles, "node bigint, private bigint"
    )
    by_node = exclusive_counts.unionByName(
        shingle_sets.select("node", "n_shingles"), allowMissingColumns=True
    ).groupBy("node")
    is_isolated = 100 * (F.sum("n_shingles") - F.sum("private")) < percent * F.sum(
        "n_shingles"
    )
    return by_node.agg(is_isolated.alias("loner")).filter("loner")


def _partition_entries(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.slices_by_size(
            batch["n_shingles"].to_numpy(), ENTRIES_PER_TASK
        ):
            sets = batch[chunk]
            id_columns = [
                np.repeat(sets[name].to_numpy(), sets["n_shingles"])
                for name in ("component", "node")
            ]
            entries = _collapse_shared_shingles(
                np.rec.fromarrays(
                    [sets["shingles"].flatten().to_numpy(), *id_columns], ENTRY_DTYPE
                )
            )
            entries = entries[np.argsort(entries["shingle"] % parts)]
            partition_ids, counts = np.unique(
                entries["shingle"] % parts, return_counts=True
            )
            blocks = arrays.to_binary_array(
                np.frombuffer(entries, np.uint8),
                ENTRY_DTYPE.itemsize * arrays.lengths_to_offsets(counts),
            )
            yield pa.record_batch({"part": partition_ids, "entries": blocks})


def _count_exclusive_shingles(blocks: pa.Table) -> pa.Table:
    nodes = _collapse_shared_shingles(
        np.frombuffer(b"".join(blocks["entries"].to_pylist()), ENTRY_DTYPE)
    )["node"]
    nodes, counts = np.unique(nodes[nodes != SHARED], return_counts=True)
    return pa.table({"node": nodes, "private": counts})


def _collapse_shared_shingles(entries: np.ndarray) -> np.ndarray:
    """Keep entries for shingles exclusive to one component, and collapse each shared shingle to one sentinel entry."""
    entries = entries[np.argsort(entries["shingle"])]
    run_starts = np.flatnonzero(arrays.is_run_start(entries["shingle"]))
    run_lengths = np.diff(run_starts, append=len(entries))
    min_component, max_component = (
        op.reduceat(entries["component"], run_starts) for op in (np.minimum, np.maximum)
    )
    is_shared = (
        (min_component < max_component)
        | (min_component == SHARED)
        | (run_lengths > MAX_HOLDERS)
    )
    sentinels = entries[run_starts[is_shared]]
    sentinels["component"] = sentinels["node"] = SHARED
    return np.concatenate([entries[~np.repeat(is_shared, run_lengths)], sentinels])
