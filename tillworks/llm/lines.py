"""Cross-document line deduplication using a sharded minimal perfect hash index.

Each line is identified by a 128-bit hash. Distinct hashes are counted across the corpus and partitioned into shards.
Each shard is a minimal perfect hash into three arrays: the fingerprint, the document count, and the id of the
document that retains the line. Lines unique to one document need no entry: their probes fail the fingerprint check.

Line text is never compared across documents. A small index is broadcast and probed locally in each task. A larger
index stays distributed, and only the line hashes are shuffled to its shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillworks.llm import arrays
from tillworks.llm.frames import (
    document_key,
    join_lookup,
    doc_id_or_max,
    stored,
    use_small_batches,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from tillworks.llm.perfect_hash import PerfectHash

SHARD_LINES = 100_000
PROBES_PER_TASK = 2_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Counts are stored in one byte and saturate at this value.
MAX_COUNT = 255

CHUNK_BYTES = 16 * 2**20
SHARD_SCHEMA = "shard int, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, keepers binary"
RESULT_SCHEMA = "text string, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class Shard:
    """One row of the index, deserialized for probing."""

    slot_of: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def read(cls, row: dict) -> "Shard":
        dtypes = {"fingerprints": "<u8", "counts": "u1", "keepers": "<i8"}
        columns = {
            name: np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()
        }
        return cls(PerfectHash(row["level_sizes"], row["bits"]), **columns)

    def drops(
        self, hashes: np.ndarray, ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop, given each line's hash and document id."""
        slots = self.slot_of.slots(hashes)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != ids)
        )


def remove_shared_lines(
    documents: DataFrame,
    min_documents: int = 3,
    min_chars: int = 20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents from all but the one with the largest id.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. Normalized lines
    shorter than ``min_chars`` characters are always kept. Returns the rows with the remaining lines as ``text``,
    the original line count as ``n_lines``, and ``n_dropped``.

    A null text stays null and, like an empty one, counts as one line. Documents are counted by distinct id, so
    duplicate rows count once, and a null id is treated as the largest. Memory use is proportional to text length.
    Empty input gives empty output. Other columns are preserved unless a result column overwrites them.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must lie between 2 and {MAX_COUNT}.")
    use_small_batches(documents)
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    schema = f"document {texts.schema['document'].dataType.simpleString()}, route bigint, fingerprint bigint"
    hashes = stored(texts.mapInArrow(partial(_hash_lines, min_chars=min_chars), schema))
    index = build_index(hashes)

    shard_bytes = sum(
        length(name) for name in ("bits", "fingerprints", "counts", "keepers")
    )
    if (index.agg(F.sum(shard_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return _probe_broadcast_index(documents, index, min_documents, min_chars)
    return _probe_sharded_index(documents, hashes, index, min_documents, min_chars)


def build_index(hashes: DataFrame) -> DataFrame:
    """Materialize one row per shard, with the total in ``shards``. Partial aggregation avoids skew from hot lines."""
    line_docs = hashes.select("route", "fingerprint", "document.id").distinct()
    doc_counts = line_docs.groupBy("route", "fingerprint").agg(
        count("*").alias("count"), F.max("id").alias("keeper")
    )
    shared = stored(doc_counts.filter("count > 1"))
    n_shards = max(math.ceil(shared.count() / SHARD_LINES), 1)
    index = (
        shared.withColumn("shard", _shard_id(n_shards))
        .groupBy("shard")
        .applyInArrow(_build_shard, SHARD_SCHEMA)
    )
    return stored(index.withColumn("shards", lit(n_shards)))


def _shard_id(n_shards: int) -> Column:
    return pmod("route", lit(n_shards)).cast("int")


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _extract_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    slot_order = np.argsort(perfect_hash.slots(hashes))
    row = {
        "level_sizes": perfect_hash.level_sizes,
        "bits": perfect_hash.bits,
        "fingerprints": hashes[slot_order, 1].tobytes(),
        "counts": np.minimum(lines["count"].to_numpy()[slot_order], MAX_COUNT)
        .astype(np.uint8)
        .tobytes(),
        "keepers": lines["keeper"].to_numpy()[slot_order].tobytes(),
    }
    return pa.Table.from_pylist([row]).add_column(0, "shard", lines["shard"][:1])


def _probe_broadcast_index(
    documents: DataFrame, index: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    index_bc = documents.sparkSession.sparkContext.broadcast(
        index.toArrow().to_pylist()
    )

    @arrow_udf(RESULT_SCHEMA)
    def deduplicate_lines(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shards = {row["shard"]: Shard.read(row) for row in index_bc.value}
        n_shards = index_bc.value[0]["shards"] if shards else 1

        def should_drop(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
            drop_mask = np.zeros(len(hashes), bool)
            shard_ids = hashes[:, 0].view(np.int64) % n_shards
            for shard_id in shards.keys() & set(shard_ids.tolist()):
                indices = np.flatnonzero(shard_ids == shard_id)
                drop_mask[indices] = shards[shard_id].drops(
                    hashes[indices], ids[indices], min_documents
                )
            return drop_mask

        for texts, ids in batches:
            yield _drop_lines(texts, ids.to_numpy(), should_drop, min_chars)

    return with_struct_fields(
        documents, deduplicate_lines(col("text").cast("string"), doc_id_or_max())
    )


def _probe_sharded_index(
    documents: DataFrame,
    hashes: DataFrame,
    index: DataFrame,
    min_documents: int,
    min_chars: int,
) -> DataFrame:
    """Probe the distributed index, salting probes and replicating shards by load to avoid skew from hot lines."""
    probes = hashes.withColumn("shard", _shard_id(index.first()["shards"]))
    salt_counts = stored(
        probes.groupBy("shard").agg(ceil(count("*") / PROBES_PER_TASK).alias("ways"))
    )
    probes = join_lookup(probes, salt_counts, "shard", "document").withColumn(
        "way", pmod(xxhash64("document"), "ways")
    )
    replicas = index.join(salt_counts, "shard").withColumn(
        "way", explode(sequence(lit(0), col("ways") - 1))
    )

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        line_keys = shard_probes.select(["document", "fingerprint"])
        if not len(shard) or not len(shard_probes):
            return line_keys[:0]
        ids = shard_probes["document"].combine_chunks().field("id").to_numpy()
        return line_keys.filter(
            Shard.read(shard.to_pylist()[0]).drops(
                _extract_hashes(shard_probes), ids, min_documents
            )
        )

    @arrow_udf(RESULT_SCHEMA)
    def deduplicate_lines(texts: pa.Array, fingerprints_to_drop: pa.Array) -> pa.Array:
        drop_sets = [
            set(fingerprints or ()) for fingerprints in fingerprints_to_drop.to_pylist()
        ]

        def should_drop(lines: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    fp in drop_sets[idx]
                    for fp, idx in zip(lines[:, 1].view(np.int64), row_indices)
                ],
                bool,
            )

        return _drop_lines(texts, np.arange(len(texts)), should_drop, min_chars)

    cogrouped = probes.groupBy("shard", "way").cogroup(
        stored(replicas).groupBy("shard", "way")
    )
    duplicates = cogrouped.applyInArrow(
        probe_shard, hashes.select("document", "fingerprint").schema
    )
    # Stage the fingerprints to drop in the n_dropped result column, which the UDF output then overwrites.
    joined = join_document_results(
        documents,
        duplicates.groupBy("document").agg(
            collect_set("fingerprint").alias("n_dropped")
        ),
    )
    return with_struct_fields(
        joined, deduplicate_lines(col("text").cast("string"), "n_dropped")
    )


def _extract_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack(
        [lines["route"].to_numpy(), lines["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _split_and_hash(
    texts: pa.Array, min_chars: int
) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Return each text's lines, a flat mask of the lines that meet ``min_chars``, and the hashes of those lines."""
    doc_lines = [
        (text or b"").split(b"\n") for text in texts.cast(pa.binary()).to_pylist()
    ]
    keys = (line.strip().lower() for lines in doc_lines for line in lines)
    digests = [
        (
            xxhash.xxh3_128_digest(key)
            if len(key) >= 4 * min_chars
            or len(key.decode(errors="replace")) >= min_chars
            else b""
        )
        for key in keys
    ]
    return (
        doc_lines,
        np.array(list(map(bool, digests))),
        np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2),
    )


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_slices(batch["text"], CHUNK_BYTES):
            doc_lines, is_hashed, hashes = _split_and_hash(
                batch["text"][chunk], min_chars
            )
            row_indices = arrays.offsets_to_row_indices(
                arrays.lengths_to_offsets(list(map(len, doc_lines)))
            )[is_hashed]
            route, fingerprint = hashes.view(np.int64).T
            yield pa.record_batch(
                {
                    "document": batch["document"][chunk].take(row_indices),
                    "route": route,
                    "fingerprint": fingerprint,
                }
            )


def _drop_lines(
    texts: pa.Array,
    text_ids: np.ndarray,
    should_drop: Callable[[np.ndarray, np.ndarray], np.ndarray],
    min_chars: int,
) -> pa.Array:
    """Remove the lines flagged by ``should_drop``, which receives the line hashes and each line's text id."""
    text_chunks, n_lines, n_dropped = [], [], []
    for chunk in arrays.chunk_slices(texts, CHUNK_BYTES):
        doc_lines, is_hashed, hashes = _split_and_hash(texts[chunk], min_chars)
        offsets = arrays.lengths_to_offsets(list(map(len, doc_lines)))
        keep_mask = np.ones(len(is_hashed), bool)
        keep_mask[is_hashed] = ~should_drop(
            hashes, text_ids[chunk][arrays.offsets_to_row_indices(offsets)[is_hashed]]
        )
        cleaned = [
            b"\n".join(compress(lines, keep_mask[start : start + len(lines)]))
            for lines, start in zip(doc_lines, offsets)
        ]
        null_mask = texts[chunk].is_null().to_numpy(zero_copy_only=False)
        text_chunks.append(
            pa.array(cleaned, pa.binary(), mask=null_mask).view(pa.string())
        )
        n_lines.append(np.diff(offsets))
        n_dropped.append(np.add.reduceat(~keep_mask, offsets[:-1], dtype=np.int64))
    columns = [
        pa.concat_arrays(text_chunks),
        np.concatenate(n_lines),
        np.concatenate(n_dropped),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
