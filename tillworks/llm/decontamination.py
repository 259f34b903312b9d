"""Benchmark contamination detection with spaced seeds (Ma et al., 2002), using only built-in Spark functions.

A seed is a hash of the words selected by a mask, which skips some positions. If two word windows differ in only a
few positions, some mask can be aligned to skip every mismatch, so the windows share a seed. The seeds at every
corpus position are joined with the benchmark seeds, and the windows around each hit are then verified word by
word.

The full set of corpus seeds is never shuffled: a small benchmark is broadcast, and for a large one the corpus
seeds are prefiltered with a Bloom filter of the benchmark seeds.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import with_pushdown_barrier, alias_columns
from tillworks.llm.frames import (
    broadcast_if_small,
    document_key,
    let,
    ascending_sequence,
    stored,
    text_or_empty,
    join_document_results,
)
from tillworks.operators.grouping import apply_bloom_filter, salted_left_join

WORD = r"[\p{L}\p{N}]+"
MAX_BROADCAST_SEEDS = 250_000
SEGMENT_WORDS = 256


def _hashed_positions(mask: str) -> list[int]:
    return [pos for pos, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for matching ``window`` consecutive words with at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed position and ``-`` a skipped one. Masks that could miss a match are rejected.
    """

    masks: tuple[str, ...] = ("###-#-##", "##--####")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        alignments = [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        position_sets = [
            {shift + pos for pos in _hashed_positions(mask)}
            for mask, shift in alignments
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(mismatches) for positions in position_sets):
                raise ValueError(
                    f"No mask fits a window with substitutions at {mismatches}."
                )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated``, ``n_leaked_words`` (words in matching windows) and ``leaked_item`` (smallest matched id).

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters and digits. Items
    shorter than a window must match exactly and in full. Items shorter than every mask are too short to indicate
    contamination and are ignored.

    Null and empty texts never match on either side, and long texts are not truncated. Duplicate rows get the same
    result, and duplicate items count once. An empty benchmark flags nothing, and empty input produces empty output.
    Other columns are passed through unless an output column overwrites them.
    """
    flagged = join_document_results(
        documents, broadcast_if_small(_summarize_overlaps(documents, benchmark, seeds))
    )
    leaked_words = coalesce("n_leaked_words", lit(0))
    return flagged.withColumns(
        {"contaminated": leaked_words > 0, "n_leaked_words": leaked_words}
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    contaminated = broadcast_if_small(_summarize_overlaps(documents, benchmark, seeds))
    keyed = documents.select(document_key().alias("document"), struct("*").alias("row"))
    return keyed.join(contaminated, "document", "left_anti").select("row.*")


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return matching windows: ``document``, 0-based word offsets ``start`` and ``end``, and smallest ``item_id``."""
    index = _explode_seeds(
        benchmark.select("item_id", "text"), seeds
    ).withColumnsRenamed({"lead": "skip", "around": "item"})
    index = stored(
        index.groupBy("seed", "skip", "item").agg(F.min("item_id").alias("item_id"))
    )
    probes = _explode_seeds(
        documents.select(
            with_pushdown_barrier(document_key()).alias("document"), "text"
        ),
        seeds,
    )
    if (count := index.count()) <= MAX_BROADCAST_SEEDS:
        hits = probes.join(broadcast(index), "seed")
    else:
        hits = salted_left_join(
            stored(apply_bloom_filter(probes, index, ["seed"], count)),
            index,
            "seed",
            "document",
        )

    # Align the item with the document at each seed hit and compare every window around the hit.
    size = least(F.size("item"), lit(seeds.window))
    windows = hits.withColumn(
        "in_item", explode(ascending_sequence(0, array_size("item") - size))
    )
    shift = col("in_item") - col("skip")
    offset = col("lead") + shift
    start = col("place") + shift
    word_matches = [
        get("around", offset + i) == get("item", col("in_item") + i)
        for i in range(seeds.window)
    ]
    mismatches = size - sum(when(is_match, 1).otherwise(0) for is_match in word_matches)
    max_mismatches = when(size == seeds.window, seeds.substitutions).otherwise(0)
    matches = windows.filter(
        (offset >= 0)
        & (offset + size <= F.size("around"))
        & (mismatches <= max_mismatches)
    )
    return matches.groupBy(
        "document", *alias_columns(start=start, end=start + size)
    ).agg(F.min("item_id").alias("item_id"))


def _summarize_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    overlaps = find_overlaps(documents, benchmark, seeds)
    matched_positions = flatten(collect_list(sequence("start", col("end") - 1)))
    leaked_words = (
        F.size(array_distinct(matched_positions)).cast("bigint").alias("n_leaked_words")
    )
    return stored(
        overlaps.groupBy("document").agg(
            leaked_words, F.min("item_id").alias("leaked_item")
        )
    )


def _explode_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Explode ``text`` into one ``seed`` per mask and position (``place``), with its context words (``around``).

    The context covers every window that could contain the mask, and ``lead`` is the number of context words before
    the position. Texts are first split into overlapping segments to bound row size regardless of text length.
    """
    min_mask_len = min(map(len, seeds.masks))
    max_lead = lit(seeds.window - min_mask_len)

    def split_into_segments(words: Column) -> Column:
        def build_segment(start: Column) -> Column:
            margin = least(start, max_lead)
            segment_words = F.slice(
                words, start - margin + 1, margin + SEGMENT_WORDS + seeds.window - 1
            )
            return struct(
                *alias_columns(
                    origin=start - margin, margin=margin, words=segment_words
                )
            )

        return transform(
            sequence(lit(0), F.size(words), lit(SEGMENT_WORDS)), build_segment
        )

    def compute_seed(mask: str) -> Column:
        mask_bits = sum(1 << i for i in _hashed_positions(mask))
        return xxhash64(
            lit(mask_bits), *[get("words", offset + i) for i in _hashed_positions(mask)]
        )

    other_cols = texts.drop("text").columns
    hashes = transform(
        regexp_extract_all(lower(text_or_empty()), lit(WORD), 0),
        lambda word: xxhash64(word),
    )
    segments = texts.select(*other_cols, inline(let(hashes, split_into_segments)))
    steps = ascending_sequence(
        0, least(F.size("words") - col("margin") - min_mask_len, lit(SEGMENT_WORDS - 1))
    )
    offset = col("margin") + col("step")
    exploded = segments.withColumn("step", explode(steps))
    exploded = exploded.withColumn(
        "seed", explode(array(*map(compute_seed, seeds.masks)))
    )
    lead = least(offset, max_lead)
    context = F.slice("words", offset - lead + 1, lead + seeds.window)
    return exploded.select(
        *other_cols,
        "seed",
        *alias_columns(place=col("origin") + offset, lead=lead, around=context),
    )
