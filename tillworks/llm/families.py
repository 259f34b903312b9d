"""Pruning of near-duplicate candidates against large components, using one comparison per shingle set.

A family is a connected component, and its head is the root node that identifies it. A non-member's overlap with a
member is at most its overlap with the head plus the number of the member's shingles that are not in the head.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, size, when

from tillworks.llm.frames import (
    broadcast_if_small,
    join_lookup,
    stored,
    with_group_aggregates,
)


def prune_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Drop non-member candidates that cannot reach the Jaccard threshold with any member of the family.

    ``candidates`` is a materialized table with ``family``, ``node`` and the membership flag ``inside``; its other
    columns are preserved. ``shingle_sets`` has ``node``, ``n_shingles`` and ``shingles``.
    """
    heads = shingle_sets.select(
        col("node").alias("family"), col("shingles").alias("head")
    )
    heads = stored(
        heads.join(broadcast_if_small(candidates.select("family").distinct()), "family")
    )
    joined = join_lookup(
        shingle_sets.join(broadcast_if_small(candidates), "node"),
        heads,
        "family",
        "node",
        size("head"),
    )
    overlap = size(array_intersect("shingles", "head")).cast("bigint").alias("common")
    overlap_df = stored(joined.select(*candidates.columns, "n_shingles", overlap))

    # Two sets meet the threshold if (100 + threshold_pct) * overlap >= threshold_pct * the sum of their sizes.
    # Substituting the upper bound for the overlap separates this into a non-member term and a member term.
    score = (100 + threshold_pct) * col("common") - threshold_pct * col("n_shingles")
    min_score = (100 + threshold_pct) * col("common") - 100 * col("n_shingles")
    bounds_df = with_group_aggregates(
        overlap_df, "family", "node", needed=F.min(when(col("inside"), min_score))
    )
    return bounds_df.filter(col("inside") | (score >= col("needed"))).select(
        *candidates.columns
    )
