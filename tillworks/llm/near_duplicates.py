"""Near-duplicate document clustering with MinHash, LSH banding and connected components.

Documents with identical shingle sets collapse into one node, and nodes whose signatures match on a band share a
bucket. Candidate pairs are never materialized, and bucket sizes are not capped:

1. In small buckets, drop the members whose signature is not similar to any other member's. Full shingle sets are
   computed only for nodes that remain in at least one bucket.
2. Assign each bucket a pivot, its most central member. Buckets with the same pivot form a pivot group. Comparing
   every node in the group with the pivot connects a duplicate cluster of any size in linear time.
3. If a pivot group still spans several components, compare the nodes outside its largest component with all others,
   in tiles of bounded size. Oversized groups are first pruned of nodes that provably match nothing outside their
   component, such as texts that share only boilerplate.
4. If many nodes remain outside the largest component, handle the group's large components ("families") separately.
   A family is never compared with itself, only with the external nodes that a single comparison with its
   representative does not rule out.

Each comparison checks the signatures and then the full shingle sets, so there are no false-positive edges.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.llm.components import connected_components
from tillworks.llm.families import prune_candidates
from tillworks.llm.frames import (
    MAX_DOC_ID,
    broadcast_if_small,
    document_key,
    join_lookup,
    stored,
    unique_column_name,
    use_small_batches,
    text_or_empty,
    with_group_aggregates,
)
from tillworks.llm.loners import find_isolated_nodes
from tillworks.llm.minhash import SKETCH_SCHEMA, MinHash
from tillworks.session import parallelism

# Expected number of shingle sets on each side of a tile. A bucket or pivot group with more members is oversized.
TILE_SIDE = 128


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the ``document`` key for each row.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased; a text with too few words is a single
    shingle. The component id is the smallest id in the connected component, and that document is the one kept.

    A text that is null or has no words has no shingles and matches nothing. Duplicate rows get the same result.
    Null ids sort last, so the component id is null only if every id in the group is null. Memory use for a very
    long text is proportional to its length. Empty input returns no rows, and other columns are ignored.
    """
    use_small_batches(documents)
    texts = documents.select(
        "doc_id", document_key().alias("document"), text_or_empty().alias("text")
    )
    sketches = stored(
        _compute_sketches(texts, minhash, with_shingles=False).drop("shingles")
    )
    agg_exprs = alias_columns(
        document=F.min("document"),
        buckets=first("buckets"),
        signature=first("signature"),
    )
    distinct_sets = (
        sketches.filter("n_shingles > 0").groupBy("set_hash").agg(*agg_exprs)
    )
    nodes = stored(distinct_sets.withColumn("node", monotonically_increasing_id()))

    members = stored(_bucket_members(nodes, minhash))
    profiles = stored(
        _build_profiles(texts, nodes.join(members, "node", "left_semi"), minhash)
    )
    pivot_groups = stored(_pivot_groups(members))
    labels = connected_components(
        _find_edges(_pivot_tiles(pivot_groups), profiles, minhash)
    )
    unresolved = _drop_isolated_nodes(
        _unresolved_members(_with_component(pivot_groups, labels)),
        profiles,
        minhash.percent,
    )
    extra_edges = stored(
        _find_edges(
            _cross_component_tiles(unresolved, profiles, minhash.percent),
            profiles,
            minhash,
        )
    )
    if not extra_edges.isEmpty():
        labels = connected_components(extra_edges.union(labels))

    groups = join_lookup(
        sketches,
        stored(_representative_ids(sketches, nodes, labels)),
        "set_hash",
        "document",
    )
    canonical = coalesce("first", "document")
    return groups.select(
        "doc_id",
        "n_shingles",
        when(canonical["id"] == MAX_DOC_ID, col("doc_id"))
        .otherwise(canonical["id"])
        .alias("component_id"),
        (canonical == col("document")).alias("kept"),
        "document",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per ``group_near_duplicates`` group. Also deduplicates identical rows."""
    key_col = unique_column_name(documents, "document")
    key_counts = (
        group_near_duplicates(documents, minhash)
        .groupBy(col("document").alias(key_col), "kept")
        .count()
    )
    duplicates = stored(key_counts.filter("NOT kept OR count > 1"))
    keyed = documents.withColumn(key_col, document_key())
    unique_rows = keyed.join(
        broadcast_if_small(duplicates.select(key_col)), key_col, "left_anti"
    )
    repeated_rows = keyed.join(
        broadcast_if_small(duplicates.filter("kept").select(key_col)),
        key_col,
        "left_semi",
    )
    return unique_rows.union(repeated_rows.dropDuplicates([key_col])).drop(key_col)


def _compute_sketches(
    texts: DataFrame, minhash: MinHash, with_shingles: bool
) -> DataFrame:
    schema = f"{texts.drop('text').schema.toNullable().toDDL()}, {SKETCH_SCHEMA}"
    return texts.mapInArrow(
        partial(minhash.sketch, with_shingles=with_shingles), schema
    )


def _bucket_members(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return all members of oversized buckets, plus small-bucket members with a signature similar to another's."""
    bands = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = stored(
        bands.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = join_lookup(bands, bucket_sizes, "bucket", "node").filter(
        "size IS NOT NULL"
    )
    # An original document shares a bucket with more of its near duplicates than any of those duplicates does.
    members = members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )
    members = stored(members.join(nodes.select("node", "signature"), "node"))

    is_oversized = col("size") > TILE_SIDE
    member_list = collect_list(struct("node", "centrality", "signature")).alias(
        "members"
    )
    buckets = members.filter(~is_oversized).groupBy("bucket").agg(member_list)
    buckets = buckets.withColumn(
        "places", arrow_udf(minhash.screen, "array<int>")("members.signature")
    )
    candidates = buckets.select(
        "bucket", inline(transform("places", lambda idx: col("members")[idx]))
    )
    return candidates.unionByName(members.filter(is_oversized).drop("size")).drop(
        "signature"
    )


def _pivot_groups(members: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every other ``node`` in its buckets. A pivot has at most one bucket per band."""
    with_pivot = with_group_aggregates(
        members, "bucket", "node", pivot=F.max(struct("centrality", "node"))["node"]
    )
    return with_pivot.filter("node <> pivot").select("pivot", "node").distinct()


def _build_profiles(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute the signature and full shingle set of each candidate node. No other shingle sets are materialized."""
    matched = texts.join(
        broadcast_if_small(stored(candidates.select("document", "node"))), "document"
    )
    deduped = matched.select("node", "text").dropDuplicates(["node"])
    return _compute_sketches(deduped, minhash, with_shingles=True).select(
        "node", "signature", "n_shingles", "shingles"
    )


def _block_id(count_col: str) -> Column:
    """Return a node's block id as a one-element array, where ``count_col`` holds the number of nodes to split."""
    return array(pmod(xxhash64("node"), ceil(col(count_col) / TILE_SIDE)))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), ceil(col(count_col) / TILE_SIDE) - 1)


def _pivot_tiles(pivot_groups: DataFrame) -> DataFrame:
    """Build tiles that compare each pivot with each block of its group."""
    pairs = with_group_aggregates(pivot_groups, "pivot", "node", size=count("*"))
    pairs = pairs.withColumn("tile", xxhash64("pivot", _block_id("size")))
    pivots = pairs.select(
        "tile", col("pivot").alias("node"), lit(True).alias("asks")
    ).distinct()
    tiles = pivots.union(pairs.select("tile", "node", lit(False)))
    return tiles.withColumn("component", col("node"))


def _cross_component_tiles(
    members: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Build tiles covering every node pair in an unresolved pivot group that could merge two components."""
    sizes = (
        members.filter(col("strays") > TILE_SIDE)
        .groupBy("pivot", col("component").alias("family"))
        .count()
    )
    families = sizes.filter(col("count") > TILE_SIDE).drop("count")
    if families.isEmpty():
        return _minority_tiles(members)
    pairs = join_lookup(members, stored(families), "pivot", "node").filter(
        "family IS NOT NULL"
    )
    pairs = stored(pairs.withColumn("inside", col("component") == col("family")))
    remaining = members.select("pivot", "node", "component").join(
        pairs.filter("inside"), ["pivot", "node"], "left_anti"
    )

    candidates = prune_candidates(
        stored(pairs.select("family", "node", "component", "inside").distinct()),
        profiles,
        percent,
    )
    candidates = with_group_aggregates(
        candidates,
        "family",
        "node",
        size=count_if("inside"),
        strays=count_if(~col("inside")),
    )
    candidates = candidates.filter("strays > 0").withColumnRenamed("family", "pivot")
    return _minority_tiles(_unresolved_members(remaining)).union(
        _build_tiles(
            "family", candidates.filter("NOT inside"), candidates.filter("inside")
        )
    )


def _minority_tiles(members: DataFrame) -> DataFrame:
    return _build_tiles("circle", members.filter("component <> largest"), members)


def _build_tiles(kind: str, probes: DataFrame, members: DataFrame) -> DataFrame:
    """Pair each probe block with each member block per pivot. ``strays`` counts the probes, ``size`` the members."""

    def assign_tiles(
        df: DataFrame, is_probe: bool, probe_blocks: Column, member_blocks: Column
    ) -> DataFrame:
        exploded = df.withColumn("down", explode(probe_blocks)).withColumn(
            "across", explode(member_blocks)
        )
        tile = xxhash64(lit(kind), "pivot", "down", "across").alias("tile")
        return exploded.select(tile, "node", lit(is_probe).alias("asks"), "component")

    probe_side = assign_tiles(probes, True, _block_id("strays"), _all_block_ids("size"))
    return probe_side.union(
        assign_tiles(members, False, _all_block_ids("strays"), _block_id("size"))
    )


def _find_edges(tiles: DataFrame, profiles: DataFrame, minhash: MinHash) -> DataFrame:
    tile_profiles = profiles.join(broadcast_if_small(stored(tiles)), "node")
    partitioned = tile_profiles.repartitionByRange(
        parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    return partitioned.mapInArrow(minhash.link_tiles, "a bigint, b bigint")


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(broadcast_if_small(labels), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of pivot groups that span several components.

    Adds the group's ``size``, its ``largest`` component, and the number of nodes outside that component (``strays``).
    """
    component_sizes = members.groupBy("pivot", "component").count()
    group_stats = component_sizes.groupBy("pivot").agg(
        F.sum("count").alias("size"),
        max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    return stored(
        join_lookup(
            members, stored(group_stats.filter("strays > 0")), "pivot", "node"
        ).filter("strays > 0")
    )


def _drop_isolated_nodes(
    members: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """In oversized pivot groups, drop nodes that share too few shingles with all other components combined."""
    is_oversized = col("size") > TILE_SIDE
    if members.filter(is_oversized).isEmpty():
        return members
    candidates = broadcast_if_small(
        stored(members.filter(is_oversized).select("node", "component").distinct())
    )
    isolated = stored(
        find_isolated_nodes(
            profiles.drop("signature").join(candidates, "node"), percent
        )
    )
    remaining = members.join(broadcast_if_small(isolated), "node", "left").filter(
        ~is_oversized | col("loner").isNull()
    )
    return _unresolved_members(remaining.select("pivot", "node", "component"))


def _representative_ids(
    sketches: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Map each ``set_hash`` with exact or near duplicates to its group's smallest document key, ``first``."""
    linked = labels.union(labels.select("component", "component").distinct())
    linked = nodes.join(broadcast_if_small(linked), "node").select(
        "set_hash", "document", "component"
    )
    linked = with_group_aggregates(
        linked, "component", "set_hash", first=F.min("document")
    )
    candidates = (
        sketches.filter("n_shingles > 0")
        .select("set_hash", "document")
        .union(linked.select("set_hash", "first"))
    )
    representatives = candidates.groupBy("set_hash").agg(
        F.min("document").alias("first"), count("*").alias("claims")
    )
    return representatives.filter("claims > 1").drop("claims")
