import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import rows
from tillworks.operators import ordering
from tillworks.operators.grouping import mode_by_key, salted_left_join

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_ranks_are_exact_across_partitions_with_many_ties(spark):
    rng = random.Random(1)
    data = [
        (rng.choice("aab"), rng.choice([1, 1, rng.randrange(50)]), str(key))
        for key in range(600)
    ]
    df = spark.createDataFrame(
        [*data, ("lone", 1, "x")], "kind string, value int, key string"
    )
    ranked = ordering.find_rows_at_ranks(
        df, ["value", "key"], lambda size: range(1, size + 1), by="kind"
    )
    for kind in "ab":
        expected = sorted(row[1:] for row in data if row[0] == kind)
        assert ranked[kind].size == len(expected)
        assert [(row["value"], row["key"]) for row in ranked[kind].rows] == expected
    assert ranked["lone"].size == 1


def test_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="outside"):
        ordering.find_rows_at_ranks(spark.range(3), ["id"], lambda size: [size + 1])


@pytest.mark.parametrize("size", [1, 2, 21, 500])
@pytest.mark.parametrize("counted_values", [0, ordering.MAX_COUNTED_VALUES])
def test_percentiles_interpolate_linearly(spark, monkeypatch, size, counted_values):
    monkeypatch.setattr(ordering, "MAX_COUNTED_VALUES", counted_values)
    values = np.random.default_rng(size).integers(0, 40, size) / 4
    df = spark.createDataFrame(
        [*enumerate(values.tolist()), (-1, None)], "key int, value double"
    )
    percents = [0, 25, 50, 95, 100]
    assert ordering.exact_percentiles(df, "value", "key", percents) == pytest.approx(
        np.percentile(values, percents)
    )


def test_running_totals_span_partitions_within_each_group(spark):
    rng = random.Random(2)
    kinds = [
        rng.choice(["big", "big", None, f"small {value % 40}"]) for value in range(500)
    ]
    data = [(kind, value, rng.randrange(5)) for value, kind in enumerate(kinds)]
    df = spark.createDataFrame(data, "kind string, value int, weight int")
    expected = [
        (
            value,
            sum(w for k, v, w in data if k == kind and v < value),
            sum(w for k, _, w in data if k == kind),
        )
        for kind, value, _ in data
    ]
    totals_df = ordering.running_totals(df, "value", ["weight"], ["kind"])
    assert rows(totals_df, "value", "weight_before", "weight_total") == expected


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    data = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (2, None),
        (2, "z"),
        (3, None),
        (4, "a"),
        (4, "b"),
        (4, "b"),
    ]
    df = spark.createDataFrame(data, "key int, value string")
    assert rows(mode_by_key(df, "key", "value")) == [(1, "a"), (2, "z"), (4, "b")]


def test_salted_join_matches_left_join_and_distributes_hot_keys(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = spark.range(6000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    )
    dim_df = spark.range(3000).select(
        col("id").alias("key"), (col("id") * 2).alias("doubled")
    )
    joined_df = salted_left_join(facts_df, dim_df, "key", "id")
    assert rows(joined_df, "id", "key", "doubled") == rows(
        facts_df.join(dim_df, "key", "left"), "id", "key", "doubled"
    )
    assert max(Counter(rows(joined_df, spark_partition_id())).values()) < 6000 / 4
