"""Reports on sales lines. Apply ``filter_sales`` first to restrict any report by year and country."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import month_label, truncate_to_month
from tillworks.functions.numbers import zero_if_null, sum_money
from tillworks.operators.grouping import ALL
from tillworks.operators.ordering import running_totals, top
from tillworks.operators.series import filter_by_periods
from tillworks.session import parallelism
from tillworks.sources.tables import SALE_COLUMNS

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
LINE_MEASURES = ("quantity", "price", "line_total")

# 2**14 registers per HyperLogLog sketch give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def filter_sales(
    lines: DataFrame, years: Collection[int] | None = None, country: str | None = None
) -> DataFrame:
    """Filter lines by year and exact country match. ``None`` disables a filter; empty ``years`` matches no rows."""
    if years is not None:
        lines = filter_by_periods(
            lines, [(date(year, 1, 1), date(year, 12, 31)) for year in sorted(years)]
        )
    return lines if country is None else lines.filter(col("country") == country)


def overview(lines: DataFrame) -> DataFrame:
    """Return one row with total revenue and exact distinct counts of orders, customers, SKUs and countries."""
    agg_exprs = alias_columns(
        revenue=zero_if_null(sum_money("line_total")),
        orders=count_distinct("invoice"),
        customers=count_distinct("customer_id"),
        skus=count_distinct("stock_code"),
        countries=count_distinct("country"),
    )
    return lines.agg(*agg_exprs)


def approx_overview(lines: DataFrame) -> DataFrame:
    """Return exact line counts and revenue, and approximate order, customer and SKU counts, per month and for 'All'.

    Distinct counts shuffle only fixed-size HyperLogLog sketches, and the 'All' row merges the monthly sketches.
    """
    distinct_keys = {
        "orders": "invoice",
        "customers": "customer_id",
        "skus": "stock_code",
    }
    # Hash the keys first because a string sketch would ignore empty strings.
    sketches = [
        hll_sketch_agg(
            when(col(key).isNotNull(), xxhash64(key)), SKETCH_PRECISION
        ).alias(name)
        for name, key in distinct_keys.items()
    ]
    monthly = _group_by_month(lines).agg(
        count("*").alias("lines"), _revenue(), *sketches
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in distinct_keys
    ]
    totals = monthly.rollup("month").agg(
        *alias_columns(lines=F.sum("lines"), revenue=sum_money("revenue")), *estimates
    )
    return totals.select(
        coalesce(month_label("month"), lit(ALL)).alias("period"),
        "lines",
        "revenue",
        *distinct_keys,
    )


def approx_line_stats(
    lines: DataFrame, measures: Sequence[str] = LINE_MEASURES, accuracy: int = 1000
) -> DataFrame:
    """Return the exact count, mean, min and max, and approximate quartiles, per month and measure.

    The quartiles have a relative rank error of ``1 / accuracy``.
    """
    stat_structs = []
    for name in measures:
        value = col(name).cast("double")
        quartiles = percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
        agg_exprs = alias_columns(
            feature=lit(name),
            row_count=count("*"),
            mean=avg(value),
            min=F.min(value),
            p25=quartiles[0],
            p50=quartiles[1],
            p75=quartiles[2],
            max=F.max(value),
        )
        stat_structs.append(struct(*agg_exprs))
    monthly = _group_by_month(lines).agg(array(*stat_structs).alias("profiles"))
    return monthly.select(month_label("month").alias("year_month"), inline("profiles"))


def kpis_by_filter(lines: DataFrame) -> DataFrame:
    """Return revenue, orders, average order value and units for each year and country combination, including 'All'."""
    invoice_totals = lines.groupBy(
        F.year("invoice_ts").alias("year"), "country", "invoice"
    ).agg(_revenue(), F.sum("quantity").alias("items"))
    # Each invoice now has at most one row per year and country. Repartition by invoice before exploding each row
    # into its four filter combinations, so invoices are counted once without shuffling the exploded rows.
    exploded = (
        invoice_totals.repartition(parallelism(lines.sparkSession), "invoice")
        .withColumn("year", explode(array(col("year").cast("string"), lit(ALL))))
        .withColumn("country", explode(array(nullif("country", lit(ALL)), lit(ALL))))
        .filter(col("country").isNotNull())
    )
    invoiced_revenue = when(col("invoice").isNotNull(), col("revenue"))
    agg_exprs = alias_columns(
        revenue=sum_money("revenue"),
        orders=count_distinct("invoice"),
        avg_order_value=try_divide(
            sum_money(invoiced_revenue), count_distinct("invoice")
        ),
        items=F.sum("items"),
    )
    return exploded.groupBy("year", "country").agg(*agg_exprs)


def revenue_by_month(lines: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, labelled ``yyyy-MM``."""
    monthly = _group_by_month(lines).agg(_revenue())
    return monthly.select(month_label("month").alias("year_month"), "revenue")


def revenue_by_weekday(lines: DataFrame) -> DataFrame:
    """Return revenue for each day of the week with sales (Monday is 0)."""
    totals = lines.groupBy(weekday("invoice_ts").alias("day_of_week")).agg(_revenue())
    return totals.select(
        "day_of_week",
        get(lit(list(DAY_NAMES)), "day_of_week").alias("day_name"),
        "revenue",
    )


def revenue_matrix(lines: DataFrame) -> DataFrame:
    """Pivot revenue to one row per year with columns ``m01`` to ``m12``. Months without sales are 0."""
    monthly = _group_by_month(lines).agg(_revenue())
    pivot_exprs = [
        zero_if_null(F.max(when(F.month("month") == month, col("revenue")))).alias(
            f"m{month:02d}"
        )
        for month in range(1, 13)
    ]
    return monthly.groupBy(F.year("month").alias("year")).agg(*pivot_exprs)


def top_by_revenue(lines: DataFrame, dimension: str, limit: int) -> DataFrame:
    """Return the top ``limit`` non-null values of ``dimension``, ranked by revenue."""
    totals = lines.filter(col(dimension).isNotNull()).groupBy(dimension).agg(_revenue())
    return top(totals, limit, desc("revenue"), dimension)


def earliest_lines(lines: DataFrame, limit: int = 500) -> DataFrame:
    """Return the earliest ``limit`` lines with row numbers. The remaining columns break ties deterministically."""
    sort_cols = ["invoice_ts", *[name for name in SALE_COLUMNS if name != "invoice_ts"]]
    return top(
        lines.select(*SALE_COLUMNS),
        limit,
        *map(asc_nulls_last, sort_cols),
        rank="position",
    )


def filter_options(**dimensions: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each single-column DataFrame as strings, numbered in ascending order."""
    distinct_dfs = [
        df.toDF("value")
        .dropna()
        .distinct()
        .select(lit(name).alias("dimension"), col("value").cast("string"))
        for name, df in dimensions.items()
    ]
    options = reduce(DataFrame.unionByName, distinct_dfs).withColumn("values", lit(1))
    numbered = running_totals(options, "value", ["values"], by=["dimension"])
    return numbered.select(
        "dimension", "value", (col("values_before") + 1).cast("int").alias("position")
    )


def _group_by_month(lines: DataFrame) -> GroupedData:
    return lines.groupBy(truncate_to_month("invoice_ts").alias("month"))


def _revenue() -> Column:
    return sum_money("line_total").alias("revenue")
