"""Streaming jobs. Each takes an output store and ``inbox``, the landing directory for its input files.

Lines can arrive months late and must still be counted, so there are no watermarks and state never expires.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, lit
from pyspark.sql.streaming import StreamingQuery

from tillworks.execution import cached, materialize, run_concurrently
from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import (
    truncate_to_day,
    hour_of,
    is_in_dates,
    truncate_to_month,
)
from tillworks.functions.numbers import zero_if_null, sum_money
from tillworks.functions.text import stripped
from tillworks.jobs.preparation import merge_delivery
from tillworks.operators.customer_reports import build_churn_responses
from tillworks.operators.inventory import (
    updated_moments,
    with_demand_from_moments,
    with_reorder_points,
)
from tillworks.operators.series import daily_sku_totals
from tillworks.settings import Settings
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.store import Store
from tillworks.sources.tables import CHURN_REQUESTS, CLEAN, INVOICE_LINES, RAW_LINES
from tillworks.streaming.runner import read_parquet_stream, deduplicate_stream, start

COUNTRY_DAYS = KeyedTable(
    "country_days",
    {"country": "string", "ds": "date"},
    {"y": "double", "orders": "bigint", "items": "bigint"},
)
CUSTOMER_TOTALS = KeyedTable(
    "customer_totals",
    {"customer_id": "string"},
    {"last_ts": "timestamp_ntz", "frequency": "bigint", "monetary": "double"},
)
SKU_DAYS = KeyedTable(
    "sku_days",
    {"month": "date", "ds": "date", "stock_code": "string"},
    {"qty": "bigint"},
    partition_by="month",
)
REORDER_PLAN_COLUMNS = {
    "days_with_sales": "bigint",
    "avg_daily_demand": "double",
    "std_daily_demand": "double",
    "safety_stock": "bigint",
    "reorder_point": "bigint",
}
REORDER_POINTS = KeyedTable(
    "reorder_points",
    {"stock_code": "string"},
    REORDER_PLAN_COLUMNS | {"total_sold": "bigint", "squares": "decimal(38, 0)"},
)
REQUESTS_BY_RISK = KeyedTable(
    "requests_by_risk",
    {"hour_start": "timestamp_ntz", "risk_level": "string"},
    {"requests": "bigint"},
)


def keep_ledger(
    store: Store, inbox: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Clean raw lines and append each sale to the store's sales table exactly once.

    Lines are deduplicated against the table itself, which avoids keeping a second copy in the state store.
    """
    raw_stream = read_parquet_stream(store.spark, inbox, RAW_LINES)
    return start(
        raw_stream,
        store,
        CLEAN.name,
        lambda batch_df, _: merge_delivery(store, batch_df, settings),
        every,
    )


def keep_country_days(
    store: Store, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain revenue, order count and units sold per country and day in ``COUNTRY_DAYS``."""
    lines = read_parquet_stream(store.spark, inbox, INVOICE_LINES).withColumns(
        {
            "country": coalesce("country", lit("Unknown")),
            "ds": truncate_to_day("invoice_ts"),
        }
    )
    agg_exprs = alias_columns(y=sum_money("line_total"), items=F.sum("quantity"))
    return _start_upsert_stream(
        _aggregate_with_order_count(lines, ["country", "ds"], "orders", agg_exprs),
        store,
        COUNTRY_DAYS,
        every,
    )


def keep_customer_totals(
    store: Store, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each customer's last purchase time, order count and total spend in ``CUSTOMER_TOTALS``.

    Recency must be computed at read time, because any new purchase can change it for every customer.
    """
    lines = read_parquet_stream(store.spark, inbox, INVOICE_LINES)
    agg_exprs = alias_columns(
        last_ts=F.max("invoice_ts"), monetary=sum_money("line_total")
    )
    return _start_upsert_stream(
        _aggregate_with_order_count(lines, ["customer_id"], "frequency", agg_exprs),
        store,
        CUSTOMER_TOTALS,
        every,
    )


def keep_reorder_points(
    store: Store, inbox: str, every: str | None = None, settings: Settings = Settings()
) -> StreamingQuery:
    """Maintain each SKU's demand statistics and reorder point in ``REORDER_POINTS``.

    Each SKU stores the count, sum and sum of squares of its daily quantities. Late data changes a past day's squared
    quantity, so daily totals are stored too, but each micro-batch reads only the days it affects.
    """

    def write_batch(lines: DataFrame, batch_no: int) -> None:
        with cached(
            daily_sku_totals(lines).select(
                truncate_to_month("ds").alias("month"), "ds", "stock_code", "qty"
            )
        ) as increments_df:
            previous_df = read_affected_sku_days(
                store, increments_df, batch_no
            ).withColumnRenamed("qty", "qty_before")
            daily_df = increments_df.join(previous_df, list(SKU_DAYS.keys), "left")
            daily_df = materialize(
                daily_df.withColumn("qty", col("qty") + zero_if_null("qty_before"))
            )
        stats_df = with_demand_from_moments(
            updated_moments(REORDER_POINTS.read(store, before=batch_no), daily_df)
        )
        reorder_points_df = with_reorder_points(
            stats_df, settings.lead_time_days, settings.service_level
        )
        run_concurrently(
            store.spark,
            lambda: SKU_DAYS.upsert(store, daily_df, batch_no),
            lambda: REORDER_POINTS.upsert(store, reorder_points_df, batch_no),
        )

    input_table = INVOICE_LINES.only(
        "stock_code", "quantity", "invoice_ts", "line_total"
    )
    return start(
        read_parquet_stream(store.spark, inbox, input_table),
        store,
        REORDER_POINTS.name,
        write_batch,
        every,
    )


def read_reorder_points(store: Store) -> DataFrame:
    """Read the current reorder plan, excluding the running sums used for incremental updates."""
    return REORDER_POINTS.read(store).select("stock_code", *REORDER_PLAN_COLUMNS)


def read_affected_sku_days(
    store: Store, increments_df: DataFrame, batch_no: int
) -> DataFrame:
    """Read the SKU totals stored before a batch for the dates it affects. Distinct dates are few enough to collect."""
    months, days = increments_df.agg(collect_set("month"), collect_set("ds")).first()
    return SKU_DAYS.read(store, before=batch_no).filter(
        is_in_dates("month", months) & is_in_dates("ds", days)
    )


def keep_requests_by_risk(
    store: Store, inbox: str, customers: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count churn requests per hour and risk level in ``REQUESTS_BY_RISK``, deduplicating retries by request ID."""
    risk_levels_df = build_churn_responses(customers).select(
        "customer_id", "risk_level"
    )
    keys = list(REQUESTS_BY_RISK.keys)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Pre-aggregate to one row per customer and hour so that hot keys do not skew the join.
        group_cols = alias_columns(
            hour_start=hour_of("requested_at"), customer_id=stripped("customer_id")
        )
        request_counts_df = batch_df.groupBy(*group_cols).count()
        enriched_df = request_counts_df.join(
            risk_levels_df, "customer_id", "left"
        ).fillna({"risk_level": "NotFound"})
        increments_df = enriched_df.groupBy(*keys).agg(F.sum("count").alias("added"))
        totals_df = increments_df.join(
            REQUESTS_BY_RISK.read(store, before=batch_no), keys, "left"
        )
        REQUESTS_BY_RISK.upsert(
            store,
            totals_df.withColumn("requests", zero_if_null("requests") + col("added")),
            batch_no,
        )

    request_stream = deduplicate_stream(
        read_parquet_stream(store.spark, inbox, CHURN_REQUESTS), ["request_id"]
    )
    return start(request_stream, store, REQUESTS_BY_RISK.name, write_batch, every)


def _aggregate_with_order_count(
    lines: DataFrame, keys: Sequence[str], orders: str, agg_exprs: list[Column]
) -> DataFrame:
    """Compute running aggregates with an exact distinct invoice count.

    Streaming does not support ``count_distinct``, so this adds one marker row per new invoice and counts the markers.
    """
    invoices_df = deduplicate_stream(
        lines.filter(col("invoice").isNotNull()).select(*keys, "invoice"),
        [*keys, "invoice"],
    )
    union_df = lines.drop("invoice").unionByName(invoices_df, allowMissingColumns=True)
    return union_df.groupBy(*keys).agg(*agg_exprs, count("invoice").alias(orders))


def _start_upsert_stream(
    updates_df: DataFrame, store: Store, table: KeyedTable, every: str | None
) -> StreamingQuery:
    return start(updates_df, store, table.name, partial(table.upsert, store), every)
