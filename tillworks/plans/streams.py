"""Streaming backfills. Each replays a stored table through a streaming job and returns the job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.customers import with_churned, with_recency
from tillworks.sources.ledger import Ledger
from tillworks.sources.store import Store
from tillworks.sources.tables import (
    CHURN_REQUESTS,
    INVOICE_LINES,
    RAW_LINES,
    SALE_COLUMNS,
)
from tillworks.streaming import jobs
from tillworks.streaming.runner import StreamingJob, backfill_stream


def stream_clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming raw lines and append each sale to the ledger exactly once."""
    store = Store.for_output(spark, output_dir)
    backfill_stream(
        Store(spark, data_dir), RAW_LINES, "loaded_on", store, jobs.keep_ledger
    )
    return Ledger(store).read().select(*SALE_COLUMNS)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update revenue, orders and units per country and day, including late-arriving lines."""
    store = Store.for_output(spark, output_dir)
    _replay_ledger(
        data_dir, store, jobs.keep_country_days, "country", "invoice", "quantity"
    )
    return jobs.COUNTRY_DAYS.read(store)


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each customer's last purchase time, order count and spend, and flag churned customers."""
    store = Store.for_output(spark, output_dir)
    _replay_ledger(data_dir, store, jobs.keep_customer_totals, "customer_id", "invoice")
    return with_churned(with_recency(jobs.CUSTOMER_TOTALS.read(store)))


def stream_reorder_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each SKU's demand statistics and reorder point."""
    store = Store.for_output(spark, output_dir)
    _replay_ledger(data_dir, store, jobs.keep_reorder_points, "stock_code", "quantity")
    return jobs.read_reorder_points(store)


def stream_churn_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process incoming churn requests and count the responses per hour and risk level."""
    source = Store(spark, data_dir)
    store = Store.for_output(spark, output_dir)
    job = partial(jobs.keep_requests_by_risk, customers=source.customers())
    backfill_stream(source, CHURN_REQUESTS, "requested_at", store, job)
    return jobs.REQUESTS_BY_RISK.read(store)


def _replay_ledger(
    data_dir: str, store: Store, job: StreamingJob, *columns: str
) -> None:
    """Replay the ledger through ``job``, reading only ``columns`` plus the invoice timestamp, line total and load date."""
    pruned_table = INVOICE_LINES.only(*columns, "invoice_ts", "line_total", "loaded_on")
    backfill_stream(Store(store.spark, data_dir), pruned_table, "loaded_on", store, job)
