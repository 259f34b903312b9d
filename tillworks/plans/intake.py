"""Sales line ingestion: workbook uploads, cleaning and ledger merges."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, format_string

from tillworks.execution import materialize
from tillworks.functions.columns import first_match, alias_columns
from tillworks.functions.numbers import zero_if_null, sum_money
from tillworks.jobs import preparation
from tillworks.operators import cleaning
from tillworks.session import new_shared_path
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.ledger import Ledger
from tillworks.sources.store import Store
from tillworks.sources.tables import INVOICE_LINES, RAW_LINES, WORKBOOKS
from tillworks.sources.workbooks import audit_uploads, restore_uploads


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived uploads to a directory and load their yearly sheets into the raw table."""
    staging_dir = new_shared_path(spark)
    restore_uploads(Store(spark, data_dir).read(WORKBOOKS), staging_dir)
    return preparation.ingest(Store.for_output(spark, output_dir), staging_dir)


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload before loading, reporting readability, eligible sheets and missing columns."""
    return audit_uploads(Store(spark, data_dir).read(WORKBOOKS, spread=True))


def clean_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed sales table, excluding guest orders, cancellations, invalid lines, fees and duplicates."""
    return preparation.clean(
        Store.for_output(spark, output_dir), _read_raw_lines(spark, data_dir)
    )


def clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines removed by each cleaning rule and the lines remaining after it."""
    return cleaning.cleaning_funnel(_read_raw_lines(spark, data_dir))


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unparsable and normalised values per load month and column to detect degrading export quality."""
    return cleaning.coercion_counts(_read_raw_lines(spark, data_dir))


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw lines that fail a cleaning rule, with their original values and the rejection reason."""
    return preparation.quarantine(
        Store.for_output(spark, output_dir), _read_raw_lines(spark, data_dir)
    )


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines and report row count, distinct keys, date range, revenue and remaining nulls."""
    return cleaning.quality_summary(
        cleaning.clean_lines(_read_raw_lines(spark, data_dir))
    )


def csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as CSV and read it back, preserving all values."""
    path = Store.for_output(spark, output_dir).path(f"{INVOICE_LINES.name}.csv")
    write_csv(Store(spark, data_dir).read(INVOICE_LINES, spread=True), path)
    return read_csv(spark, path, INVOICE_LINES.schema)


def merge_new_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge raw lines into a stored ledger, one batch per load year, and report monthly row counts and revenue."""
    store = Store.for_output(spark, output_dir)
    ledger = Ledger(store)
    ledger.start(Store(spark, data_dir).read(INVOICE_LINES))
    before_df = materialize(
        ledger.read().groupBy("year", "month").agg(count("*").alias("rows_before"))
    )

    raw_df = _read_raw_lines(spark, data_dir)
    for year in sorted(raw_df.agg(collect_set(F.year("loaded_on"))).first()[0]):
        preparation.merge_delivery(
            store,
            raw_df.filter(
                col("loaded_on").between(date(year, 1, 1), date(year, 12, 31))
            ),
        )

    agg_exprs = alias_columns(
        rows_after=count("*"), revenue_after=sum_money("line_total")
    )
    after_df = ledger.read().groupBy("year", "month").agg(*agg_exprs)
    count_exprs = alias_columns(
        rows_before=zero_if_null("rows_before"),
        rows_inserted=col("rows_after") - zero_if_null("rows_before"),
    )
    year_month = format_string("%04d-%02d", "year", "month").alias("year_month")
    return after_df.join(before_df, ["year", "month"], "left").select(
        year_month, *count_exprs, "rows_after", "revenue_after"
    )


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff_date: date = date(2011, 12, 1),
) -> DataFrame:
    """Write daily totals for lines loaded before ``cutoff_date``, then upsert the days affected by the remaining lines."""
    store = Store.for_output(spark, output_dir)
    lines_df = Store(spark, data_dir).read(INVOICE_LINES)
    initial_df = lines_df.filter(col("loaded_on") < cutoff_date)
    preparation.refresh_daily(store, initial_df, arrived=initial_df, load_no=0)
    daily_df = preparation.refresh_daily(
        store,
        lines_df,
        arrived=lines_df.filter(col("loaded_on") >= cutoff_date),
        load_no=1,
    )
    outcomes = {
        "kept": col("last_loaded_on") < cutoff_date,
        "inserted": col("first_loaded_on") >= cutoff_date,
    }
    return daily_df.select(
        "ds",
        "y",
        "orders",
        "items",
        first_match(outcomes.items(), "updated").alias("outcome"),
    )


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).read(RAW_LINES, spread=True)
