import shutil
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.support import make_invoice_line, get_physical_plan, rows
from tillworks.operators import grouping
from tillworks.plans import sales
from tillworks.sources.ledger import Ledger
from tillworks.sources.tables import INVOICE_LINES, LINE_COLUMNS, RAW_LINES


def make_raw_df(spark, *lines):
    return spark.createDataFrame(list(lines), RAW_LINES.schema)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame the test writes to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_initial_ledger_write_partitions_unsorted_months_without_shuffle(
    spark, store, written_plans
):
    timestamps = [datetime(2005 + i % 7, 1 + i % 12, 1) for i in range(200)]
    Ledger(store).start(
        spark.createDataFrame(
            [make_invoice_line(invoice_ts=ts) for ts in timestamps],
            INVOICE_LINES.schema,
        ).coalesce(1)
    )
    assert "Exchange" not in written_plans[0]
    assert rows(Ledger(store).read(), "invoice_ts", "year", "month") == sorted(
        (ts, ts.year, ts.month) for ts in timestamps
    )


def test_bloom_filter_stays_selective_for_large_batch(spark):
    def make_lines_df(start_id, count):
        columns = {name: lit(value) for name, value in make_invoice_line().items()}
        return spark.range(start_id, start_id + count).withColumns(
            columns | {"invoice": col("id").cast("string")}
        )

    batch_size = 1_000_000
    candidates = grouping.apply_bloom_filter(
        make_lines_df(batch_size - 100, 50_100),
        make_lines_df(0, batch_size),
        LINE_COLUMNS,
        batch_size,
    )
    assert (
        candidates.filter(col("id") < batch_size).count() == 100
        and candidates.count() < 100 + 500
    )
