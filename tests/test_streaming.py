"""Check that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

import os
import random
import shutil
import time
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    make_invoice_line,
    get_physical_plan,
    rows,
    run_sql,
)
from tillworks import cli
from tillworks.plans import intake_sql, streams, streams_sql
from tillworks.sources.ledger import Ledger
from tillworks.sources.store import Store
from tillworks.sources.tables import INVOICE_LINES, SALE_COLUMNS
from tillworks.streaming import jobs, runner


def read_ledger(store):
    return Ledger(store).read().select(*SALE_COLUMNS)


# Each case is (streaming job, input table, output reader, equivalent batch SQL).
CASES = {
    "ledger": (jobs.keep_ledger, "raw_lines", read_ledger, intake_sql.DISTINCT_SALES),
    "country_days": (
        jobs.keep_country_days,
        "invoice_lines",
        jobs.COUNTRY_DAYS.read,
        streams_sql.COUNTRY_DAYS,
    ),
    "customers": (
        jobs.keep_customer_totals,
        "invoice_lines",
        jobs.CUSTOMER_TOTALS.read,
        streams_sql.CUSTOMER_TOTALS,
    ),
    "reorder_points": (
        jobs.keep_reorder_points,
        "invoice_lines",
        jobs.read_reorder_points,
        streams_sql.REORDER_POINTS,
    ),
    "requests": (
        jobs.keep_requests_by_risk,
        "churn_requests",
        jobs.REQUESTS_BY_RISK.read,
        streams_sql.REQUESTS_BY_RISK,
    ),
}


def start_and_crash_after_writing(stream, store, name, write_batch, every):
    """Start a stream that fails after writing a micro-batch but before committing it to the checkpoint."""

    def write_and_crash(batch_df, batch_no):
        write_batch(batch_df, batch_no)
        raise RuntimeError("stopped for the test")

    return runner.start(stream, store, name, write_and_crash, every)


@pytest.mark.parametrize("case", CASES)
def test_job_handles_out_of_order_rows_backdated_files_and_crash(
    spark, store, datasets, tmp_path, monkeypatch, case
):
    job, table_name, read_output, batch_sql = CASES[case]
    if case == "requests":
        job = partial(job, customers=Store(spark, datasets["awkward"]).customers())
    table = pq.read_table(f"{datasets['awkward']}/{table_name}.parquet")
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    for part in range(3):
        pq.write_table(table.take(shuffled_indices[part::3]), inbox / f"{part}.parquet")
        # Backdate each file's modification time to a year before the previous file's.
        os.utime(inbox / f"{part}.parquet", (time.time() - part * 365 * 86400,) * 2)
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped for the test"
            ):
                patch.setattr(jobs, "start", start_and_crash_after_writing)
                job(store, str(inbox)).awaitTermination()
        else:
            job(store, str(inbox)).awaitTermination()

    actual = read_output(store).toArrow()
    assert_same_rows(
        actual, run_sql(batch_sql, datasets["awkward"]).select(actual.column_names)
    )


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, store, datasets, tmp_path
):
    first_result = rows(
        streams.stream_churn_requests(spark, datasets["small"], store.root)
    )
    assert (
        rows(streams.stream_churn_requests(spark, datasets["small"], store.root))
        == first_result
    )
    assert len(list(tmp_path.glob("store/requests_by_risk/*-changes"))) == 3


def test_backfills_from_same_source_table_can_share_store(spark, store, datasets):
    for query, batch_sql in [
        (streams.stream_reorder_points, streams_sql.REORDER_POINTS),
        (streams.stream_daily_sales, streams_sql.COUNTRY_DAYS),
        (streams.stream_customer_totals, streams_sql.CUSTOMER_TOTALS),
    ]:
        assert_same_rows(
            query(spark, datasets["small"], store.root).toArrow(),
            run_sql(batch_sql, datasets["small"]),
        )


def test_reorder_batch_reads_only_affected_days(spark, store, tmp_path, configure):
    def ingest_lines(*lines):
        spark.createDataFrame(list(lines), INVOICE_LINES.schema).write.mode(
            "append"
        ).parquet(str(tmp_path / "inbox"))
        jobs.keep_reorder_points(store, str(tmp_path / "inbox")).awaitTermination()

    ingest_lines(
        make_invoice_line(quantity=1),
        make_invoice_line(quantity=2, invoice_ts=datetime(2010, 5, 1)),
    )
    # Corrupt the unaffected month's partition so that any attempt to read it fails.
    (part_file,) = tmp_path.glob("store/sku_days/*/month=2010-05-01/*.parquet")
    part_file.write_bytes(b"not parquet")
    ingest_lines(make_invoice_line(quantity=5))
    metric_cols = ("days_with_sales", "avg_daily_demand", "std_daily_demand")
    assert rows(jobs.REORDER_POINTS.read(store), *metric_cols) == [(2, 4.0, 2.83)]

    configure("spark.sql.maxMetadataStringLength", "2000")
    batch_df = spark.createDataFrame(
        [(date(2010, 1, 1), date(2010, 1, 9))], "month date, ds date"
    )
    assert "EqualTo(ds,2010-01-09)" in get_physical_plan(
        jobs.read_affected_sku_days(store, batch_df, batch_no=2)
    )


def test_hot_invoice_is_deduplicated_before_shuffle_and_stored_once_in_state(
    spark, store, tmp_path
):
    lines_df = spark.createDataFrame([make_invoice_line()] * 400, INVOICE_LINES.schema)
    lines_df.repartition(4).write.parquet(str(tmp_path / "inbox"))
    query = jobs.keep_country_days(store, str(tmp_path / "inbox"))
    query.awaitTermination()
    (dedup_state,) = [
        state
        for state in query.recentProgress[0].stateOperators
        if state.operatorName == "dedupe"
    ]
    assert (
        dedup_state.numRowsTotal,
        dedup_state.customMetrics["numDroppedDuplicateRows"],
    ) == (1, 3)
    assert rows(jobs.COUNTRY_DAYS.read(store), "orders") == [(1,)]


def test_cluster_uses_rocksdb_state_store_and_restores_session_config(
    spark, store, datasets, monkeypatch
):
    monkeypatch.setattr(runner, "is_single_machine", lambda _: False)
    original_conf = spark.conf.getAll
    actual = streams.stream_customer_totals(spark, datasets["small"], store.root)
    assert_same_rows(
        actual.toArrow(), run_sql(streams_sql.CUSTOMER_TOTALS, datasets["small"])
    )
    assert (
        "RocksDB"
        in Path(
            store.path("stream_progress", "customer_totals", "offsets", "0")
        ).read_text()
    )
    assert spark.conf.getAll == original_conf


def test_cli_stream_processes_available_files(store, datasets, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{datasets['small']}/invoice_lines.parquet", tmp_path / "inbox")
    cli.main(["stream", "country_days", str(tmp_path / "inbox"), store.root])
    assert_same_rows(
        jobs.COUNTRY_DAYS.read(store).toArrow(),
        run_sql(streams_sql.COUNTRY_DAYS, datasets["small"]),
    )
