import json
import random
import tempfile
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import rows
from tillworks.session import get_shared_dir
from tillworks.sources import tables
from tillworks.sources.csv_files import read_csv, write_csv
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.store import MissingInputError

CUSTOMER = ("007", 3, 2, 10.5, 5, 4, 3, "543", 12, "Champions")
STOCK = KeyedTable("stock", {"item": "string"}, {"units": "int"}, max_folders=3)


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "'",
        "\x00",
        " ",
        "\x85",
    ]
    texts = [
        None,
        *("".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)),
    ]
    df = spark.createDataFrame(
        list(zip(texts, reversed(texts))), "first string, last string"
    )
    write_csv(df, str(tmp_path / "texts"))
    assert rows(read_csv(spark, str(tmp_path / "texts"), df.schema)) == rows(df)


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "rows.csv"), "a int, b int").collect()


def test_missing_or_incomplete_table_error_names_upstream_step(spark, store):
    with pytest.raises(MissingInputError, match="'invoice_lines' is missing"):
        store.read(tables.INVOICE_LINES)
    Path(store.location(tables.RFM), "_temporary").mkdir(parents=True)
    with pytest.raises(MissingInputError, match="Run the 'features' step first"):
        store.read(tables.RFM)
    store.write(tables.RFM, spark.createDataFrame([CUSTOMER], tables.RFM.schema))
    assert rows(store.read(tables.RFM)) == [CUSTOMER]


def test_reads_most_enriched_customer_table(spark, store):
    with pytest.raises(MissingInputError, match="No customer table"):
        store.customers()
    for table, extra_values in [
        (tables.RFM, ()),
        (tables.CLUSTERED, (1, "Champions")),
        (tables.CHURN, (0, 0.1, 0)),
    ]:
        store.write(
            table, spark.createDataFrame([CUSTOMER + extra_values], table.schema)
        )
        assert store.customers().columns == list(table.columns)


def test_missing_input_columns_are_omitted_instead_of_null_filled(spark, store):
    input_df = spark.createDataFrame(
        [("a", 1, "x")], "customer_id string, recency long, other string"
    )
    store.save("scored_customers", input_df)
    assert store.customers().columns == ["customer_id", "recency"]


def upsert(store, load_no, **units):
    STOCK.upsert(
        store, store.spark.createDataFrame(list(units.items()), STOCK.schema), load_no
    )


def test_upsert_replaces_rows_by_key_and_tolerates_partial_writes_and_retries(store):
    assert rows(STOCK.read(store)) == []
    upsert(store, 0, mug=1, vase=2)
    upsert(store, 1, mug=9, bowl=9)
    upsert(store, 1, mug=None, jug=3)
    Path(store.path("stock", "000000000002-changes", "_temporary")).mkdir(parents=True)
    assert rows(STOCK.read(store)) == [("jug", 3), ("mug", None), ("vase", 2)]
    assert rows(STOCK.read(store, before=1)) == [("mug", 1), ("vase", 2)]


def test_accumulated_loads_are_compacted_into_snapshot(store):
    for load_no in (0, 1, 2, 3, 3, 4):
        upsert(store, load_no, mug=load_no, **{f"new{load_no}": 0})
    assert rows(STOCK.read(store)) == [
        ("mug", 4),
        *[(f"new{load_no}", 0) for load_no in range(5)],
    ]
    scanned_dirs = {Path(file).parent.name for file in STOCK.read(store).inputFiles()}
    assert scanned_dirs == {"000000000003-snapshot", "000000000004-changes"}


def test_small_loads_are_compacted_without_rewriting_large_history(store):
    history = {f"item{i}": i for i in range(20_000)}
    upsert(store, 0, **history)
    for load_no in range(1, 7):
        upsert(store, load_no, item0=-1, abandoned=0)
        upsert(store, load_no, item0=load_no, **{f"new{load_no}": 0})
    assert dict(rows(STOCK.read(store))) == history | {"item0": 6} | {
        f"new{load_no}": 0 for load_no in range(1, 7)
    }
    assert rows(STOCK.read(store, before=5).filter("item = 'item0'")) == [("item0", 4)]
    scanned_dirs = {Path(file).parent.name for file in STOCK.read(store).inputFiles()}
    assert (
        "000000000000-changes" in scanned_dirs
        and len(scanned_dirs) <= STOCK.max_folders
    )


def test_shared_dir_uses_session_config(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    ] == checkpoint_dirs
    assert Path(checkpoint_dirs[0]).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_config_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)
