from pathlib import Path

import pytest

from tests.support import rows, to_pandas
from tillworks import cli
from tillworks.plans import customers, sales
from tillworks.settings import BoostingParams, Settings

# These tests cover the pipeline steps and their output tables, so model size does not matter.
SETTINGS = Settings(
    churn_days=60, horizon_days=30, boosting=BoostingParams(trees=5), cluster_starts=1
)


def get_file_mtimes(store, *stored_tables):
    return {
        path: path.stat().st_mtime_ns
        for table in stored_tables
        for path in Path(store.location(table)).iterdir()
    }


@pytest.mark.parametrize(
    "setting", [{"service_level": 1}, {"horizon_days": 0}, {"lead_time_days": -1}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Settings(**setting)


def test_cli_runs_queries_and_reports_missing_input(spark, datasets, tmp_path):
    cli.main(
        ["query", "top_products", datasets["small"], "--save", str(tmp_path / "top")]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    with pytest.raises(SystemExit, match="needs the path of a workbook"):
        cli.main(["run", str(tmp_path)])
