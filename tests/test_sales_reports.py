import pandas as pd
import pytest

from tests.support import to_pandas
from tillworks.plans import sales

FILTERED_QUERIES = (
    sales.monthly_revenue,
    sales.weekday_revenue,
    sales.seasonality_matrix,
    sales.top_products,
    sales.top_countries,
    sales.sales_kpis,
)


def load_ledger(data_dir):
    lines = pd.read_parquet(f"{data_dir}/invoice_lines.parquet")
    return lines.assign(month=lines.invoice_ts.dt.strftime("%Y-%m"))


def test_filters_match_full_years_and_exact_country(spark, datasets):
    lines = load_ledger(datasets["awkward"])
    filtered_lines = lines[
        lines.invoice_ts.dt.year.isin([2010, 2012]) & (lines.country == "Norvessa")
    ]
    actual = sales.monthly_revenue(
        spark, datasets["awkward"], years={2010, 2012}, country="Norvessa"
    )
    assert dict(actual.collect()) == pytest.approx(
        filtered_lines.groupby("month").line_total.sum().to_dict()
    )


@pytest.mark.parametrize("report", [*FILTERED_QUERIES, sales.sales_preview])
def test_empty_year_list_or_unknown_country_returns_no_rows(spark, datasets, report):
    assert report(spark, datasets["small"], years=[]).isEmpty()
    assert report(spark, datasets["small"], country="Nowhere").isEmpty()


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_approx_distinct_counts_are_within_five_percent(spark, datasets, dataset):
    lines = load_ledger(datasets[dataset])
    lines_by_period = dict(list(lines.groupby("month"))) | {"All": lines}
    actual = to_pandas(sales.approx_monthly_overview(spark, datasets[dataset]))
    assert sorted(actual.period) == sorted(lines_by_period)
    for row in actual.itertuples():
        period_lines = lines_by_period[row.period]
        assert (row.lines, row.revenue) == (
            len(period_lines),
            round(period_lines.line_total.sum(), 2),
        )
        exact_counts = (
            period_lines[["invoice", "customer_id", "stock_code"]].nunique().tolist()
        )
        assert [row.orders, row.customers, row.skus] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


@pytest.mark.parametrize("dataset", ["medium", "awkward"])
def test_approx_quartiles_are_input_values_within_one_percent_rank_error(
    spark, datasets, dataset
):
    lines_by_month = load_ledger(datasets[dataset]).groupby("month")
    actual = to_pandas(sales.approx_line_profile(spark, datasets[dataset]))
    assert len(actual) == 3 * lines_by_month.ngroups
    for row in actual.itertuples():
        values = lines_by_month.get_group(row.year_month)[row.feature]
        exact_stats = values.agg(["size", "mean", "min", "max"]).tolist()
        assert [row.row_count, row.mean, row.min, row.max] == pytest.approx(exact_stats)
        rank_tol = 0.01 * len(values) + 1
        for q, quartile in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert (values == quartile).any()
            assert (
                (values < quartile).sum() + 1 - rank_tol
                <= q * len(values)
                <= (values <= quartile).sum() + rank_tol
            )
