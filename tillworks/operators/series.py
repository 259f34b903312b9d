"""Sales time series and feature engineering for forecasting models.

A series has one row per day ``ds`` with its revenue ``y``; ``keys`` identify each series. Window functions run only
over these daily rows, so window partition size is bounded by the number of days, regardless of sales volume.
"""

from collections.abc import Collection, Sequence
from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    last_day,
    lead,
    lit,
    month,
    quarter,
    rint,
    sequence,
    sqrt,
    try_divide,
    weekday,
    weekofyear,
    when,
    year,
)

from tillworks.functions.columns import alias_columns
from tillworks.functions.dates import (
    truncate_to_day,
    is_in_dates,
    covering_date_ranges,
    timestamp_ntz_literal,
    week_of,
)
from tillworks.functions.numbers import (
    to_cents,
    zero_if_null,
    rounded,
    rounded_mean_money,
    sum_money,
)
from tillworks.settings import require_between

LAGS = (1, 7, 14, 28)
ROLLING_WINDOWS = (7, 14, 28)
MAX_BEST_SELLERS = 100_000

# Maximum number of time ranges that one filter pushes down to a scan.
MAX_RANGES = 32


def filter_by_periods(
    lines: DataFrame, periods: Sequence[tuple[date, date]]
) -> DataFrame:
    """Filter lines to the given inclusive date ranges, using predicates that allow file and partition pruning."""
    bounds = [
        (datetime.combine(start, time.min), datetime.combine(end, time.max))
        for start, end in periods
    ]
    ts_filters = [
        col("invoice_ts").between(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end)
        )
        for start, end in bounds
    ]
    lines = lines.filter(reduce(or_, ts_filters, lit(False)))
    if not {"year", "month"} <= set(lines.columns):
        return lines
    year_month = 100 * col("year") + col("month")
    month_filters = [
        year_month.between(100 * start.year + start.month, 100 * end.year + end.month)
        for start, end in periods
    ]
    return lines.filter(reduce(or_, month_filters, lit(False)))


def filter_by_days(lines: DataFrame, days: Collection[date]) -> DataFrame:
    """Filter lines to exactly the given dates."""
    return filter_by_periods(lines, covering_date_ranges(days, MAX_RANGES)).filter(
        is_in_dates("date(invoice_ts)", days)
    )


def period_aggregates() -> list[Column]:
    """Return aggregate expressions for revenue, distinct invoices and units over sales lines."""
    return alias_columns(
        y=sum_money("line_total"),
        orders=count_distinct("invoice"),
        items=F.sum("quantity"),
    )


def daily_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue, orders and units for each day with sales."""
    return lines.groupBy(*keys, truncate_to_day("invoice_ts").alias("ds")).agg(
        *period_aggregates()
    )


def weekly_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue, orders and units for each week with sales. ``ds`` is the week's Monday."""
    return lines.groupBy(*keys, week_of("invoice_ts").alias("ds")).agg(
        *period_aggregates()
    )


def daily_sku_totals(lines: DataFrame) -> DataFrame:
    """Aggregate revenue ``y`` and units ``qty`` per SKU and day with sales. Also supports streaming DataFrames."""
    sku_lines = lines.filter(col("stock_code").isNotNull())
    return sku_lines.groupBy(
        "stock_code", truncate_to_day("invoice_ts").alias("ds")
    ).agg(*alias_columns(y=sum_money("line_total"), qty=F.sum("quantity")))


def top_sku_daily_totals(lines: DataFrame, top_n: int = 50) -> DataFrame:
    """Return ``daily_sku_totals`` for the ``top_n`` SKUs by revenue. Other SKUs are filtered out before the shuffle."""
    require_between("top_n", top_n, 1, MAX_BEST_SELLERS)
    revenue = (
        lines.filter(col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(sum_money("line_total").alias("y"))
    )
    top_skus = (
        revenue.orderBy(desc("y"), "stock_code").limit(top_n).select("stock_code")
    )
    return daily_sku_totals(lines.join(broadcast(top_skus), "stock_code", "left_semi"))


def fill_missing_dates(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per day from each series' first date to its last, filling missing days and null revenue with 0.

    ``filled`` flags the imputed zeros, and ``reported`` flags the dates present in the input.
    """
    days_to_next = coalesce(
        datediff(lead("ds").over(_date_ordered_window(keys)), "ds"), lit(1)
    )
    exploded = series.select(*keys, "ds", "y", days_to_next.alias("days")).withColumn(
        "offset", explode(sequence(lit(0), col("days") - 1))
    )
    is_reported = col("offset") == 0
    value = when(is_reported, col("y"))
    return exploded.select(
        *keys,
        *alias_columns(
            ds=date_add("ds", "offset"),
            y=zero_if_null(value),
            filled=value.isNull(),
            reported=is_reported,
        ),
    )


def with_lag_and_rolling_features(
    series: DataFrame,
    keys: Sequence[str] = (),
    target: str = "y",
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add a lag feature for each offset in ``lags``, and the rolling mean, sample standard deviation and maximum
    (rounded to the cent) for each window size in ``windows``.

    The current row is excluded to prevent target leakage. Offsets and window sizes count rows, which correspond to
    calendar days only after ``fill_missing_dates``.
    """
    window_spec = _date_ordered_window(keys)
    lag_cols = {f"lag_{lag}d": F.lag(target, lag).over(window_spec) for lag in lags}

    # Spark recomputes a sliding frame for every row but evaluates an expanding frame incrementally. Rolling sums
    # are therefore computed as differences of cumulative sums, using decimals to keep them exact.
    aggs = {
        "count": F.count("_cents"),
        "total": F.sum("_cents"),
        "squares": F.sum(col("_cents") * col("_cents")),
    }
    temp_cols = {
        f"_{name}_{offset}": agg_expr.over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1 - offset)
        )
        for name, agg_expr in aggs.items()
        for offset in (0, *windows)
    }
    temp_cols |= {
        f"_max_{size}": F.max(target).over(window_spec.rowsBetween(-size, -1))
        for size in windows
    }
    history = series.withColumn(
        "_cents", to_cents(target).try_cast("bigint").try_cast("decimal(16,0)")
    )
    history = history.withColumns(lag_cols | temp_cols)

    rolling_cols = {}
    for size in windows:
        count, total, sum_squares = (
            col(f"_{name}_0") - zero_if_null(f"_{name}_{size}") for name in aggs
        )
        variance_numerator = (count.cast("int") * sum_squares - total * total).cast(
            "double"
        )
        rolling_cols[f"roll_mean_{size}d"] = rounded_mean_money(
            total.cast("double"), count
        )
        rolling_cols[f"roll_std_{size}d"] = (
            rint(sqrt(try_divide(variance_numerator, count * (count - 1)))) / 100
        )
        rolling_cols[f"roll_max_{size}d"] = rounded(f"_max_{size}")
    return history.withColumns(rolling_cols).drop("_cents", *temp_cols)


def with_calendar_features(series: DataFrame) -> DataFrame:
    """Add date parts of ``ds`` (Monday is 0, ISO week numbers) and 0/1 flags for weekend, month end and Q4."""
    return series.withColumns(
        {
            "day_of_week": weekday("ds"),
            "day_of_month": dayofmonth("ds"),
            "week_of_year": weekofyear("ds"),
            "month": month("ds"),
            "quarter": quarter("ds"),
            "year": year("ds"),
            "is_weekend": (weekday("ds") >= 5).cast("int"),
            "is_month_end": (col("ds") == last_day("ds")).cast("int"),
            "is_q4": (quarter("ds") == 4).cast("int"),
        }
    )


def with_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the lag, rolling and calendar features."""
    return with_calendar_features(with_lag_and_rolling_features(series, keys))


def series_summary(
    series: DataFrame, keys: Sequence[str] = (), orders: str = "orders"
) -> DataFrame:
    """Return the day count, date range, mean and maximum revenue, and mean order count for each series."""
    agg_exprs = alias_columns(
        days=F.count("*"),
        first_day=F.min("ds"),
        last_day=F.max("ds"),
        avg_revenue=try_divide(sum_money("y"), F.count("y")),
        max_revenue=F.max("y"),
        avg_orders=avg(orders),
    )
    return series.groupBy(*keys).agg(*agg_exprs)


def _date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("ds")
