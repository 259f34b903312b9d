"""Explicit schemas for all stored tables. The library never infers types from data."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table definition. ``made_by`` names the pipeline step that writes it, or is ``None`` for external tables."""

    name: str
    columns: dict[str, str]
    format: str = "parquet"
    made_by: str | None = None
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def only(self, *names: str) -> "Table":
        """Return a copy of this definition with only the given columns."""
        return replace(self, columns={name: self.columns[name] for name in names})


# The eight columns of an invoice line, with their types after cleaning.
LINE_COLUMNS = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "double",
    "invoice_ts": "timestamp_ntz",
    "price": "double",
    "customer_id": "string",
    "country": "string",
}
RAW_LINE_COLUMNS = dict.fromkeys(LINE_COLUMNS, "string")
SALE_COLUMNS = LINE_COLUMNS | {"line_total": "double"}

_MEASURE_COLUMNS = {
    "customer_id": "string",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "double",
}
_SCORE_COLUMNS = {
    "r_score": "int",
    "f_score": "int",
    "m_score": "int",
    "rfm_score": "string",
    "rfm_total": "int",
}
_PERIOD_SALES_COLUMNS = {
    "ds": "date",
    "y": "double",
    "orders": "bigint",
    "items": "double",
}
PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# External source tables.
RAW_LINES = Table("raw_lines", RAW_LINE_COLUMNS | {"loaded_on": "date"})
INVOICE_LINES = Table(
    "invoice_lines", SALE_COLUMNS | {"quantity": "bigint", "loaded_on": "date"}
)
WORKBOOKS = Table(
    "workbooks",
    {"workbook_id": "bigint", "file_name": "string", "file_bytes": "binary"},
)
OUTLET_DAYS = Table(
    "outlet_days",
    {"outlet_id": "bigint", "ds": "date", "y": "double", "order_count": "bigint"},
)
SCORED_CUSTOMERS = Table(
    "scored_customers",
    _MEASURE_COLUMNS
    | {
        "rfm_total": "int",
        "segment": "string",
        "cluster_no": "int",
        "churned": "int",
        "churn_prob": "double",
    },
)
CHURN_REQUESTS = Table(
    "churn_requests",
    {"request_id": "bigint", "requested_at": "timestamp_ntz", "customer_id": "string"},
)
SAVED_FORECASTS = Table(
    "saved_forecasts",
    {"series_id": "bigint"}
    | dict.fromkeys(["ds", "y_actual", *PREDICTION_COLUMNS, "row_type"], "string"),
)
METRIC_LOGS = Table("metric_logs", {"log_id": "bigint", "log_text": "string"})

# Tables passed between pipeline steps. Quantities are doubles because cleaning preserves fractional values.
RAW = Table(
    "raw",
    {"workbook_id": "bigint", "sheet_name": "string", "sheet_row": "int"}
    | RAW_LINE_COLUMNS,
    made_by="ingest",
)
CLEAN = Table(
    "clean",
    SALE_COLUMNS
    | {
        "year": "int",
        "month": "int",
        "day_of_week": "int",
        "hour": "int",
        "date": "date",
    },
    made_by="clean",
    partition_by=("year", "month"),
)
RFM = Table(
    "rfm",
    _MEASURE_COLUMNS | _SCORE_COLUMNS | {"segment": "string"},
    "csv",
    made_by="features",
)
DAILY = Table("daily", _PERIOD_SALES_COLUMNS, "csv", made_by="features")
WEEKLY = Table("weekly", _PERIOD_SALES_COLUMNS, "csv", made_by="features")
SKU_DAILY = Table(
    "sku_daily",
    {"stock_code": "string", "ds": "date", "y": "double", "qty": "double"},
    "csv",
    made_by="features",
)
CLUSTERED = Table(
    "clustered",
    RFM.columns | {"cluster": "int", "cluster_label": "string"},
    made_by="segmentation",
)
FORECAST = Table(
    "forecast",
    {"ds": "date"}
    | dict.fromkeys(["y_actual", *PREDICTION_COLUMNS], "double")
    | {"type": "string"},
    "csv",
    made_by="forecasting",
)
CHURN = Table(
    "churn",
    RFM.columns | {"churned": "int", "churn_prob": "double", "churn_label": "int"},
    made_by="churn",
)
INVENTORY = Table(
    "inventory",
    {
        "stock_code": "string",
        "avg_daily_demand": "double",
        "std_daily_demand": "double",
        "max_daily_demand": "double",
        "total_sold": "double",
        "days_with_sales": "bigint",
        "safety_stock": "bigint",
        "lead_time_demand": "bigint",
        "reorder_point": "bigint",
        "risk_tier": "string",
        "description": "string",
        "primary_country": "string",
        "total_revenue": "double",
    },
    "csv",
    made_by="inventory",
)

# Written on demand, outside the pipeline.
PROFILE = Table(
    "customer_profile",
    RFM.columns
    | {
        "avg_order_value": "double",
        "avg_items_per_order": "double",
        "country": "string",
    },
    "csv",
)

# Report input tables, in order of preference. Customer tables are ordered from most to least enriched.
SALES_TABLES = (CLEAN, INVOICE_LINES)
CUSTOMER_TABLES = (CHURN, SCORED_CUSTOMERS, CLUSTERED, RFM)
CLUSTER_TABLES = (CLUSTERED, SCORED_CUSTOMERS)
