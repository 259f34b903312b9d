"""Model metric history parsed from the JSON logs of multiple deployments (``log_id, log_text``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
)

from tillworks.functions.columns import with_pushdown_barrier, alias_columns
from tillworks.functions.text import parse_iso_timestamp
from tillworks.operators.evaluation import meets_target

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One schema per nesting level, so that a type mismatch nulls only that value rather than the whole log.
_LOG_SCHEMA = "entries array<string>, complete boolean"
_ENTRY_SCHEMA = "timestamp string, metrics array<string>"
_METRIC_SCHEMA = "model string, metric string, value double"


def unreadable_logs(logs: DataFrame) -> DataFrame:
    """Return the ids of logs whose text is null or is not a single complete JSON array."""
    return logs.filter(_parse_entries().isNull()).select("log_id")


def flatten_logs(logs: DataFrame) -> DataFrame:
    """Return one row per logged metric, with its position in the log and whether it met its target."""
    entries_df = logs.select(
        "log_id", posexplode(_parse_entries()).alias("entry_at", "entry")
    )
    entries_df = entries_df.withColumn(
        "entry",
        with_pushdown_barrier(from_json("entry", _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)),
    )
    run_ts = parse_iso_timestamp("entry.timestamp").alias("run_ts")
    timestamped_df = entries_df.select("log_id", "entry_at", run_ts, "entry.metrics")
    metrics_df = timestamped_df.select(
        "*", posexplode("metrics").alias("metric_at", "logged")
    )
    position_cols = alias_columns(
        entry_no=col("entry_at") + 1, metric_no=col("metric_at") + 1
    )
    parsed_df = metrics_df.withColumn(
        "logged",
        with_pushdown_barrier(
            from_json("logged", _METRIC_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    history_df = parsed_df.select("log_id", *position_cols, "run_ts", "logged.*")
    return history_df.withColumn(
        "meets_target", meets_target(col("metric"), col("value"))
    )


def get_latest_metrics(history_df: DataFrame) -> DataFrame:
    """Return the latest value, previous value and run count per log, model and metric.

    Values with the same timestamp are deduplicated, keeping the last. Each window partition is bounded by one log.
    """
    keys = ["log_id", "model", "metric"]
    valid_df = history_df.dropna(subset=["run_ts", "model", "metric", "value"])
    run_window = Window.partitionBy(*keys).orderBy("run_ts", "entry_no", "metric_no")
    is_superseded = lead("run_ts").over(run_window).eqNullSafe(col("run_ts"))
    deduplicated_df = valid_df.withColumn("superseded", is_superseded).filter(
        ~col("superseded")
    )
    numbered_df = deduplicated_df.select(
        *keys,
        row_number().over(run_window).cast("bigint").alias("runs"),
        "run_ts",
        "value",
        lag("value").over(run_window).alias("previous_value"),
        lead("run_ts").over(run_window).alias("next_run"),
    )
    latest_df = numbered_df.filter(col("next_run").isNull()).drop("next_run")
    return latest_df.withColumn(
        "meets_target", meets_target(col("metric"), col("value"))
    )


def _parse_entries() -> Column:
    """Parse ``log_text`` into an array of JSON strings, one per entry, or null if it is malformed.

    ``from_json`` accepts a single object as an array and ignores trailing content after the first value.
    Wrapping the text in an object with a trailing sentinel field ensures that only one complete array parses.
    """
    wrapped_json = concat(lit('{"entries": '), "log_text", lit(', "complete": true}'))
    parsed = F.filter(
        array(from_json(wrapped_json, _LOG_SCHEMA, _STRICT_JSON_OPTIONS)),
        lambda log: log["complete"],
    )
    return get(parsed, 0)["entries"]
