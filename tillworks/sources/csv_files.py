"""CSV reader and writer for lossless round trips.

By default, Spark trims whitespace, conflates nulls with empty strings, truncates microseconds and splits rows at
quoted newlines. Here, null is an empty field and an empty string is ``""``, as other tools expect.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so cap the file size to limit the input of each read task.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing if their headers or values do not match ``schema``."""
    # Spark also reads any string equal to ``nullValue`` as null. A random sentinel ensures only empty fields are null.
    strict_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**CSV_OPTIONS, **strict_options).csv(path)
