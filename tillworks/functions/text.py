"""Trimming and strict parsing of string columns. Values that cannot be parsed become null."""

import math
import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    left,
    length,
    lit,
    nanvl,
    regexp_extract,
    regexp_replace,
    rtrim,
    substring,
    when,
)

from tillworks.functions.columns import ColumnOrName, to_column
from tillworks.settings import TIME_FORMATS

# Characters with the Unicode White_Space property: six control characters plus the separators, which end at U+3000.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if unicodedata.category(character).startswith("Z")
)

# Spark's casts are lenient ('1d', 'NaN', a bare year), so values are validated against these patterns first.
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIMESTAMP = DATE + r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?"

# Fast path: most values match these much cheaper patterns, and the cast alone validates them correctly.
PLAIN_DECIMAL = r"[0-9.]++"
PLAIN_TIMESTAMP = r"[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"

# Timestamp format tokens, mapped to the regex for their digits.
TIME_FIELDS = {"yyyy": "(?!0000)[0-9]{4}"}
TIME_FIELDS |= dict.fromkeys(
    ["MM", "dd", "HH", "mm", "ss"], "[0-9]{2}"
) | dict.fromkeys("MdH", "[0-9]{1,2}")


def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    # Nearly all values start and end with a visible ASCII character, and checking that is much cheaper than trimming.
    is_trimmed = to_column(text).between("!", "~") & substring(text, -1, 1).between(
        "!", "~"
    )
    return when(is_trimmed, to_column(text)).otherwise(btrim(text, lit(WHITE_SPACE)))


def remove_suffix(text: Column, suffix: str) -> Column:
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    # An overflowing exponent parses as infinity. Modulo infinity turns that into NaN and leaves finite values as is.
    return nanvl(_parse(text, PLAIN_DECIMAL, DECIMAL, "double") % math.inf, lit(None))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Dates are keys, so whitespace padding is rejected to avoid collisions."""
    return when(to_column(text).rlike(rf"\A{DATE}\z"), to_column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName, time_format: str = TIME_FORMATS[0]) -> Column:
    """Parse a valid ``timestamp_ntz`` using a format of ``TIME_FIELDS`` tokens, literals and ``[optional parts]``.

    Spark's built-in parser is unsuitable: it either converts through the session time zone or raises on invalid input.
    """
    tokens = re.findall(r"y+|M+|d+|H+|m+|s+|.", time_format)
    fields = "".join(token[0] for token in tokens if token in TIME_FIELDS)
    unknown_tokens = [
        token
        for token in tokens
        if token.isalpha() and token not in (*TIME_FIELDS, "T")
    ]
    if unknown_tokens or sorted(fields) not in map(sorted, ["yMd", "yMdHm", "yMdHms"]):
        raise ValueError(
            f"'{time_format}' must name a day, or a day and a time, by {', '.join(TIME_FIELDS)}."
        )
    token_patterns = {name: f"({digits})" for name, digits in TIME_FIELDS.items()} | {
        "[": "(?:",
        "]": ")?",
    }
    pattern = "".join(token_patterns.get(token, re.escape(token)) for token in tokens)
    if time_format == TIME_FORMATS[0]:
        return _parse(text, PLAIN_TIMESTAMP, pattern, "timestamp_ntz")
    # Put the fields in the order the cast expects. Non-matching input is reduced to just the separators.
    replacement = re.sub(
        "[yMdHms]",
        lambda m: f"${fields.index(m[0]) + 1}" if m[0] in fields else "",
        "y-M-d H:m:s",
    )
    normalized = regexp_replace(
        text, rf"(?Us)\A(?:\s*+{pattern}\s*+|.*)\z", replacement
    )
    return rtrim(normalized, lit(": ")).try_cast("timestamp_ntz")


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with no time zone and optional fractional seconds."""
    return _parse(text, PLAIN_TIMESTAMP, ISO_TIMESTAMP, "timestamp_ntz")


def _parse(
    text: ColumnOrName, fast_pattern: str, full_pattern: str, data_type: str
) -> Column:
    match = regexp_extract(text, rf"(?U)\A\s*+({full_pattern})\s*+\z", 1)
    return (
        when(to_column(text).rlike(rf"\A{fast_pattern}\z"), to_column(text))
        .otherwise(match)
        .try_cast(data_type)
    )
