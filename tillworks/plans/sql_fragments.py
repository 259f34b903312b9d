"""Shared DuckDB SQL fragments. They use decimals and integers where the library uses doubles."""


def sum_money(amount: str) -> str:
    """Return SQL that sums ``amount`` exactly as a decimal and casts the result to a double."""
    return f"sum(({amount})::DECIMAL(18, 2))::DOUBLE"


def to_cents(amount: str) -> str:
    return f"(({amount})::DECIMAL(18, 2) * 100)::HUGEINT"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two non-negative integers, rounding half to even."""
    quotient = f"(({numerator}) // nullif({denominator}, 0))"
    twice_remainder = f"2 * (({numerator}) % nullif({denominator}, 0))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > ({denominator}))::INT)"


def trim_whitespace(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def parse_number(column: str) -> str:
    value = f"TRY_CAST({trim_whitespace(column)} AS DOUBLE)"
    pattern = r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(column)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_timestamp(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace(column)}, '{pattern}') THEN TRY_CAST({trim_whitespace(column)} AS TIMESTAMP) END"


def days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def mode_by_key(key: str, value: str) -> str:
    """Return a query for each key's most frequent non-null value in the ledger."""
    return f"""
    SELECT {key}, {value} FROM invoice_lines WHERE {value} IS NOT NULL GROUP BY {key}, {value}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, {value}) = 1"""
