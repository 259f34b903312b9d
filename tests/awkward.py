"""Synthetic input tables covering edge cases: ties, nulls, skewed keys and deliberately malformed values."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_invoice_line, make_raw_line, make_workbook
from tillworks.sources import tables

INPUT_TABLES = (
    tables.RAW_LINES,
    tables.INVOICE_LINES,
    tables.WORKBOOKS,
    tables.OUTLET_DAYS,
    tables.SCORED_CUSTOMERS,
    tables.CHURN_REQUESTS,
    tables.SAVED_FORECASTS,
    tables.METRIC_LOGS,
)
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
HEADERS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]
TEXTS = [
    *[
        None,
        "",
        " ",
        "Mug",
        "mug",
        " Mug\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "\\N",
        "null",
        "#note",
    ],
    *[
        "two\nlines",
        "two\r\nlines",
        "bare\rreturn",
        "\n",
        "end\r",
        "Žluť",
        "～",
        "\U0001f600",
        "\ufeffmark",
        "x" * 5000,
    ],
]
COUNTRIES = [
    None,
    "",
    "All",
    "Unknown",
    "Norvessa",
    "Norvessa",
    "Norvessa",
    "norvessa",
    "Åskerland",
    "Zembrany",
]
SEGMENTS = [None, "", "All", "Unknown", "Champions", "CHAMPIONS", "champions "]

# Timestamps in the DST gap and overlap, around the year boundary, and around the usual snapshot date.
EDGE_CASE_TIMESTAMPS = [
    datetime(2011, 3, 13, 2, 30),
    datetime(2010, 11, 7, 1, 30),
    datetime(2010, 12, 31, 23, 59, 59, 999999),
    datetime(2011, 1, 1),
    datetime(2011, 5, 31, 23, 59),
    datetime(2011, 6, 1),
    datetime(2011, 6, 1, 0, 0, 0, 1),
    datetime(2012, 2, 29, 12),
]


def write_table(output_dir, table, records):
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table.name}.parquet"
    )


def write_empty_tables(output_dir):
    for table in INPUT_TABLES:
        write_table(output_dir, table, [])
    return str(output_dir)


def write_edge_case_tables(output_dir):
    generators = (
        _generate_raw_lines,
        _generate_invoice_lines,
        _generate_workbooks,
        _generate_outlet_days,
        _generate_customers,
        _generate_requests,
        _generate_saved_forecasts,
        _generate_metric_logs,
    )
    for table, generate in zip(INPUT_TABLES, generators):
        write_table(output_dir, table, generate(random.Random(7)))
    return str(output_dir)


def _generate_invoice_lines(draw):
    lines = []
    for _ in range(900):
        invoice_ts = datetime(2010, 10, 1) + timedelta(
            days=draw.randrange(0, 500, 3), hours=draw.choice([0, 9, 23])
        )
        lines.append(
            make_invoice_line(
                invoice=draw.choice([None, "", "hot", "hot", str(draw.randrange(200))]),
                stock_code=draw.choice(
                    [
                        None,
                        "",
                        "HOT",
                        "HOT",
                        f"S{draw.randrange(70)}",
                        f"S{draw.randrange(70)}",
                    ]
                ),
                description=draw.choice(TEXTS),
                quantity=draw.choice([1, 1, 2, 3, 1000]),
                invoice_ts=invoice_ts,
                price=draw.choice([0.001, 0.05, 1.0, 2.55]),
                customer_id=draw.choice(
                    ["707", str(draw.randrange(60)), str(draw.randrange(300))]
                ),
                country=draw.choice(COUNTRIES),
                loaded_on=invoice_ts.date()
                + timedelta(days=draw.choice([0, 0, 0, 1, 200])),
            )
        )
    lines += [
        make_invoice_line(customer_id=f"t{i}", invoice_ts=ts, loaded_on=ts.date())
        for i, ts in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    sparse_fields = {
        "stock_code": "BARE",
        "invoice": None,
        "country": None,
        "description": None,
    }
    lines += [
        make_invoice_line(customer_id=customer_id, **sparse_fields)
        for customer_id in TEXTS[1:]
    ]
    return (
        lines
        + [lines[0]] * 450
        + [make_invoice_line()] * 2
        + [make_invoice_line(invoice=None, description=None)]
    )


def _generate_raw_lines(draw):
    numbers = [
        "6",
        "6.0",
        " 6 ",
        "+6",
        "6.",
        ".85",
        "1e2",
        "2.5",
        "0.545",
        "\xa03\u3000",
    ] * 4
    numbers += [
        None,
        "",
        "0",
        "-1",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "3,45",
        "1d",
        "0x10",
        "1_0",
        "٣",
        "1 2",
        ".",
    ]
    timestamps = [
        f"2011-{month:02d}-{day:02d} 09:30" for month in range(1, 13) for day in (3, 17)
    ]
    timestamps += ["2011-03-13 02:30:00", "\t2010-01-01 08:00\n", "2010-01-01 08:00:00"]
    timestamps += [None, "", "2011", "2011-01-01", "2011-1-1 8:00"]
    timestamps += ["2011-02-29 10:15", "2011-01-01 24:00", "2011-01-01T08:00"]
    stock_codes = [None, "", "a1", "A1\xa0", " post", "POSTER", "Bank Charges"]
    customer_ids = [None, "", ".0", "17.0", " 17\t", "17.0.0", "170"]
    lines = [
        make_raw_line(
            invoice=draw.choice(
                [None, "", "C1", " C1", "c1", "1001", "1001 ", str(draw.randrange(90))]
            ),
            stock_code=draw.choice([*stock_codes, f"s{draw.randrange(60)}"]),
            description=draw.choice(TEXTS),
            quantity=draw.choice(numbers),
            invoice_ts=draw.choice(timestamps),
            price=draw.choice(numbers),
            customer_id=draw.choice(
                [*customer_ids, *map(str, draw.sample(range(99), 5))]
            ),
            country=draw.choice([*COUNTRIES, " Norvessa "]),
            loaded_on=date(draw.choice([2010, 2011, 2012]), draw.choice([1, 12]), 31),
        )
        for _ in range(900)
    ]
    redelivered_lines = [line | {"loaded_on": date(2012, 6, 1)} for line in lines[:200]]
    existing_lines = [
        make_raw_line(quantity="6.0"),
        make_raw_line(invoice=None, description=None),
        make_raw_line(invoice="", description=""),
    ]
    return (
        lines
        + redelivered_lines
        + existing_lines
        + [make_raw_line(invoice="copied")] * 500
    )


def _generate_workbooks(draw):
    sale = [9001, "w1", "Vase", 2, datetime(2011, 4, 5, 10, 30), 4.35, 17, "Norvessa"]
    valid_xlsx = make_workbook(
        {
            "Year 2009-2010": [HEADERS, sale],
            "Year 2010-2011": [HEADERS, sale, [9002, *sale[1:]]],
        }
    )
    uploads = {
        "good.xlsx": valid_xlsx,
        "../up & out.xlsx": valid_xlsx,
        "cut.xlsx": valid_xlsx[:-30],
        "empty.xlsx": b"",
        "note.txt": valid_xlsx,
    }
    return [
        {"workbook_id": workbook_id, "file_name": name, "file_bytes": content}
        for workbook_id, (name, content) in enumerate(uploads.items(), start=-1)
    ]


def _generate_outlet_days(draw):
    weekly_pattern = [100, 120, 90, 110, 150, 200, 0]
    series = {
        "one day": [5.0],
        "only null": [None, None],
        "short": [draw.randrange(50) * 1.0 for _ in range(27)],
        "four weeks": [draw.randrange(50) * 1.0 for _ in range(28)],
        "constant": [19.99] * 100,
        "zero": [0.0] * 90,
        "weekly": [weekly_pattern[day % 7] + 0.1 for day in range(140)],
        "trend": [day * 0.1 for day in range(84)],
        "spike": [0.0] * 60 + [1e9] + [0.0] * 60,
        "late start": [0.0] * 99 + [3.0],
        "noisy": [
            draw.choice(
                [None, *[weekly_pattern[day % 7] + draw.randrange(30) * 1.0] * 9]
            )
            for day in range(400)
        ],
    }
    return [
        {
            "outlet_id": outlet_id,
            "ds": date(2011, 12, 25) + timedelta(days=day),
            "y": y and round(y, 2),
            "order_count": day % 3,
        }
        for outlet_id, (scenario, values) in enumerate(series.items())
        for day, y in enumerate(values)
        if scenario != "noisy" or day % 11 != 5
    ]


def _generate_customers(draw):
    return [
        {
            "customer_id": f"{draw.choice(['A', 'a', 'É', '～', '\U0001f600'])}{i}",
            "recency": draw.choice([1, 89, 90, 91, 400]),
            "frequency": 3,
            "monetary": draw.choice([0.0, 0.05, 10.25, draw.randrange(10**6) / 100]),
            "rfm_total": draw.choice([None, 3, 9, 15]),
            "segment": draw.choice([*SEGMENTS, f"rare {i % 90}"]),
            "cluster_no": 99 if i == 0 else draw.choice([None, -1, *range(7)]),
            "churned": draw.choice([None, 0, 0, 1]),
            "churn_prob": draw.choice([None, 0.0, 0.1, 0.4999, 0.5, 0.7, 0.8, 1.0]),
        }
        for i in range(411)
    ]


def _generate_requests(draw):
    known_ids = [
        customer["customer_id"] for customer in _generate_customers(random.Random(7))
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": draw.choice(EDGE_CASE_TIMESTAMPS),
            "customer_id": draw.choice(
                [
                    None,
                    "",
                    known_ids[1],
                    known_ids[1],
                    f"{known_ids[2]}.0",
                    f"\xa0{draw.choice(known_ids)}\t",
                ]
            ),
        }
        for request_id in range(600)
    ]
    return requests + requests[:50] + [requests[3]] * 300


def _generate_saved_forecasts(draw):
    raw_values = [
        None,
        "",
        "nan",
        "#VALUE!",
        "0",
        "0.00",
        "-3.5",
        "0.01",
        "0.02",
        " 7 ",
        "1e2",
        "100.25",
    ]
    days = [
        (date(2011, 12, 20) + timedelta(days=day)).isoformat()
        for day in range(0, 120, 2)
    ]
    row_types_by_series = {
        1: ["actual"] * 15 + ["forecast"] * 45,
        2: ["actual"] * 9,
        3: ["forecast"] * 2,
        4: ["other"],
    }
    valid_date_rows = [
        (series_id, day, row_type)
        for series_id, row_types in row_types_by_series.items()
        for day, row_type in zip(days, row_types)
    ]
    malformed_date_rows = [
        (1, "2011-02-30", "forecast"),
        (1, "2011-1-5", "actual"),
        (1, " 2011-12-20", "actual"),
        (5, "2011-13-01", "actual"),
        (5, "", "forecast"),
    ]
    return [
        {"series_id": series_id, "ds": day, "row_type": row_type}
        | {
            name: draw.choice(raw_values)
            for name in ("y_actual", *tables.PREDICTION_COLUMNS)
        }
        for series_id, day, row_type in valid_date_rows + malformed_date_rows
    ] + [{"series_id": 6, "ds": "2012-01-01", "row_type": "forecast"}]


def _generate_metric_logs(draw):
    def make_metric():
        metric = {
            "model": draw.choice([None, "a", "a", "A"]),
            "metric": draw.choice([None, "auc_roc", "mape", "silhouette", "f1"]),
        }
        return metric | draw.choice(
            [{}, *[{"value": value} for value in (None, 0.35, 0.8, 15, 15.01, -1e-7)]]
        )

    def make_entry():
        valid_timestamps = [
            "2011-03-13T02:30:00",
            "2011-03-13T02:30:00.000000",
            "2011-05-01T10:00:00.25",
        ]
        timestamp = draw.choice([None, "soon", *valid_timestamps])
        return {
            "timestamp": timestamp,
            "note": {"extra": [1]},
            "metrics": [make_metric() for _ in range(draw.randrange(6))],
        }

    full_log = json.dumps(
        [
            make_entry(),
            {},
            {"metrics": None},
            None,
            7,
            *[make_entry() for _ in range(60)],
        ],
        indent=2,
    )
    single_entry = json.dumps(
        {
            "timestamp": "2011-01-01T00:00:00",
            "metrics": [{"model": "m", "metric": "mape", "value": 1}],
        }
    )
    wrong_type_entry = single_entry.replace(
        "1}", '"high"}, {"metric": "f1", "value": 2}'
    )
    texts = [full_log, f" \n[{single_entry}]\n", f"[{wrong_type_entry}]", "[]"]
    texts += [
        None,
        "",
        "null",
        single_entry,
        full_log[:-2],
        f"[{single_entry}] x",
        f"[{single_entry}][]",
    ]
    return [{"log_id": log_id, "log_text": text} for log_id, text in enumerate(texts)]
