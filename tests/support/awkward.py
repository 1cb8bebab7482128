"""Generate an edge-case dataset with nulls, ties, duplicates, near-duplicate strings and skewed keys.

Hot keys account for a third of the rows. All data, including the malformed records, is synthetic.
"""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pyarrow.parquet as pq

from tests.support.frames import create_arrow_table, parse_utc
from tillhouse.sources.datasets import DATASETS, get_dataset_path

_CODES = [
    "",
    "a1",
    "A1 ",
    "post",
    "É9",
    "😀",
    "～",
    *(f"P{number}" for number in range(25)),
]
_NAMES = [
    None,
    "",
    " ",
    "MUG",
    " mug  lid",
    "mug lid",
    "crème",
    "CRÈME",
    "Zebra",
    "😀",
    "～",
    'a "b"\nc',
]
_CUSTOMERS = [None, "0", "9", "10", *map(str, range(100, 112))]
_COUNTRIES = [None, "", "ALBRENIA", "Albrenia ", "Norvask"]
_BOUNDARY_DATES = [
    "2022-12-31",
    "2023-03-25 12:00",
    "2023-04-01 14:00",
    "2023-04-05",
    "2023-09-01",
    "2024-02-29",
]
_TIMES = [
    parse_utc(boundary) + timedelta(seconds=offset)
    for boundary in _BOUNDARY_DATES
    for offset in (-0.000001, 0, 1_800, 86_400, 28 * 86_400)
]
_DATES = [time.date() for time in _TIMES]
_AMOUNTS = [None, *map(Decimal, ("0", "-5", "0.01", "-0.01", "12.5", "5.01", "5.02"))]


class _RandomDataGenerator(Random):
    def skewed(self, hot_value, alternatives):
        return hot_value if self.random() < 1 / 3 else self.choice(alternatives)

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def invoice(self):
        return self.skewed(
            "1",
            [f"{prefix}{n}" for prefix in ("", "", "C", "c", " C") for n in range(20)],
        )

    def with_repeats(self, row_factory, count):
        rows = [row_factory(self) for _ in range(count)]
        return rows + self.choices(rows[:20], k=count // 4)


def _random_staged_line(dice):
    edge_case_times = [
        "2023-02-30",
        "2023-04-01",
        "2023-04-01T23:30:00-02:00",
        "31/03/2023 10:00",
        "01.04.2023",
    ]
    return {
        "invoice": dice.mostly(dice.invoice(), [None, "", "9" * 21, "😀" * 20]),
        "stock_code": dice.skewed(
            "A1", [*_CODES, None, "POST", "BANK CHARGES", "X" * 21]
        ),
        "description": dice.skewed("mug", _NAMES),
        "quantity": dice.mostly(
            "3", [None, "", "-2", "6.0", " 1e2", "2.5", "1,200", "2147483647", "3e9"]
        ),
        "invoice_date": dice.mostly(
            dice.choice(_TIMES).isoformat(), [None, " ", "45017.5", *edge_case_times]
        ),
        "price": dice.mostly(
            "1.005", [None, "0", "-1.005", "£2,55", "NaN", "9999999999.99", "1e10"]
        ),
        "customer_id": dice.skewed(
            "7.0", [*_CUSTOMERS, "", "NaN", "null", "007", "9.9", "1e19"]
        ),
        "country": dice.skewed("Albrenia", [*_COUNTRIES, "x" * 100, "x" * 101]),
    }


def _random_core_line(dice):
    invoice = dice.invoice()
    stock_code = dice.skewed("A1", _CODES)
    return {
        "invoice_no": invoice,
        "stock_code": stock_code,
        "description": (
            f"item {stock_code}"
            if stock_code.startswith("P1")
            else dice.skewed("mug", _NAMES)
        ),
        "quantity": dice.mostly(2, [0, -1, -3, 1, 2**31 - 1, -(2**31)]),
        "unit_price": Decimal(
            dice.mostly("2.50", ["0", "-1", "0.50", "0.51", "12.49", "12.50"])
        ),
        "total_amount": (
            None if stock_code == "P0" else dice.skewed(Decimal(5), _AMOUNTS)
        ),
        "customer_id": "100" if invoice.endswith("2") else dice.skewed("7", _CUSTOMERS),
        "country": dice.skewed("Albrenia", _COUNTRIES),
        "transaction_timestamp": dice.skewed(_TIMES[6], _TIMES),
        "is_cancellation": dice.mostly(invoice.startswith("C"), [None, True, False]),
    }


def _random_quarantined_line(dice):
    fields = {
        "invoice_no": dice.mostly(dice.invoice(), [None, "12"]),
        "stock_code": dice.choice(_CODES),
        "customer_id": dice.choice([None, "", "NaN", "null", "100", "7"]),
        "country": dice.choice(_COUNTRIES),
        "transaction_timestamp": dice.choice(
            [None, "soon", "2023-03-31T23:30:00.000-02:00"]
        ),
        "total_amount": dice.choice(
            [None, 1.005, -1.005, 3.0149999999999997, 1e-7, 12345678.905, "n/a"]
        ),
        "note": {"invoice_no": "12"},
    }
    record = json.dumps(
        {name: value for name, value in fields.items() if dice.random() < 0.9}
    )
    return {
        "rejection_reason": dice.choice(["Missing", "missing"]),
        "rejected_at": dice.choice([None, *_TIMES[:3]]),
        "original_data": dice.mostly(
            record, [record[:-1], "", "null", "{}", "[1]", "not a record"]
        ),
    }


def _random_event(dice):
    return {
        "event_id": dice.skewed(1, [None, None, *range(60)]),
        "user_id": dice.mostly(1, [None, 2]),
        "ip_address": dice.mostly("192.0.2.1", [None, "", "unknown"]),
        "amount": dice.choice(_AMOUNTS),
        "event_type": dice.skewed(
            "purchase", [None, "view", "refund", "Refund", "purchase "]
        ),
        "country": dice.skewed("Albrenia", _COUNTRIES),
    }


def _random_embedding(dice):
    invalid_vectors = [
        None,
        [],
        [0, 0, 0],
        [math.nan, 1, 1],
        [math.inf, 1, 1],
        [-math.inf, 1, 1],
        [None, 1, 1],
    ]
    tied_vectors = [[1, 2], [1, 2, 2], [2, 4, 4]]
    return dice.mostly(
        [dice.uniform(-1, 1) for _ in range(3)], invalid_vectors + tied_vectors * 3
    )


def _random_profile(dice):
    kind = dice.choice(["customer", "product"])
    key = dice.choice(
        _CODES if kind == "product" else ["7", "unknown", *_CUSTOMERS[1:]]
    )
    return {"kind": kind, "entity_key": key, "embedding": _random_embedding(dice)}


def _random_question(dice):
    return {
        "question": "Who keeps ordering the mug?",
        "kind": dice.choice([None, "customer", "product", "Product"]),
        "country": dice.skewed(None, [*_COUNTRIES, "Albrenia", "Nowhere"]),
        "from_date": dice.skewed(None, _DATES),
        "until_date": dice.skewed(None, _DATES),
        "embedding": _random_embedding(dice),
    }


def write_edge_case_dataset(data_dir):
    dice = _RandomDataGenerator(0)
    batch_ids = [-1, 2, 3, 10]
    run_times = [None, parse_utc("2023-11-30"), parse_utc("2023-12-01")]
    valid_fields = {
        "invoice": "5",
        "stock_code": "P2",
        "quantity": "1",
        "price": "1",
        "batch_id": 4,
    }
    tables_needing_ids = {
        "raw_transactions": [
            *(
                {**row, "batch_id": dice.choice(batch_ids)}
                for row in dice.with_repeats(_random_staged_line, 500)
            ),
            {**valid_fields, "invoice_date": "2023-04-01", "customer_id": "7"},
            valid_fields,
            {"batch_id": 5},
        ],
        "clean_transactions": [
            {**row, "processed_at": dice.choice(run_times)}
            for row in dice.with_repeats(_random_core_line, 500)
        ],
        "invalid_transactions": dice.with_repeats(_random_quarantined_line, 300),
        "profile_vectors": dice.with_repeats(_random_profile, 120),
        "questions": dice.with_repeats(_random_question, 60),
    }
    tables = {
        name: [
            {**row, DATASETS[name].key: id_}
            for id_, row in zip(dice.sample(range(2**40), 999), rows)
        ]
        for name, rows in tables_needing_ids.items()
    } | {
        "raw_events": dice.with_repeats(_random_event, 120),
        "clean_events": dice.with_repeats(_random_event, 100),
        "invalid_events": dice.with_repeats(_random_event, 20),
        "stored_daily_summary": [
            {"sales_date": date(2023, 3, day), "order_count": day} for day in (1, 25)
        ],
        "stored_product_metrics": [
            {"stock_code": "A1"},
            {
                "stock_code": "P0",
                "description": "old",
                "total_revenue": 9,
                "cancellation_rate": 7,
            },
            {"stock_code": "P3 ", "transaction_count": 4, "last_sold_at": _TIMES[0]},
        ],
        "workbooks": [],
    }
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(DATASETS[name], rows), get_dataset_path(data_dir, name)
        )
    return str(data_dir)
