"""Small input tables covering the edge cases that their data contracts allow.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_DATA_FIELDS = {
    "customer_id": pa.string(),
    "date": _TIMESTAMP_TYPE,
    "issuing_date": _TIMESTAMP_TYPE,
    "transaction_amount": pa.float64(),
    "plan_type": pa.string(),
    "churn": pa.int32(),
}
_INPUT_FIELDS = {
    **dict.fromkeys(
        ["customer_id", "plan_type", "district", "payment_method"], pa.string()
    ),
    "age": pa.int32(),
    **dict.fromkeys(
        ["monthly_fee", "discount_rate", "usage_hours", "usage_growth"], pa.float64()
    ),
    "support_calls": pa.int32(),
    **dict.fromkeys(["payment_delay", "balance"], pa.float64()),
    **dict.fromkeys(["auto_renew", "terms_version"], pa.int32()),
}
SCHEMAS = {
    "activity": {"row_id": pa.int64(), **_DATA_FIELDS},
    "activity_feed": {
        "delivery_id": pa.int64(),
        "arrived_at": _TIMESTAMP_TYPE,
        "row_id": pa.int64(),
        **_DATA_FIELDS,
    },
    "activity_csv": {
        "row_id": pa.int64(),
        **dict.fromkeys(["file_name", "header", "line"], pa.string()),
    },
    "account_profiles": {
        "account_id": pa.int64(),
        **_INPUT_FIELDS,
        "churn": pa.int32(),
    },
    "score_log": {
        "score_id": pa.int64(),
        **dict.fromkeys(["model_name", "customer_id"], pa.string()),
        "scored_at": _TIMESTAMP_TYPE,
        **dict.fromkeys(["probability", "prediction", "label"], pa.float64()),
    },
    "explain_requests": {
        "request_id": pa.int64(),
        "account_id": pa.int64(),
        "requested_at": _TIMESTAMP_TYPE,
    },
    "probe_log": {
        "probe_id": pa.int64(),
        "account_id": pa.int64(),
        "changed": pa.list_(pa.string()),
        "probability": pa.float64(),
    },
}

_EDGE_CASE_STRINGS = [
    "",
    " ",
    " C1",
    "c1",
    "é",
    "e\u0301",
    "～",
    "😀",
    'a,"b"',
    "x/y=%2F+",
    "long " * 80,
]
_NOT_FINITE = [None, math.nan, math.inf, -math.inf]
# A North American DST gap, plus boundary values for the churn window and the as-of date.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 3, 12, 2, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 28, 23, 59, 59, 999999),
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
    datetime(2024, 3, 1, 0, 0, 0, 1),
    datetime(2021, 6, 1),
]
_HEADERS = [
    "customer_id,date,issuing_date,transaction_amount,plan_type,churn",
    'note,churn,"plan_type",issuing_date,date,transaction_amount,customer_id',
    "date,row_id,customer_id,plan_type,transaction_amount,issuing_date,churn,note,note",
]
_BAD_HEADERS = [
    "",
    "customer_id,date",
    _HEADERS[0] + ",date",
    _HEADERS[0].upper(),
    _HEADERS[0] + ',"',
]
_EDGE_CASE_FIELDS = {
    "date": [
        "2023-02-30",
        "2023-7-4",
        "2023-01-01 24:00:00",
        "2023-01-01T10:00",
        " 2023-01-01",
    ],
    "issuing_date": [
        "2023-01-01 23:59:60",
        "2023-01-01\n",
        "२०२३-01-01",
        "1582-10-10",
        "0001-01-01",
    ],
    "transaction_amount": [
        '"12,50"',
        "1e999",
        "inf",
        "1d",
        "0x10",
        ".5",
        "5.",
        "+1E-3",
        ".",
    ],
    "churn": ["yes", "2", "1.00", "1.0", "0.0", " 1"],
    "plan_type": [
        '"open',
        'mid"dle',
        '"a"b',
        '"two\nlines"',
        "a\rb",
        '""""',
        '"a\\"',
        "a\\b",
    ],
    "customer_id": ['""', '"NA"', "na"],
    "note": ['"' + 'said ""no"", ' * 2000 + '"'],
    "row_id": ["7"],
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every input table to ``output_dir``. Tables without rows are written empty."""
    for name, fields in SCHEMAS.items():
        records = [
            dict(zip(fields, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseRowGenerator:
    """Generates seeded random rows with skewed keys.

    One customer, one model and one probed account each have about a third of their table's rows.
    """

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        """Generate rows for every table, keyed by table name."""
        row_ids = self._random.sample(range(-50, 5000), 1500)
        return {
            "activity": [(row_id, *self._transaction()) for row_id in row_ids[:1200]],
            "activity_feed": self._repeated(
                [self._delivery(i, row_ids[1000:]) for i in range(400)]
            ),
            "activity_csv": [(row_id, *self._line()) for row_id in row_ids],
            "account_profiles": [self._account(i) for i in range(900)],
            "score_log": self._repeated([self._score(i) for i in range(1200)]),
            "explain_requests": [
                (i, key, None) for i, key in enumerate([3, 3, 8, 21, None, -4])
            ],
            "probe_log": [self._probe(i) for i in range(900)],
        }

    def _either(self, default, edge_cases: list, probability: float = 0.15):
        return (
            self._random.choice(edge_cases)
            if self._random.random() < probability
            else default
        )

    def _repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        return self._random.sample(rows, len(rows))

    def _customer(self) -> str | None:
        customer_id = f"C{int(self._random.expovariate(1 / 25))}"
        return self._either(
            self._either(customer_id, [None, *_EDGE_CASE_STRINGS]), ["C7"], 0.34
        )

    def _time(self) -> datetime | None:
        day = datetime(2023, 1, 1) + timedelta(days=self._random.randrange(0, 440, 2))
        offset = self._either(
            timedelta(), [timedelta(hours=23), timedelta(microseconds=-1)], 0.3
        )
        timestamp = self._either(day + offset, [None, *_EDGE_CASE_TIMESTAMPS])
        return self._either(timestamp, [datetime(2023, 9, 1)])

    def _plan(self) -> str | None:
        tier = self._random.choice(["Basic", "Standard", "Premium", None])
        return self._either(tier, ["premium", "Premium ", *_EDGE_CASE_STRINGS])

    def _label(self) -> int | None:
        return self._either(self._random.randint(0, 1), [None, None, -1, 2])

    def _transaction(self) -> tuple:
        amount = self._either(
            round(self._random.uniform(-40, 200), 2), [0.0, 100.0, -100.0, 0.1]
        )
        amount = self._either(amount, _NOT_FINITE, 0.25)
        return (
            self._customer(),
            self._time(),
            self._time(),
            amount,
            self._plan(),
            self._label(),
        )

    def _delivery(self, delivery_id: int, row_ids: list[int]) -> tuple:
        arrived_at = datetime(2024, 3, self._random.randint(1, 3))
        return (
            delivery_id,
            arrived_at,
            self._random.choice(row_ids),
            *self._transaction(),
        )

    def _line(self) -> tuple[str, str, str]:
        values = dict(zip(_DATA_FIELDS, self._transaction()))
        header = self._random.choice(_HEADERS)
        fields = []
        for name in header.replace('"', "").split(","):
            value = values.get(name)
            text = (
                self._random.choice(["", "NA", "#N/A"]) if value is None else str(value)
            )
            if '"' in text or self._random.random() < 0.2:
                text = '"' + text.replace('"', '""') + '"'
            fields.append(self._either(text, _EDGE_CASE_FIELDS[name], 0.04))
        line = ",".join(fields)
        return (
            self._either(
                "export-1.csv",
                ["export-2.csv", "_hidden", "", *_EDGE_CASE_STRINGS[-4:]],
            ),
            self._either(header, _BAD_HEADERS, 0.01),
            self._either(line, ["", " ", line + ",", line[:20], header], 0.05),
        )

    def _account(self, account_id: int) -> tuple:
        gauss = self._random.gauss
        delay = round(self._random.expovariate(1 / 9), 1)
        churn = int(self._random.random() < (0.95 if delay > 12 else 0.05))
        return (
            account_id,
            self._customer(),
            self._plan(),
            self._either(f"d{self._random.randrange(300)}", _EDGE_CASE_STRINGS),
            None,
            self._either(self._random.randint(18, 80), [None, 999]),
            self._either(self._random.choice([25.0, 50.0, 100.0]), _NOT_FINITE),
            self._either(0.0, [0.125, -0.0, None]),
            self._either(gauss(30, 10), _NOT_FINITE, 0.4),
            self._random.choice(_NOT_FINITE),
            self._random.randrange(4),
            self._either(delay, [None], 0.01),
            1e6 + gauss(0, 100),
            self._random.randint(0, 1),
            self._either(3, [None]),
            self._either(churn, [None, None, None, -1], 0.2),
        )

    def _score(self, score_id: int) -> tuple:
        model = self._either(
            "BoostedV2",
            [None, "Forest", "forest", "GapRule", *_EDGE_CASE_STRINGS],
            0.55,
        )
        probability = self._either(
            round(self._random.random(), 2), [0.0, 1.0, 1.5, *_NOT_FINITE]
        )
        label = 0 if model == "GapRule" else self._label()
        prediction = 0 if model in ("GapRule", "Forest") else self._label()
        return (
            score_id,
            model,
            self._customer(),
            self._time(),
            probability,
            prediction,
            label,
        )

    def _probe(self, probe_id: int) -> tuple:
        account_id = self._either(
            int(self._random.expovariate(1 / 6)), [1, 1, 1, 1, None], 0.4
        )
        changed = self._random.choices(
            [*_INPUT_FIELDS, "AGE", None], k=self._random.randrange(6)
        )
        probability = (
            0.7 - 0.4 * ("payment_delay" in changed) + self._random.uniform(-0.1, 0.1)
        )
        probability = 0.3 if account_id == 2 else probability
        probability = self._either(probability, [-0.1, *_NOT_FINITE], 0.05)
        return probe_id, account_id, self._either(changed, [None], 0.05), probability
