"""Small synthetic banking dataset covering the edge cases the library must handle."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortwise.schemas import FEATURES, TRANSACTION_COLUMNS

NAN, INF = float("nan"), float("inf")
END = datetime(2024, 2, 29, 5, 30)
LAST_LOAD = datetime(2024, 3, 4, 6)
SKEWED_CUSTOMER_ID = -7
N_CUSTOMERS = 1_200

_TRANSACTION_SCHEMA = pa.schema(
    {
        "txn_id": pa.int64(),
        "customer_id": pa.int64(),
        "transaction_date": pa.timestamp("us"),
        "amount": pa.float64(),
        "channel": pa.string(),
        "product_type": pa.string(),
        "balance": pa.float64(),
        "age": pa.int64(),
        "tenure_months": pa.int64(),
        "loaded_at": pa.timestamp("us"),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "campaign_id": pa.int64(),
        "customer_id": pa.int64(),
        "sent_at": pa.timestamp("us"),
        "list_score": pa.float64(),
        "responded": pa.int32(),
        "recorded_at": pa.timestamp("us"),
    }
)
_EDGE_CASE_VALUES = {
    "customer_id": [None],
    "transaction_date": [
        None,
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 2, 28, 5, 30),
    ],
    "amount": [None, NAN, INF, -INF, 0.0],
    "channel": [None, "Digital", "digital ", ""],
    "product_type": [None, "", "LOAN", "dépôt", "de\u0301po\u0302t", "terms, " * 900],
    "balance": [None, NAN, -INF],
    "age": [None],
    "tenure_months": [None],
}


def write_edge_case_warehouse(output_dir: Path) -> None:
    rng = np.random.default_rng(5)
    transactions = _make_transactions(rng)
    tables = {
        "bank_transactions": _add_duplicates(
            pa.Table.from_pylist(transactions, _TRANSACTION_SCHEMA), rng
        ),
        "campaign_responses": _add_duplicates(
            pa.Table.from_pylist(_make_responses(transactions, rng), _RESPONSE_SCHEMA),
            rng,
        ),
        "csv_export_lines": _make_csv_lines(transactions),
        "crm_customers": _make_crm(),
        "app_usage": _make_app_usage(rng),
        "campaigns": _make_campaigns(),
        "start_centres": _make_start_centres(),
        "saved_models": _make_saved_models(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def _random_choice(rng: np.random.Generator, values: list):
    return values[rng.integers(len(values))]


def _add_duplicates(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    is_identical_customer = np.array(
        [
            customer is not None and customer % 3 == 0
            for customer in table["customer_id"].to_pylist()
        ]
    )
    return pa.concat_tables(
        [table, table.filter((rng.random(len(table)) < 0.05) & ~is_identical_customer)]
    )


def _make_transaction(customer: int, rng: np.random.Generator) -> dict:
    profile = customer % 4
    row = {
        "customer_id": customer,
        "transaction_date": END - timedelta(hours=int(rng.integers(2, 24 * 760))),
        "amount": round(rng.lognormal(3 + profile / 2, 0.4), 2),
        "channel": _random_choice(rng, ["digital"] * profile + ["branch", "atm"]),
        "product_type": _random_choice(
            rng, ["checking", "savings", "credit_card", "loan"][: profile + 1]
        ),
        "balance": round(rng.normal(1000 * profile, 400), 2),
        "age": 25 + 12 * profile + int(rng.integers(4)),
        "tenure_months": 10 + 30 * profile + int(rng.integers(9)),
    }
    return {
        name: (
            _random_choice(rng, _EDGE_CASE_VALUES[name])
            if rng.random() < 0.02
            else value
        )
        for name, value in row.items()
    }


def _make_transactions(rng: np.random.Generator) -> list[dict]:
    """Generate transactions where one skewed customer has a third of the rows and a third of customers have identical data."""
    template_row = dict(
        zip(
            TRANSACTION_COLUMNS,
            [0, END - timedelta(40), 32.0, "atm", "savings", 512.0, 30, 16],
        )
    )
    rows = [template_row | {"customer_id": None, "transaction_date": END}]
    for customer in range(N_CUSTOMERS):
        if customer % 3 == 0:
            rows.append(template_row | {"customer_id": customer})
        elif customer % 5 == 0:
            dense_cluster_fields = {
                "customer_id": customer,
                "channel": "digital",
                "age": int(rng.normal(60, 4)),
            }
            rows.append(
                template_row
                | dense_cluster_fields
                | {"balance": round(rng.normal(2500, 350), 2)}
            )
        else:
            rows += [
                _make_transaction(customer, rng) for _ in range(rng.integers(1, 9))
            ]
    rows += [_make_transaction(SKEWED_CUSTOMER_ID, rng) for _ in range(len(rows) // 2)]
    rows += [
        template_row | {"customer_id": 2**62 + index, name: None}
        for index, name in enumerate(TRANSACTION_COLUMNS[1:])
    ]
    for row, txn_id in zip(rows, rng.permutation(len(rows)).tolist()):
        delay = timedelta(
            days=int(rng.integers(80)) if rng.random() < 0.2 else 0, minutes=30
        )
        row.update(
            txn_id=txn_id,
            loaded_at=min((row["transaction_date"] or END) + delay, LAST_LOAD),
        )
    return rows


def _assign_segment(customer: int) -> int | None:
    return (
        [0, 0, 0, 1, 2, 3, 4, None, 1, 2, 3, 4, -1][customer % 13]
        if customer > 1
        else 8
    )


def _make_responses(transactions: list[dict], rng: np.random.Generator) -> list[dict]:
    """Generate campaign responses with three responders in segment 2, one in segment 3 and none in segment 4.

    Some offers have exactly the same timestamp as a transaction.
    """
    responders_by_segment = {2: [4, 9, 17], 3: [5], 4: []}
    transaction_times = [
        row["transaction_date"]
        for row in transactions
        if row["customer_id"] == SKEWED_CUSTOMER_ID
    ]
    rows = []
    for customer in [
        *range(N_CUSTOMERS - 90),
        *range(N_CUSTOMERS - 90),
        *[SKEWED_CUSTOMER_ID, None, 99_999] * 150,
    ]:
        sent_at = _random_choice(rng, transaction_times)
        sent_at = sent_at and sent_at + timedelta(_random_choice(rng, [0, -30, 365]))
        responded = _random_choice(rng, [0] * 12 + [1, 1, None, -1, 9])
        if customer and _assign_segment(customer) in responders_by_segment:
            responded = int(
                customer in responders_by_segment[_assign_segment(customer)]
            )
        rows.append(
            {
                "response_id": len(rows),
                "campaign_id": _random_choice(rng, [1, 2, 3] * 6 + [4, 77, None]),
                "customer_id": customer,
                "sent_at": sent_at,
                "list_score": _random_choice(
                    rng,
                    [0.5, 0.5, round(rng.random(), 2), rng.random(), NAN, None, -0.0],
                ),
                "responded": responded,
                "recorded_at": (sent_at or END) + timedelta(int(rng.integers(40))),
            }
        )
    return rows


def _make_csv_lines(transactions: list[dict]) -> pa.Table:
    def format_lines(
        rows: list[dict], columns: list[str], null_value: str, quote: str = ""
    ) -> list[str]:
        cells = [
            columns,
            *(
                [
                    null_value if row.get(name) is None else str(row[name])
                    for name in columns
                ]
                for row in rows
            ),
        ]
        return [",".join(f"{quote}{cell}{quote}" for cell in row) for row in cells]

    default_columns = list(TRANSACTION_COLUMNS)
    # Intentionally malformed synthetic CSV lines.
    malformed_lines = [
        "",
        ",",
        "1,2023-02-30",
        '2,,1.5,"open',
        '3,,1.5,"a"b',
        "4,,,,,,,,",
        ",".join(default_columns),
        "5,,1e3",
        " 6",
    ]
    files = {
        "a.csv": format_lines(transactions[0::3], default_columns, "")
        + malformed_lines,
        "B 100%+/é.csv": format_lines(
            transactions[1::3], ["memo", *reversed(default_columns), "age"], "NA", '"'
        ),
        "_c.csv": format_lines(transactions[2::3], default_columns, "null"),
        "lacking.csv": format_lines(
            transactions[:9], ["Customer_ID", *default_columns[1:-1]], ""
        ),
        "header_only.csv": [",".join(default_columns)],
        "blank_first.csv": ["", ",".join(default_columns), "7"],
    }
    rows = [
        (name, 3 * index - 2, line)
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ]
    return pa.table(
        [range(len(rows)), *zip(*rows)],
        ["line_id", "file_name", "line_no", "line_text"],
    )


def _make_crm() -> pa.Table:
    customers = [SKEWED_CUSTOMER_ID, *range(2, N_CUSTOMERS + 20)]
    segments = pa.array(map(_assign_segment, customers), pa.int32())
    branches = [[10, 10, 11, None, customer][customer % 5] for customer in customers]
    return pa.table(
        {"customer_id": customers, "segment": segments, "branch_id": branches}
    )


def _make_app_usage(rng: np.random.Generator) -> pa.Table:
    customers = np.arange(100, N_CUSTOMERS + 50)
    minutes = [None, NAN, INF, *rng.exponential(1 + 9 * (customers[3:] % 2))]
    return pa.table(
        {
            "log.ins": pa.array(rng.poisson(3 + 20 * (customers % 3)), pa.int32()),
            "customer_id": customers,
            "session `minutes`": minutes,
            "point": pa.array(rng.random(len(customers)), pa.float32()),
            "terms_version": np.full(len(customers), 0.1),
        }
    )


def _make_campaigns() -> pa.Table:
    return pa.table(
        {
            "campaign_id": [1, 2, 3, 4, 5],
            "campaign_name": ["Spring", None, "Autumn", "Winter", "Planned"],
            "offer": ["credit_card", "checking", "credit_card", None, "loan"],
            "starts_on": [date(2023, month, 1) for month in range(1, 6)],
        }
    )


def _make_start_centres() -> pa.Table:
    """Build initial centroids, including two identical ones and an outlier that produces an empty cluster."""
    rows = [
        [40, 1, 30, 30, 0, 0, 1, 500, 30, 15],
        [90, 5, 400, 90, 30, 0.6, 3, 3000, 60, 100],
        [90, 5, 400, 90, 30, 0.6, 3, 3000, 60, 100],
        [9000, 5, 400, 90, 30, 0.6, 3, -90_000, 60, 100],
    ]
    return pa.table(
        {"centre_id": [40, 3, 12, 7]} | dict(zip(FEATURES, np.array(rows, float).T))
    )


def _make_saved_models(rng: np.random.Generator) -> pa.Table:
    """Generate models with up to ten features in random order; segment 8's scores saturate at 0 or 1."""
    rows = []
    for day, feature_counts in {
        5: {0: 10, 8: 3},
        12: {0: 7, 1: 10, 4: 5},
        19: {0: 10, 1: 2, 2: 7, 8: 4, -1: 3, 9: 1},
    }.items():
        for segment, n_features in feature_counts.items():
            rows.append(
                {
                    "model_id": len(rows),
                    "saved_on": date(2024, 2, day),
                    "segment": np.int32(segment),
                    "features": rng.permutation(FEATURES)[:n_features].tolist(),
                    "means": rng.normal(20, 9, n_features),
                    "scales": rng.uniform(200, 900, n_features)
                    * (1e-40 if segment == 8 else 1),
                    "coefficients": rng.normal(0, 1, n_features),
                    "intercept": rng.normal(),
                }
            )
    return pa.Table.from_pylist(rows)
