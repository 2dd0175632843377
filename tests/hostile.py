"""Generate a small random marketplace dataset with frequent edge cases.

All data, including the corrupted messages, is synthetic. IDs, timestamps and values come from small
pools to produce ties, deletes, reinserts, changed foreign keys and events exactly on hour, day and
deadline boundaries. Keys are skewed: the first ID of each table accounts for a third of its rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

from rowtide.schema import INTEGER, MONEY, ORDERS, TABLES, TIME, SourceTable
from tests.support import write_messages, to_epoch_ms, write_rows, write_warehouse

_STORED_BASE_TIMES = [
    datetime(2025, 2, 14, 19, 30, tzinfo=timezone.utc),
    datetime(2025, 2, 15, tzinfo=timezone.utc),
    datetime(2025, 3, 9, 5, tzinfo=timezone.utc),
    datetime(2025, 3, 19, tzinfo=timezone.utc),
]
_MESSAGE_BASE_TIMES = [
    _STORED_BASE_TIMES[-1],
    datetime(2025, 4, 1, tzinfo=timezone.utc),
]

_NUM_IDS = 24
_TEXTS = ["", " ", "plain", "Plain", 'it\'s "quoted"\t\n\\', "żółć", "～", "\U0001f600"]
_VALUE_POOLS = {
    "status": ["ACTIVE", "ACTIVE", "ACTIVE", "INACTIVE", "active"],
    "order_status": ["CREATED", "PAID", "CANCELLED", "CANCELLED", "cancelled"],
    "payment_status": [
        "PENDING",
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
        "REFUNDED",
        "SUCCESS ",
    ],
    "payment_method": ["CARD", "COD", "VOUCHER"],
    "refund_status": ["REQUESTED", "COMPLETED", "COMPLETED"],
    "shipment_status": ["PENDING", "SHIPPED", "LOST"],
    "movement_type": ["SALE", "SALE", "SALE", "RESTOCK"],
    "currency": ["USD", "US", "€€€"],
    "email": ["", " ", " A@x.example", "Ä@x.example", "ä@x.example"]
    + [f"{name}@x.example" for name in ["a", *range(60)]],
}
_NULLABLE_COLUMNS = {("stock_movements", "order_id"), ("shipments", "carrier")}
_INVALID_VALUES = {
    MONEY: ["", "12,50", "$5.00", True, "12345678901.00"],
    INTEGER: ["many", 2**31, False],
    TIME: ["2025-02-30T10:00:00Z", "31/03/2025 10:00", 1742342400000],
}


def write(output_dir: Path, seed: int) -> str:
    """Write the version tables, an extract of orders and the messages."""
    rng = random.Random(seed)
    versions = {table.name: _generate_versions(rng, table) for table in TABLES}
    sorted_orders = sorted(
        versions["orders"], key=lambda row: (row["version"], row["ingested_at"])
    )
    extract = {row["order_id"]: row for row in sorted_orders if rng.random() < 0.6}
    extract["only here"] = {**_generate_row(rng, ORDERS), "order_id": "only here"}
    write_rows(output_dir / "source_orders.parquet", ORDERS.columns, extract.values())
    write_warehouse(output_dir, **versions)
    return write_messages(output_dir, _generate_messages(rng))


def _id(rng: random.Random, spare: int = 0) -> str:
    return "0" if rng.random() < 1 / 3 else str(rng.randrange(_NUM_IDS + spare))


def _generate_timestamp(rng: random.Random, base_times: list[datetime]) -> datetime:
    minutes = rng.choice([-30, -10, -5, 0, 5, 10, 20, 30])
    jitter_ms = rng.choice([0, 0, 0, 1, -1])
    return rng.choice(base_times) + timedelta(minutes=minutes, milliseconds=jitter_ms)


def _generate_row(rng: random.Random, table: SourceTable) -> dict:
    def generate_value(name: str, data_type: str) -> object:
        if (table.name, name) in _NULLABLE_COLUMNS and rng.random() < 0.3:
            return None
        if name.endswith("_id"):
            return _id(rng, spare=0 if name == table.key else 3)
        if data_type == TIME:
            is_null = rng.random() < (0.85 if name == "deleted_at" else 0.2)
            return None if is_null else _generate_timestamp(rng, _STORED_BASE_TIMES)
        if data_type == MONEY:
            return Decimal(
                rng.choice(["0", "10", "10", "10.01", "-2.5", "9999999999.99"])
            )
        if data_type == INTEGER:
            return rng.choice([-7, -1, 0, 0, 2, 5, 5, 9])
        return rng.choice(_VALUE_POOLS.get(name, _TEXTS))

    return {
        name: generate_value(name, data_type)
        for name, data_type in table.columns.items()
    }


def _generate_versions(rng: random.Random, table: SourceTable) -> list[dict]:
    rows, row = {}, _generate_row(rng, table)
    for _ in range(90):
        row = row if rng.random() < 0.25 else _generate_row(rng, table)
        committed_at = _generate_timestamp(rng, _STORED_BASE_TIMES)
        version = to_epoch_ms(committed_at) * 100_000 + rng.choice([0, 0, 1, 99_999])
        ingested_at = committed_at + timedelta(
            microseconds=rng.choice([0, 0, 1500, 3e8, 2e11, -500])
        )
        is_deleted = int(rng.random() < 0.15)
        metadata = {
            "is_deleted": is_deleted,
            "version": version,
            "ingested_at": ingested_at,
        }
        rows[row[table.key], version, ingested_at] = {**row, **metadata}
    return _with_duplicates(rng, list(rows.values()))


def _generate_row_image(rng: random.Random, table: SourceTable) -> dict:
    image = {}
    for name, value in _generate_row(rng, table).items():
        data_type = table.columns[name]
        random_draw = rng.random()
        if random_draw < 0.02:
            continue
        if value is None or random_draw < 0.05:
            image[name] = None
        elif data_type in _INVALID_VALUES and random_draw < 0.07:
            image[name] = rng.choice(_INVALID_VALUES[data_type])
        elif data_type == MONEY:
            image[name] = rng.choice(
                [str(value), str(value), float(value), "1.005", "-1.005"]
            )
        elif data_type == TIME:
            tz = timezone(timedelta(minutes=rng.choice([0, 330, -300])))
            image[name] = value.astimezone(tz).isoformat().replace("+00:00", "Z")
        else:
            image[name] = (
                int(value) if name.endswith("_id") and random_draw > 0.9 else value
            )
    extra_fields = {
        "note": rng.choice(_TEXTS),
        "Note": 1.5,
        "a.b c": {"z": [1, None], "a": True},
    }
    return image | {
        name: value for name, value in extra_fields.items() if rng.random() < 0.1
    }


def _generate_envelope(
    rng: random.Random, table: SourceTable, last_images: dict
) -> dict:
    op = rng.choice("ccccuuuuddrxD")
    after = _generate_row_image(rng, table)
    row_key = (table.name, str(after.get(table.key)))
    before = rng.choice(
        [last_images.get(row_key, after)] * 4
        + [_generate_row_image(rng, table), {}, None]
    )
    last_images[row_key] = after
    commit_ts_ms = to_epoch_ms(_generate_timestamp(rng, _MESSAGE_BASE_TIMES))
    source = {
        "table": rng.choice(
            [table.name] * 30 + ["", None, table.name.upper(), "coupons"]
        ),
        "ts_ms": rng.choice([commit_ts_ms] * 15 + [0, None]),
        "snapshot": rng.choice(["false", "last", "", None, True]),
    }
    return {
        "op": rng.choice([op] * 40 + ["", None]),
        "before": before,
        "after": None if op == "d" else after,
        "source": rng.choice([source] * 30 + [None]),
        "ts_ms": rng.choice([commit_ts_ms + 5, None]),
    }


def _generate_messages(rng: random.Random) -> list[dict]:
    messages, offsets, last_images = [], {}, {}
    for table in rng.choices(TABLES, k=1200):
        envelope = _generate_envelope(rng, table, last_images)
        body = {"schema": {}, "payload": envelope} if rng.random() < 0.2 else envelope
        text = json.dumps(body, ensure_ascii=rng.random() < 0.5)
        malformed_values = [
            None,
            text[:-9],
            text + " x",
            f"[{text}]",
            "",
            "null",
            '{"payload":null}',
        ]
        topic = table.name if rng.random() < 0.95 else rng.choice(TABLES).name
        topic_partition = (f"shop.public.{topic}", rng.randrange(2))
        offsets[topic_partition] = offsets.get(topic_partition, 99_960) + rng.choice(
            [1, 1, 1, 3]
        )
        arrived_at = _generate_timestamp(rng, _MESSAGE_BASE_TIMES) + timedelta(
            microseconds=rng.choice([0, 750])
        )
        messages.append(
            {
                "kafka_topic": topic_partition[0],
                "kafka_partition": topic_partition[1],
                "kafka_offset": offsets[topic_partition],
                "message_key": rng.choice([None, json.dumps({table.key: _id(rng)})]),
                "message_value": (
                    rng.choice(malformed_values) if rng.random() < 0.05 else text
                ),
                "arrived_at": arrived_at,
            }
        )
    republished = [
        {
            **message,
            "kafka_offset": message["kafka_offset"] + rng.choice([100_000, 2**32]),
        }
        for message in rng.sample(messages, 40)
    ]
    return _with_duplicates(rng, messages + republished)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows
