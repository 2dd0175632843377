"""Decoding single messages. The broken messages here are made up for the tests."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from rowtide.functions.wire import sorted_members_sql
from rowtide.history.audit import find_changed_fields
from rowtide.ingest import jobs, state
from rowtide.ingest.envelope import (
    get_processed_changes,
    decode,
    envelope_json_sql,
    values,
    with_json_texts,
)
from rowtide.schema import INVENTORY, ORDERS, POSITION_KEY
from rowtide.sources.messages import (
    from_kafka_records,
    build_kafka_options,
    read_messages,
)
from tests.support import (
    assert_matches_sql_definition,
    make_change_message,
    write_messages,
    make_message,
    read_rows,
    records,
    collect_sorted_rows,
)

ORDER = {"order_id": "o"}
INSERT_EVENT = {"op": "c", "after": ORDER}

PARSE_OUTCOME_CASES = [
    (None, "skipped", "tombstone"),
    ("", "failed_parse", "bad_json"),
    ("{bad", "failed_parse", "bad_json"),
    ("5", "failed_parse", "bad_json"),
    ([INSERT_EVENT], "failed_parse", "bad_json"),
    (json.dumps(INSERT_EVENT) + "]", "failed_parse", "bad_json"),
    (json.dumps(INSERT_EVENT) + ",1", "failed_parse", "bad_json"),
    ("[" * 5000, "failed_parse", "bad_json"),
    ('{"op":"c","op":"c"}', "failed_parse", "bad_json"),
    ({**INSERT_EVENT, "payload": None}, "failed_parse", "bad_json"),
    ({**INSERT_EVENT, "ts_ms": 10**18}, "failed_parse", "bad_json"),
    ({"after": ORDER}, "skipped", "no_op"),
    ({"op": "", "after": ORDER}, "skipped", "no_op"),
    ({"OP": "c", "after": ORDER}, "skipped", "no_op"),
    ({"op": "d", "before": None, "after": ORDER}, "skipped", "no_image"),
    ({"op": "u", "after": {}, "source": {"table": "coupons"}}, "skipped", "no_image"),
    ({**INSERT_EVENT, "source": {"table": "coupons"}}, "failed_parse", "no_key"),
    ({**INSERT_EVENT, "source": {"table": "ORDERS"}}, "failed_parse", "no_key"),
    ({"op": "c", "after": {"currency": "USD"}}, "failed_parse", "no_key"),
    (
        {"op": "c", "after": {"order_id": None, "order_total": "x"}},
        "failed_apply",
        "null_key",
    ),
    ({"op": "c", "after": {**ORDER, "order_total": "x"}}, "failed_apply", "bad_value"),
    (INSERT_EVENT, "processed", None),
    (f" {json.dumps(INSERT_EVENT)}\n", "processed", None),
    ({"schema": {}, "payload": INSERT_EVENT}, "processed", None),
    ({"op": "x", "after": ORDER}, "processed", None),
    ({"op": "d", "before": ORDER}, "processed", None),
    (
        {"op": "c", "after": {**ORDER, "price": "not a column of orders"}},
        "processed",
        None,
    ),
    ({"op": "u", "before": {"order_total": "x"}, "after": ORDER}, "processed", None),
]

NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
VALID_CAST_CASES = {
    (ORDERS, "order_total"): [
        (79, Decimal("79.00")),
        (5.6, Decimal("5.60")),
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("9999999999.99", Decimal("9999999999.99")),
        *(
            (invalid, None)
            for invalid in ["9999999999.995", "", "12,50", "NaN", "١٢", True, {}]
        ),
        ("1e-999999999", None),
    ],
    (INVENTORY, "quantity_on_hand"): [
        (-(2**31), -(2**31)),
        *((invalid, None) for invalid in [2**31, True, "many"]),
    ],
    (ORDERS, "created_at"): [
        ("2025-03-01T12:00:00Z", NOON),
        ("2025-03-01T17:30:00.000000+05:30", NOON),
        ("2025-03-01T13:00+01", NOON),
        ("20250301T070000-0500", NOON),
        ("2025-03-01T12:00:00,5Z", NOON.replace(microsecond=500_000)),
        *(
            (invalid, None)
            for invalid in ["2025-02-30T10:00:00Z", "2025-03-01", "now", "", 2025]
        ),
    ],
    (ORDERS, "currency"): [(12, "12"), (" a\n", " a\n")],
}


@pytest.fixture
def sent(spark, tmp_path):
    return lambda messages: read_messages(spark, write_messages(tmp_path, messages))


def test_first_failed_check_determines_outcome(sent):
    decoded_df = decode(
        sent(make_message(case[0], n) for n, case in enumerate(PARSE_OUTCOME_CASES))
    )
    outcomes = {
        n: outcome
        for n, *outcome in collect_sorted_rows(
            decoded_df, "kafka_offset", "outcome", "reason"
        )
    }
    assert [
        (case[0], *outcomes[n]) for n, case in enumerate(PARSE_OUTCOME_CASES)
    ] == PARSE_OUTCOME_CASES


@pytest.mark.parametrize(
    ("table", "column"),
    VALID_CAST_CASES,
    ids=[column for _, column in VALID_CAST_CASES],
)
def test_casts_valid_values_and_rejects_messages_with_invalid_values(
    sent, table, column
):
    cases = dict(enumerate(VALID_CAST_CASES[table, column]))
    messages_df = sent(
        make_change_message(table, "c", "id", n, **{column: raw_value})
        for n, (raw_value, _) in cases.items()
    )
    actual = dict(
        collect_sorted_rows(
            get_processed_changes(messages_df).selectExpr(
                "kafka_offset", *values(column)
            )
        )
    )
    assert actual == {
        n: expected for n, (_, expected) in cases.items() if expected is not None
    }


def test_applies_timestamp_fallbacks_and_derives_version(sent):
    messages = [
        make_message(
            {**INSERT_EVENT, "ts_ms": 7, "source": {"ts_ms": 5, "snapshot": True}},
            100_001,
        ),
        make_message(
            {**INSERT_EVENT, "ts_ms": 7, "source": {"ts_ms": 0, "snapshot": "last"}}, -4
        ),
        make_message({**INSERT_EVENT, "source": None}, 3),
    ]
    assert collect_sorted_rows(
        decode(sent(messages)), "event_ts_ms", "source_ts_ms", "version", "snapshot"
    ) == [
        (0, 0, 3, "false"),
        (7, 5, 500_001, "true"),
        (7, 7, 700_000, "last"),
    ]


def test_resolves_table_from_source_field_or_topic(sent):
    event_json = json.dumps({**INSERT_EVENT, "source": {"table": "orders"}})
    messages = [
        make_message(INSERT_EVENT, 0, topic="orders"),
        make_message(event_json, 1, topic="refunds"),
        make_message(
            event_json.replace('"orders"', '"\\u006frders"'), 2, topic="refunds"
        ),
        make_message({"op": "c", "after": {"refund_id": "orders"}}, 3, topic="refunds"),
    ]
    assert collect_sorted_rows(
        get_processed_changes(sent(messages), ORDERS), "kafka_offset"
    ) == [(0,), (1,), (2,)]


def test_offset_wraparound_resurrects_deleted_row_unless_commit_order_is_used(sent):
    messages_df = sent(
        [
            make_change_message(ORDERS, "c", "o", 99_999),
            make_change_message(ORDERS, "d", "o", 100_000),
        ]
    )
    assert collect_sorted_rows(state.get_latest_state(messages_df), "op") == [("c",)]
    assert collect_sorted_rows(
        state.get_latest_state(messages_df, state.COMMIT_ORDER), "op"
    ) == [("d",)]
    assert collect_sorted_rows(
        state.find_offset_wrap_conflicts(messages_df), "true_offset", "resurrected"
    ) == [(100_000, True)]


def test_fields_are_compared_as_json_values(sent):
    before = '{"order_id":"o","same":1e3,"absent":null,"kind":"5","tiny":1,"nested":1}'
    nested = '{"b":[2e1,"1.0E3"],"a":0}'
    after = (
        f'{{"order_id":"o","same":1000.00,"kind":5,"tiny":1.5e-7,"nested":{nested}}}'
    )
    audit_df = find_changed_fields(
        sent([make_message(f'{{"op":"u","before":{before},"after":{after}}}', 0)])
    )
    assert collect_sorted_rows(audit_df, "field_name", "old_value", "new_value") == [
        ("kind", "5", "5"),
        ("nested", "1", '{"a":0,"b":[20,"1.0E3"]}'),
        ("tiny", "1", "0.00000015"),
    ]


def test_raw_log_preserves_every_envelope_with_sorted_keys(cluster_like, hostile_dir):
    def assert_sorted_keys(pairs):
        assert [key for key, _ in pairs] == sorted(key for key, _ in pairs)
        return dict(pairs)

    def get_position_key(row):
        return tuple(row[column] for column in POSITION_KEY)

    log_df = jobs.raw_change_log(cluster_like, hostile_dir)
    assert_matches_sql_definition(
        log_df.drop("before_json", "after_json", "raw_json"), "raw_events", hostile_dir
    )
    source_messages = {
        get_position_key(row): row
        for row in read_rows(f"{hostile_dir}/change_messages.parquet")
    }
    for row in records(log_df):
        document = json.loads(source_messages[get_position_key(row)]["message_value"])
        envelope = document.get("payload", document)
        assert (
            json.loads(row["raw_json"], object_pairs_hook=assert_sorted_keys)
            == envelope
        )
        for field in ("before", "after"):
            image_json = row[f"{field}_json"]
            assert (image_json == "") == (envelope[field] is None)
            assert (
                json.loads(image_json or "null", object_pairs_hook=assert_sorted_keys)
                == envelope[field]
            )


def test_converts_kafka_records_to_messages(spark):
    valid_payload = json.dumps(INSERT_EVENT).encode()
    payloads = [valid_payload, valid_payload.replace(b'"o"', b'"\xff"')]
    kafka_df = spark.sql(
        f"""SELECT 'shop.public.orders' AS topic, 0 AS partition, CAST(offset AS bigint),
            CAST(NULL AS binary) AS key, value, timestamp_millis(0) AS timestamp
        FROM VALUES (0, X'{payloads[0].hex()}'), (1, X'{payloads[1].hex()}') AS t(offset, value)"""
    )
    decoded_df = decode(from_kafka_records(kafka_df))
    assert collect_sorted_rows(decoded_df, "kafka_offset", "reason") == [
        (0, None),
        (1, "bad_json"),
    ]
    options = build_kafka_options("broker:9092", "shop.public")
    assert options["startingOffsets"] == "earliest"
    assert len(set(options["subscribe"].split(","))) == 10


def test_sorts_simple_json_keys_without_variant_parsing(sent):
    payloads = [
        '{"b":{"z":"é:","y_":-1.5,"y":null},"a":{},"B":true}',
        '{"a":"1,2"}',
        '{"a": 1}',
    ]
    members_expr = sorted_members_sql("message_value", r"\A", r"\z")
    messages_df = sent(make_message(payload, n) for n, payload in enumerate(payloads))
    assert dict(
        messages_df.selectExpr("kafka_offset", f"{members_expr} AS members").collect()
    ) == {
        0: ['"B":true', '"a":{}', '"b":{"y":null,"y_":-1.5,"z":"é:"}'],
        1: [],
        2: [],
    }


def test_key_sorted_envelopes_match_reserialized_json(sent):
    numbers = [
        "0",
        "-0",
        "-0.5",
        "1.10",
        "1.0",
        "100",
        "0.00000001",
        "1e3",
        "9" * 18,
        "9" * 45,
    ]
    strings = [
        '""',
        '"a,"',
        '"{"',
        '"}"',
        '"é🙂\x7f/"',
        r'"\u0041\/"',
        r'"\",\"b\":"',
        '"null"',
    ]
    other_values = [
        "null",
        "true",
        "{}",
        "[]",
        "[2,1]",
        '{"b":1,"a":2}',
        '{"a b":1,"a":2}',
    ]
    envelopes = [
        envelope
        for value in [*numbers, *strings, *other_values]
        for envelope in (
            f'{{"op":"c","after":{{"x_":{value},"order_id":"o","x":{value},"before":1}}}}',
            f'{{"z":{value},"op":"u","before":{value},"after":{{"order_id":"o"}}}}',
        )
    ]
    templates = [
        "%s",
        '{"schema":{"a":[1]},"payload":%s}',
        '{"payload":%s,"z":{"payload":{"a":1}}}',
    ]
    payloads = [template % envelope for template in templates for envelope in envelopes]
    decoded_df = with_json_texts(
        decode(sent(make_message(payload, n) for n, payload in enumerate(payloads)))
    )
    reserialized_exprs = [
        f"{envelope_json_sql('.' + field)} AS {field}" for field in ("before", "after")
    ]
    columns = [
        "raw_json",
        "before_json",
        "after_json",
        f"{envelope_json_sql('')} AS raw",
        *reserialized_exprs,
    ]
    rows = records(decoded_df.selectExpr(*columns))
    assert len(rows) == len(payloads)
    for row in rows:
        for column in ("raw", "before", "after"):
            assert row[f"{column}_json"] == (
                "" if row[column] in (None, "null") else row[column]
            )
