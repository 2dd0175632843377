"""Parse and validate change data capture (CDC) messages.

A message is a JSON envelope, optionally wrapped in a `payload` field, with an `op`, a `source` and
the row's `before` and `after` images. Deletes use the `before` image and all other operations use
`after`. The first matching condition determines a message's outcome and reason:

    skipped       tombstone   the value is null
    failed_parse  bad_json    the value cannot be parsed as a JSON object
    skipped       no_op       the op is missing
    skipped       no_image    the image is missing or empty
    failed_parse  no_key      the table is unknown, or the image lacks its primary key
    failed_apply  null_key    the primary key is null
    failed_apply  bad_value   a value cannot be cast to its column type

Any other message is `processed`. Decoding never raises on malformed content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import make_version
from rowtide.functions.wire import (
    preserve_field_precision_sql,
    preserve_json_precision_sql,
    is_complete,
    parse_document,
    sorted_members_sql,
    try_cast_sql,
)
from rowtide.operators.frames import with_pushdown_barrier, spread
from rowtide.schema import COLUMN_TYPES, INTEGER, MONEY, TABLES, TIME, SourceTable

TOPIC_TABLE = "substring_index(kafka_topic, '.', -1)"

IS_PROCESSED = "reason IS NULL"
IS_FAILED = "outcome IN ('failed_parse', 'failed_apply')"
# Matches messages that identify a table and a key, whether or not their values are valid.
IS_EVENT = "parse_fault IS NULL"
# Column holding the target table of a processed message; null for all other messages.
APPLIED_TO = "applied_to"

_HEADER_SCHEMA = "struct<op:string, ts_ms:bigint, source:struct<table:string, ts_ms:bigint, snapshot:string>>"


def parse_messages(messages: DataFrame, *tables: SourceTable) -> DataFrame:
    """Add the envelope fields and `parse_fault` to messages, filtering to `tables` if given.

    `image` maps field names to string values. Use `envelope_sql` to read other envelope paths.
    """
    if not tables:
        return _with_image(_with_header(messages))
    table_names_sql = ", ".join(repr(table.name) for table in tables)
    # A message's table comes from its topic or its payload, where the name may be Unicode-escaped.
    # Prefilter to avoid parsing messages that cannot match.
    payload_filters = [
        f"""contains(message_value, '"{table.name}"')""" for table in tables
    ]
    candidate_filters = [
        f"{TOPIC_TABLE} IN ({table_names_sql})",
        *payload_filters,
        r"contains(message_value, r'\u00')",
    ]
    candidates = _with_header(messages.where(" OR ".join(candidate_filters)))
    return _with_image(candidates.where(f"source_table IN ({table_names_sql})"))


def decode(messages: DataFrame, *tables: SourceTable) -> DataFrame:
    """Parse and validate messages, adding `outcome`, `reason` and `unfit_fields`."""
    return _validate_messages(parse_messages(messages, *tables))


def get_processed_changes(messages: DataFrame, *tables: SourceTable) -> DataFrame:
    """Decode messages and return those whose outcome is 'processed'."""
    return decode(messages, *tables).where(IS_PROCESSED)


def envelope_sql(path: str, data_type: str = "variant") -> str:
    """Return SQL that extracts a path such as '.before' from a parsed envelope; '' is the root."""
    wrapped_sql, unwrapped_sql = (
        f"try_variant_get(document, '$[0]{prefix}{path}', '{data_type}')"
        for prefix in (".payload", "")
    )
    return f"if(is_wrapped, {wrapped_sql}, {unwrapped_sql})"


def envelope_json_sql(path: str) -> str:
    """Return SQL for an envelope path as compact JSON with sorted keys, or null if missing."""
    json_path_sql = f"if(is_wrapped, '$.payload{path}', '${path}')"
    return preserve_json_precision_sql(
        f"to_json({envelope_sql(path)})", "message_value", json_path_sql
    )


def with_json_texts(parsed: DataFrame) -> DataFrame:
    """Add the envelope as `raw_json`, and its images as `before_json` and `after_json`.

    All three are compact JSON with sorted keys. A missing or null image becomes ''.
    """
    wrapped_sql = sorted_members_sql("message_value", '(?<=[{,])"payload":', r"\}\z")
    unwrapped_sql = sorted_members_sql("message_value", r"\A", r"\z")
    members_sql = f"CASE WHEN header IS NULL THEN NULL WHEN is_wrapped THEN {wrapped_sql} ELSE {unwrapped_sql} END"

    def build_json_sql(from_members_sql: str, path: str) -> str:
        return f"if(cardinality(members) > 0, {from_members_sql}, {envelope_json_sql(path)})"

    def build_image_sql(image_name: str) -> str:
        key_prefix = f'"{image_name}":'
        member_sql = (
            f"get(filter(members, member -> startswith(member, '{key_prefix}')), 0)"
        )
        json_sql = build_json_sql(
            f"substring({member_sql}, {len(key_prefix) + 1})", f".{image_name}"
        )
        return f"coalesce(nullif({json_sql}, 'null'), '') AS {image_name}_json"

    raw_json_sql = build_json_sql("concat('{', array_join(members, ','), '}')", "")
    return (
        parsed.withColumn("members", F.expr(members_sql))
        .selectExpr(
            "*",
            build_image_sql("before"),
            build_image_sql("after"),
            f"{raw_json_sql} AS raw_json",
        )
        .drop("members")
    )


def value_sql(column: str) -> str:
    """Return SQL that casts a source column in a decoded message to its declared type."""
    return try_cast_sql(f"image['{column}']", COLUMN_TYPES[column])


def values(*columns: str) -> list[str]:
    """Return select expressions that cast source columns to their declared types."""
    return [f"{value_sql(column)} AS {column}" for column in columns]


def by_table_sql(sql_by_table: dict[SourceTable, str]) -> str:
    """Return a SQL CASE expression on `source_table` that is null for unlisted tables."""
    cases = " ".join(
        f"WHEN '{table.name}' THEN {sql}" for table, sql in sql_by_table.items()
    )
    return f"CASE source_table {cases} END"


def column_names_sql(names: list[str]) -> str:
    """Return SQL for an array of column names."""
    return f"CAST(array({', '.join(map(repr, names))}) AS array<string>)"


KEY_COLUMN = by_table_sql({table: repr(table.key) for table in TABLES})
SOURCE_COLUMNS = by_table_sql(
    {table: column_names_sql(list(table.columns)) for table in TABLES}
)


def _with_header(messages: DataFrame) -> DataFrame:
    documents = with_pushdown_barrier(
        spread(messages), document=parse_document(F.try_validate_utf8("message_value"))
    )
    flagged_documents = with_pushdown_barrier(
        documents,
        is_wrapped=F.expr("try_variant_get(document, '$[0].payload') IS NOT NULL"),
    )
    messages_with_header = with_pushdown_barrier(
        flagged_documents,
        header=F.when(
            is_complete("document"), F.expr(envelope_sql("", _HEADER_SCHEMA))
        ),
    )
    return messages_with_header.selectExpr(
        "*",
        f"coalesce(nullif(header.source.table, ''), {TOPIC_TABLE}) AS source_table",
        "header.op",
        "if(header.op = 'd', 1, 0) AS is_deleted",
        "coalesce(header.ts_ms, 0) AS event_ts_ms",
        "coalesce(nullif(header.source.ts_ms, 0), header.ts_ms, 0) AS source_ts_ms",
        "coalesce(nullif(header.source.snapshot, ''), 'false') AS snapshot",
        "arrived_at AS ingested_at",
    ).withColumn("version", make_version(F.col("source_ts_ms"), F.col("kafka_offset")))


def _with_image(messages_with_header: DataFrame) -> DataFrame:
    before_sql, after_sql = (
        envelope_sql(path, "map<string,string>") for path in (".before", ".after")
    )
    json_path_sql = (
        "concat(if(is_wrapped, '$.payload.', '$.'), if(op = 'd', 'before', 'after'))"
    )
    image_sql = preserve_field_precision_sql(
        f"if(op = 'd', {before_sql}, {after_sql})", "message_value", json_path_sql
    )
    messages_with_image = with_pushdown_barrier(
        messages_with_header, image=F.expr(image_sql), key_column=F.expr(KEY_COLUMN)
    )
    return messages_with_image.selectExpr(
        "*",
        "coalesce(image[key_column], 'None') AS primary_key",
        """CASE
            WHEN message_value IS NULL THEN 'tombstone'
            WHEN header IS NULL THEN 'bad_json'
            WHEN coalesce(op, '') = '' THEN 'no_op'
            WHEN image IS NULL OR cardinality(image) = 0 THEN 'no_image'
            WHEN key_column IS NULL OR NOT map_contains_key(image, key_column) THEN 'no_key'
            WHEN version IS NULL THEN 'bad_json'
        END AS parse_fault""",
    )


def _invalid_fields_sql(data_type: str) -> str:
    columns_sql = by_table_sql(
        {table: column_names_sql(table.columns_of_type(data_type)) for table in TABLES}
    )
    cast_sql = try_cast_sql("image[name]", data_type)
    return (
        f"filter({columns_sql}, name -> image[name] IS NOT NULL AND {cast_sql} IS NULL)"
    )


def _validate_messages(parsed: DataFrame) -> DataFrame:
    invalid_arrays_sql = ", ".join(
        _invalid_fields_sql(data_type) for data_type in (MONEY, INTEGER, TIME)
    )
    validated = with_pushdown_barrier(
        parsed, unfit_fields=F.expr(f"concat({invalid_arrays_sql})")
    )
    reason = F.expr("""CASE
            WHEN parse_fault IS NOT NULL THEN parse_fault
            WHEN image[key_column] IS NULL THEN 'null_key'
            WHEN cardinality(unfit_fields) > 0 THEN 'bad_value'
        END""")
    return with_pushdown_barrier(validated, reason=reason).selectExpr(
        "*",
        """CASE
            WHEN reason IS NULL THEN 'processed'
            WHEN reason IN ('tombstone', 'no_op', 'no_image') THEN 'skipped'
            WHEN reason IN ('bad_json', 'no_key') THEN 'failed_parse'
            ELSE 'failed_apply'
        END AS outcome""",
        f"if(reason IS NULL, source_table, NULL) AS {APPLIED_TO}",
    )
