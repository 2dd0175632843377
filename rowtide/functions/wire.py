"""JSON parsing helpers for CDC messages. Invalid values become null instead of raising errors."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.schema import INTEGER, MONEY, TEXT, TIME

_DECIMAL = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"

# ISO 8601 timestamps with a time zone. The first pattern is the format Spark can cast directly;
# the second also accepts basic format, omitted seconds and a decimal comma.
_COMMON_ISO_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_ANY_ISO_TIME = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)\z"
)

_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-\d][-+\d.eE]*+|[^-"\d]++'
# Captures the tokens before the next integer that exceeds decimal precision, then the integer.
_NEXT_LONG_NUMBER = rf"\G((?:(?!-?\d{{39,}}+(?![.eE]))(?:{_JSON_TOKEN}))*+)(-?\d++)"
_FLOAT_NOTATION = r"\dE|\.0(?!\d)"
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340

# "Plain" JSON is compact, at most two levels deep, and formatted exactly like a serialized variant.
# Its strings contain no escapes, braces or commas, so it is safe to split on braces and commas.
_PLAIN_SCALAR = (
    r'"[^"\\{},]*+"|null|true|false|(?:0|-?[1-9]\d{0,17}+)(?:\.\d{1,18}+(?<!0))?+'
)
_PLAIN_RECORD = rf'\{{(?:"\w++":(?:{_PLAIN_SCALAR}),?+)*+\}}'
_PLAIN_OBJECT = rf'\{{(?:"\w++":(?:{_PLAIN_RECORD}|{_PLAIN_SCALAR}),?+)*+\}}'
_PLAIN_MEMBER = r'"\w++":(?:\{[^}]*+\}|[^,}]++)'

# Generated randomly per application so that message content cannot collide with the sentinel.
_SENTINEL = secrets.token_hex(16)


def parse_document(text: Column | str) -> Column:
    """Parse JSON text into element 0 of a variant array; see `is_complete`.

    Spark's parser stops after the first value and ignores trailing content. Appending a sentinel
    before parsing makes it possible to detect that content.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_SENTINEL}"]')))


def is_complete(document: Column | str) -> Column:
    """Check whether the text passed to `parse_document` was exactly one JSON value."""
    return F.try_variant_get(document, "$[1]", TEXT) == _SENTINEL


def preserve_field_precision_sql(fields: str, json_text: str, path: str) -> str:
    """Build SQL that restores integer precision in `fields`, a string map read from `path`.

    Variants store numbers with more than 38 digits as doubles, so those values are re-extracted
    from the raw JSON. All three arguments are SQL expressions.
    """
    raw_value = f"get_json_object({json_text}, concat({path}, '.', name))"
    return rf"""transform_values({fields}, (name, text) -> if(
        (contains(text, 'E') AND text RLIKE r'\A-?\d\.\d+E\d+\z') OR endswith(text, 'Infinity'),
        coalesce(regexp_substr({raw_value}, r'\A-?\d+\z'), text),
        text))"""


def preserve_json_precision_sql(serialized: str, json_text: str, path: str) -> str:
    """Build SQL that restores integer precision in `serialized`, the JSON at `path` in `json_text`.

    In the rare case that the text has numbers with more than 38 digits, it is reparsed with those
    numbers encoded as sentinel-prefixed strings. All three arguments are SQL expressions.
    """
    encoded = (
        f"""regexp_replace({json_text}, r'{_NEXT_LONG_NUMBER}', '$1"{_SENTINEL}$2"')"""
    )
    reserialized = f"to_json(try_variant_get(try_parse_json({encoded}), {path}))"
    decoded = rf"""regexp_replace({reserialized}, r'"{_SENTINEL}(-?\d+)"', '$1')"""
    return rf"if({json_text} RLIKE r'\d{{39}}', {decoded}, {serialized})"


def sorted_members_sql(json_text: str, prefix: str, suffix: str) -> str:
    """Build SQL that extracts a JSON object's members as a sorted array of `"name":value` strings.

    The object is matched between the `prefix` and `suffix` regexes in `json_text`, which must be
    valid JSON. Nested keys are also sorted. The array is empty unless the object is plain JSON.
    Sorting the raw text is much cheaper than serializing a variant, which creates a JSON writer
    for every string.
    """
    plain_object = f"regexp_extract({json_text}, r'{prefix}({_PLAIN_OBJECT}){suffix}')"
    brace_pos = "instr(member, '{')"
    # Slice bytes to avoid counting characters. Byte and character offsets match up to the brace.
    body = f"string(substring(binary(member), {brace_pos} + 1, octet_length(member) - {brace_pos} - 1))"
    return f"""transform(
        sort_array(regexp_extract_all({plain_object}, r'{_PLAIN_MEMBER}', 0)),
        member -> if(
            endswith(member, '}}'),
            concat(left(member, {brace_pos}), array_join(sort_array(split({body}, ',')), ','), '}}'),
            member))"""


def try_cast_sql(text: str, data_type: str) -> str:
    """Build SQL that casts the SQL expression `text` to `data_type`, returning null if invalid."""
    if data_type == MONEY:
        return f"if({text} RLIKE r'{_DECIMAL}', try_cast({text} AS {MONEY}), NULL)"
    if data_type == INTEGER:
        return f"try_cast({text} AS {INTEGER})"
    if data_type == TIME:
        normalized = (
            f"regexp_replace({text}, r'{_ANY_ISO_TIME}', '$1-$2-$3T$4:$5:$6.$70$8')"
        )
        return f"""try_cast(CASE
            WHEN {text} RLIKE r'{_COMMON_ISO_TIME}' THEN {text}
            WHEN {text} RLIKE r'{_ANY_ISO_TIME}' THEN replace({normalized}, ':.', ':00.')
        END AS {TIME})"""
    return text


def json_fields(image: Column | str) -> Column:
    """Convert a variant object to a map from field name to `struct<is_string, text>`.

    Two JSON values are equal if and only if their structs are equal. Strings are stored as is;
    other values become compact JSON with sorted keys and no scientific notation. JSON null maps
    to SQL null.
    """

    def normalize_value(_name: Column, value: Column) -> Column:
        json_type = F.schema_of_variant(value)
        text = value.cast(TEXT)
        return (
            F.when(json_type == "STRING", _json_value_struct(True, text))
            .when(
                json_type.rlike("DOUBLE|VARIANT"),
                _json_value_struct(False, _expand_scientific_notation(text)),
            )
            .when(text.isNotNull(), _json_value_struct(False, text))
        )

    return F.transform_values(
        F.try_variant_get(image, "$", "map<string,variant>"), normalize_value
    )


def _json_value_struct(is_string: bool, text: Column) -> Column:
    return F.struct(F.lit(is_string).alias("is_string"), text.alias("text"))


def _expand_scientific_notation(json_text: Column) -> Column:
    """Convert numbers like 1.0E3 (Spark's format for inputs with an exponent) to plain decimals."""

    def normalize_token(token: Column) -> Column:
        is_float = ~token.startswith('"') & token.rlike(_FLOAT_NOTATION)
        zero_normalized = token.cast("double") + 0.0
        formatted = F.call_function(
            "format_number", zero_normalized, F.lit(_PLAIN_DECIMAL_FORMAT)
        )
        return F.when(is_float, formatted).otherwise(token)

    tokens = F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN), 0)
    return F.array_join(F.transform(tokens, normalize_token), "")
