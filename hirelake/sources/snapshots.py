"""Strict JSON parsing and field profiling for snapshot files.

A snapshot is a JSON array of objects or a single object. It may span multiple lines and start with a byte order mark.
A blank file has no records. Anything else makes the whole file malformed. Spark's JSON source accepts trailing garbage
and lenient syntax, and cannot distinguish empty files from malformed ones, so files are read as text and parsed here.
All values are parsed as strings, so ingestion and field profiling agree on which files are malformed.
"""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    every,
    explode,
    forall,
    from_json,
    get,
    left,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

# The type of a field that has only ever been null.
UNTYPED = "void"

# A random sentinel that does not occur in any snapshot.
_END_SENTINEL = uuid4().hex

# Accept only standard JSON, and keep the corrupt record column from colliding with a real field.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _END_SENTINEL,
}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Both _NEXT_* patterns skip whole tokens to reach the next value, so they never match inside a string.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0"
_EXACT_NUMBER = r"(?:0|-?[1-9]\d*+)(?![.eE])"
_NEXT_INEXACT_NUMBER = rf'\G((?:"{_STRING_REST}|[^"\d-]++|{_EXACT_NUMBER})*+)({_INEXACT_NUMBER})(?=\s*+[,}}\]])'
_NEXT_STRING_VALUE = (
    rf'\G((?:"{_STRING_REST}|[^":]++|:(?!\s*+"))*+:\s*+")({_STRING_REST})'
)
_NUMBER_SENTINEL = f"x{_END_SENTINEL}"


def parse_records(content: Column, fields: Sequence[str]) -> Column:
    """Parse a file's records into an array of structs of strings, or null if the file is malformed.

    Non-string values become their JSON text. The parser would reformat or round numbers such as ``1.50``, so they are
    quoted and wrapped in sentinels before parsing, at any nesting depth. ``as_written`` strips the sentinels.
    """
    tagged = regexp_replace(
        content, _NEXT_INEXACT_NUMBER, f'$1"{_NUMBER_SENTINEL}$2{_NUMBER_SENTINEL}"'
    )
    return _parse_strict_json(
        tagged,
        content,
        StructType([StructField(name, StringType()) for name in fields]),
        fields[0],
    )


def as_written(column: str) -> str:
    """Return SQL that strips the sentinels added by ``parse_records``, restoring the original number literals."""
    stripped = f"""regexp_replace(`{column}`, '"?{_NUMBER_SENTINEL}"?', '')"""
    return f"if(left(`{column}`, 1) IN ('x', '[', '{{'), {stripped}, `{column}`) AS `{column}`"


def parse_fields(content: Column) -> Column:
    """Parse a file's records into maps of all their fields, or null if malformed. Strings get an ``s`` prefix."""
    tagged = regexp_replace(content, _NEXT_STRING_VALUE, "$1s$2")
    return transform(
        _parse_strict_json(tagged, content, MapType(StringType(), StringType()), "end"),
        _deduplicate_keys,
    )


def is_array(content: Column) -> Column:
    return content.rlike(rf"\A{_BYTE_ORDER_MARK}?\s*+\[")


def field_profile(files: DataFrame) -> DataFrame:
    """Return the ``data_type`` and non-null ``value_count`` per ``source_platform`` and top-level ``field_name``."""
    records = files.select(
        "source_platform", explode(parse_fields(col("content"))).alias("record")
    )
    fields = records.select("source_platform", explode("record"))
    typed = fields.select(
        "source_platform",
        col("key").alias("field_name"),
        _infer_json_type(col("value")).alias("type"),
    )
    # min/max on strings uses sort-based aggregation, so pre-aggregate to one row per type.
    type_counts = typed.groupBy("source_platform", "field_name", "type").agg(
        count("type").alias("values")
    )
    min_type, max_type = F.min("type"), F.max("type")
    data_type = (
        when(min_type.isNull(), UNTYPED)
        .when(min_type == max_type, min_type)
        .when(every(col("type").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts.groupBy("source_platform", "field_name").agg(
        data_type.alias("data_type"), F.sum("values").alias("value_count")
    )


def common_type(left_type: str, right_type: str) -> str:
    """Return the common type of a field that was profiled in two sets of files."""
    types = {left_type, right_type} - {UNTYPED} or {UNTYPED}
    if len(types) == 1:
        return types.pop()
    return "double" if types == {"bigint", "double"} else "string"


def _parse_strict_json(
    text: Column, original: Column, record: DataType, sentinel_field: str
) -> Column:
    """Parse JSON text into an array of records, or null if it is malformed or has trailing content.

    The parser stops after one value, so the text is wrapped in an array that ends with a sentinel. The file is a
    single, complete value only if the sentinel is parsed as the second element.
    """
    is_list = is_array(original)
    prefix = when(is_list, "[").otherwise("[[")
    suffix = when(is_list, "").otherwise("]")
    text = substr(text, original.startswith(_BYTE_ORDER_MARK).cast("int") + 1)
    wrapped = concat(
        prefix, text, suffix, lit(f",[{json.dumps({sentinel_field: _END_SENTINEL})}]]")
    )

    def extract_records_if_valid(parsed: Column) -> Column:
        records = get(parsed, 0)
        sentinel = get(get(parsed, 1), 0)[sentinel_field]
        all_objects = forall(records, lambda element: element.isNotNull())
        return when(
            (sentinel == _END_SENTINEL)
            & all_objects
            & (is_list | (size(records) <= 1)),
            records,
        )

    return transform(
        array(from_json(wrapped, ArrayType(ArrayType(record)), _STRICT_JSON_OPTIONS)),
        extract_records_if_valid,
    )[0]


def _deduplicate_keys(record: Column) -> Column:
    """Keep the last value for each duplicate key in a record, consistent with ``parse_records``."""
    keys = map_keys(record)
    entries = map_entries(record)
    last_entries = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) == size(keys), record).otherwise(
        map_from_entries(last_entries)
    )


def _infer_json_type(value: Column) -> Column:
    first_char = left(value, lit(1))
    return (
        when(first_char == "s", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "struct")
        .when(first_char.isin("t", "f"), "boolean")
        .when(
            value.rlike(r"\A-?\d+\z") & value.try_cast("bigint").isNotNull(), "bigint"
        )
        .when(value.isNotNull(), "double")
    )
