"""Strict parsing of JSON lines into Spark's variant type, which keeps each value's JSON type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, as_column, with_pushdown_barrier

# Variant types allowed for each declared field type. Null (VOID) is always allowed.
_COMPATIBLE_TYPES = {
    "string": ("VOID", "STRING"),
    "array<string>": ("VOID", "ARRAY<VOID>", "ARRAY<STRING>"),
}

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
# Consumes plain text and complete escape sequences up to the next unpaired surrogate.
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``is_json`` and ``fields``.

    ``is_json`` is true if the line is exactly one strict JSON value. ``fields`` maps an object's
    keys to their values and is null for any other line. For duplicate keys the last value is kept,
    which requires a session config that this function enables. Unpaired surrogate escapes, such
    as those left by truncating text mid-emoji, are replaced with U+FFFD.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sanitized_line = F.regexp_replace(
        "line", _UP_TO_LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}"
    )
    # The parser ignores trailing content, so wrap the line in an array with its hash as a sentinel.
    # The sentinel is the second element only if the line contains exactly one value.
    sentinel = F.xxhash64("line").cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), sanitized_line, F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_json = F.try_variant_get("sealed", "$[1]", "string").eqNullSafe(sentinel)
    fields = F.when(is_json, F.try_variant_get("sealed", "$[0]", "map<string,variant>"))
    return (
        lines.withColumn("sealed", with_pushdown_barrier(parsed_array))
        .withColumns({"is_json": is_json, "fields": fields})
        .drop("sealed")
    )


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only JSON whitespace."""
    return as_column(line).rlike(r"\A[ \t\r\n]*\z")


def _variant_type(value: ColumnOrName) -> Column:
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def matches_type(value: ColumnOrName, declared_type: str) -> Column:
    """Check whether a field is missing, null or of the declared type without coercion."""
    return _variant_type(value).isin(*_COMPATIBLE_TYPES[declared_type])


def json_type(value: ColumnOrName) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_name = F.lower(F.substring_index(_variant_type(value), "<", 1))
    return (
        F.when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )
