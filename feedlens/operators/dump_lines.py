"""Validate the lines of the account and post dumps.

Each line gets the first ``outcome`` that applies: ``blank``, ``not_json``, ``wrong_shape``
(not an object, a known field of the wrong type, or an account without a username),
``username-taken``, or ``loaded``. Unknown fields don't affect the outcome and are kept as JSON in
``extra``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import coalesce_to_empty_array
from feedlens.functions.json_lines import matches_type, is_blank, json_type, parse_lines
from feedlens.functions.times import utc_date
from feedlens.operators.accounts import USERNAME_TAKEN, resolve_username_claims
from feedlens.operators.posts import with_created_ts
from feedlens.sources.schemas import ACCOUNT_FIELDS, POST_FIELDS

BLANK = "blank"
NOT_JSON = "not_json"
SCHEMA_MISMATCH = "wrong_shape"
LOADED = "loaded"


def validate_lines(
    lines: DataFrame, field_types: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Add ``outcome`` to each line, plus the decoded fields and ``extra`` for valid lines."""
    raw_fields = {name: F.try_element_at("fields", F.lit(name)) for name in field_types}
    decoded_fields = {
        name: F.try_variant_get(raw_fields[name], "$", dtype)
        for name, dtype in field_types.items()
    }
    conditions = [
        F.isnotnull("fields"),
        *(matches_type(raw_fields[name], dtype) for name, dtype in field_types.items()),
        *(F.isnotnull(decoded_fields[name]) for name in required),
    ]
    outcome = (
        F.when(is_blank("line"), BLANK)
        .when(F.expr("NOT is_json"), NOT_JSON)
        .when(reduce(and_, conditions), LOADED)
        .otherwise(SCHEMA_MISMATCH)
    )
    unknown_fields = F.map_filter("fields", lambda name, _: ~name.isin(*field_types))
    output_cols = {
        **decoded_fields,
        "extra": F.nullif(F.to_json(unknown_fields), F.lit("{}")),
    }
    is_valid = F.col("outcome") == LOADED
    return (
        parse_lines(lines)
        .withColumn("outcome", outcome)
        .withColumns(
            {name: F.when(is_valid, value) for name, value in output_cols.items()}
        )
        .drop("is_json", "fields")
    )


def validate_account_lines(lines: DataFrame) -> DataFrame:
    """Validate each line of an accounts dump independently. Null follow lists become empty."""
    validated_lines = validate_lines(lines, ACCOUNT_FIELDS, required=["username"])
    return validated_lines.withColumns(
        {
            column: coalesce_to_empty_array(column)
            for column in ("followers", "following")
        }
    )


def validate_post_lines(lines: DataFrame) -> DataFrame:
    """Validate each line of a posts dump and derive ``created_ts`` and ``created_date``."""
    validated_lines = with_created_ts(validate_lines(lines, POST_FIELDS))
    return validated_lines.withColumn("created_date", utc_date("created_ts"))


def reject_duplicate_usernames(
    validated_lines: DataFrame, accounts: DataFrame | None = None
) -> DataFrame:
    """Reject valid account lines whose username is taken by an earlier line or existing account."""
    is_duplicate = F.expr(f"outcome = '{LOADED}' AND NOT granted")
    return (
        resolve_username_claims(validated_lines, "line_no", accounts)
        .withColumn(
            "outcome", F.when(is_duplicate, USERNAME_TAKEN).otherwise(F.col("outcome"))
        )
        .drop("granted")
    )


def get_valid_records(validated_lines: DataFrame) -> DataFrame:
    """Return the decoded records of the lines that passed validation."""
    return validated_lines.filter(f"outcome = '{LOADED}'").drop("line", "outcome")


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return ``(line_no, reason, line)`` for lines that failed validation, ignoring blank lines."""
    rejected = validated_lines.filter(f"outcome NOT IN ('{LOADED}', '{BLANK}')")
    return rejected.selectExpr("line_no", "outcome AS reason", "line")


def field_census(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields of JSON objects as ``(field_name, json_type, line_count)``."""
    fields = parse_lines(lines).select(
        F.explode_outer("fields").alias("field_name", "value")
    )
    fields = fields.filter("field_name IS NOT NULL")
    return fields.groupBy("field_name", json_type("value").alias("json_type")).agg(
        F.count("*").alias("line_count")
    )


def union_with_source(accounts_report: DataFrame, posts_report: DataFrame) -> DataFrame:
    """Union the reports on the two dumps, adding a leading ``source`` column to identify each."""
    return accounts_report.selectExpr("'accounts' AS source", "*").unionByName(
        posts_report.selectExpr("'posts' AS source", "*")
    )
