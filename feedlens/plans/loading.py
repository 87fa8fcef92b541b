"""Queries that inspect the JSON Lines dumps and load them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import loading
from feedlens.jobs.store import Store
from feedlens.operators import dump_lines
from feedlens.operators.accounts import deduplicate_accounts
from feedlens.sources.inputs import read_table, read_tables
from feedlens.sources.scratch import materialize


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the accounts dump, before deduplication by username."""
    validated_lines = dump_lines.validate_account_lines(
        read_table(spark, data_dir, "account_lines")
    )
    return dump_lines.get_valid_records(validated_lines).drop("extra")


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the posts dump."""
    validated_lines = dump_lines.validate_post_lines(
        read_table(spark, data_dir, "post_lines")
    )
    return dump_lines.get_valid_records(validated_lines).drop("extra")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines a load would reject from both dumps, with the rejection reason."""
    account_lines, post_lines = read_tables(
        spark, data_dir, "account_lines", "post_lines"
    )
    validated_lines = dump_lines.validate_account_lines(account_lines)
    validated_lines = materialize(
        validated_lines.select("line_no", "line", "outcome", "username")
    )
    accounts = dump_lines.reject_duplicate_usernames(validated_lines)
    posts = dump_lines.validate_post_lines(post_lines)
    return dump_lines.union_with_source(
        *map(dump_lines.rejected_lines, (accounts, posts))
    )


def dump_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types observed in both dumps."""
    dumps = read_tables(spark, data_dir, "account_lines", "post_lines")
    return dump_lines.union_with_source(*map(dump_lines.field_census, dumps))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the posts to a date-partitioned table and read them back."""
    store = Store.temporary(spark).import_posts(read_table(spark, data_dir, "posts"))
    return store.posts.read().drop("origin", "extra")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a stored accounts table with its own deduplicated rows and read it back."""
    accounts = read_table(spark, data_dir, "accounts")
    store = Store.temporary(spark).import_accounts(accounts)
    store.accounts.replace(deduplicate_accounts(store.accounts.read()))
    return store.accounts.read().select(accounts.columns)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accounts dump into a table with one account per username."""
    store = Store.temporary(spark)
    loading.load_accounts(store, read_table(spark, data_dir, "account_lines"))
    return store.accounts.read().selectExpr(
        "username", "account_id AS line_no", "name", "followers", "following"
    )


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts dump into a table, keeping duplicates and parsing each post's timestamp."""
    store = Store.temporary(spark)
    loading.load_posts(store, read_table(spark, data_dir, "post_lines"))
    stored_posts = store.posts.read().drop("name", "origin", "extra")
    return stored_posts.withColumnRenamed("post_id", "line_no")


def append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the posts dump to the posts table and return the table's daily row counts."""
    posts, lines = read_tables(spark, data_dir, "posts", "post_lines")
    return loading.append_posts(
        Store.temporary(spark).import_posts(posts), lines, "post-lines"
    )


def merge_account_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accounts dump into the accounts table, inserting only new usernames."""
    accounts, lines = read_tables(spark, data_dir, "accounts", "account_lines")
    store = Store.temporary(spark).import_accounts(accounts)
    loading.merge_account_dump(store, lines, "account-lines")
    merged_accounts = deduplicate_accounts(store.accounts.read())
    return merged_accounts.select(
        "username", "origin", "name", "followers", "following"
    )
