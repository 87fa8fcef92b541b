"""Jobs that load JSON Lines dumps into the store, tolerating invalid lines.

Each dump is parsed once. Rejected lines are quarantined with a reason before valid ones are
written. Where a job takes a ``batch`` idempotency key, rerunning it with the same key completes
only the unfinished writes. A full load resets its tables, so earlier keys can be reused.
"""

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import format_joined_time
from feedlens.jobs.store import Store, with_new_ids
from feedlens.operators.dump_lines import (
    LOADED,
    union_with_source,
    validate_account_lines,
    validate_post_lines,
    get_valid_records,
    reject_duplicate_usernames,
    rejected_lines,
)
from feedlens.sources.dumps import read_lines
from feedlens.sources.scratch import materialize

UNKNOWN_DAY = "unknown"


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid accounts from a dump file without writing to the store."""
    return get_valid_records(validate_account_lines(read_lines(spark, path)))


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid posts from a dump file without writing to the store."""
    return get_valid_records(validate_post_lines(read_lines(spark, path)))


def load_accounts(
    store: Store, lines: DataFrame, batch: str | None = None
) -> DataFrame:
    """Overwrite the stored accounts with a dump, and return ``(outcome, line_count)``.

    Deduplicates by username, keeping the first valid line. The line number becomes the account id,
    and ``joined`` is set to the load time.
    """
    validated = _validate_new_accounts(lines)
    store.rejected_accounts.load(rejected_lines(validated), batch)
    documents = _extract_loaded_accounts(validated).withColumnRenamed(
        "line_no", "account_id"
    )
    store.load_accounts(documents, batch)
    return _count_outcomes(validated, store.accounts.read())


def load_posts(store: Store, lines: DataFrame, batch: str | None = None) -> DataFrame:
    """Overwrite the stored posts with a dump, and return ``(outcome, line_count)``.

    Every valid line becomes a post, including duplicates, with its line number as its id.
    """
    validated = _validate_posts(lines)
    store.rejected_posts.load(rejected_lines(validated), batch)
    store.posts.load(
        get_valid_records(validated).withColumnRenamed("line_no", "post_id"), batch
    )
    return _count_outcomes(validated, store.posts.read())


def bulk_load(store: Store, accounts_path: str, posts_path: str) -> DataFrame:
    """Overwrite accounts, edges and posts from two dump files, and return line counts by outcome.

    The two dumps write to different tables, so they are loaded concurrently.
    """

    def load_post_dump() -> DataFrame:
        return load_posts(store, read_lines(store.spark, posts_path))

    with ThreadPoolExecutor(1) as pool:
        # Copy the context to keep the thread's intermediate tables in the caller's scratch scope.
        post_future = pool.submit(copy_context().run, load_post_dump)
        account_outcomes = load_accounts(store, read_lines(store.spark, accounts_path))
        store.import_follows(store.accounts.read())
        return union_with_source(account_outcomes, post_future.result())


def merge_account_dump(store: Store, lines: DataFrame, batch: str) -> None:
    """Insert the dump's accounts that have new usernames. Existing accounts are left unchanged."""
    batch_label = f"dump-{batch}"
    if store.accounts.has(batch_label):
        return
    existing = store.accounts.read()
    validated = _validate_new_accounts(lines, existing)
    store.rejected_accounts.append(rejected_lines(validated), batch_label)
    new_accounts = with_new_ids(
        _extract_loaded_accounts(validated), "line_no", existing, "account_id"
    )
    store.accounts.upsert(new_accounts, batch_label)


def append_posts(store: Store, lines: DataFrame, batch: str) -> DataFrame:
    """Append a dump's posts to the store, keeping duplicates.

    Returns the number of posts per day before the call, added by it, and read back afterwards.
    """
    existing = store.posts.read()
    new_posts = existing.limit(0)
    if not store.posts.has(batch):
        validated = _validate_posts(lines)
        store.rejected_posts.append(rejected_lines(validated), batch)
        new_posts = with_new_ids(
            get_valid_records(validated), "line_no", existing, "post_id"
        )
        store.posts.append(new_posts, batch)
    post_day_sql = f"coalesce(string(created_date), '{UNKNOWN_DAY}') AS post_day"
    stages = ("before", "added", "after")
    return (
        existing.selectExpr(post_day_sql, "'before' AS stage")
        .union(new_posts.selectExpr(post_day_sql, "'added'"))
        .union(store.posts.read().selectExpr(post_day_sql, "'after'"))
        .groupBy("post_day")
        .agg(
            *(
                F.expr(f"count_if(stage = '{stage}') AS {stage}_count")
                for stage in stages
            )
        )
    )


def _validate_new_accounts(
    lines: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    return materialize(
        reject_duplicate_usernames(materialize(validate_account_lines(lines)), existing)
    )


def _validate_posts(lines: DataFrame) -> DataFrame:
    line_if_rejected = F.expr(f"if(outcome = '{LOADED}', NULL, line)")
    return materialize(validate_post_lines(lines).withColumn("line", line_if_rejected))


def _extract_loaded_accounts(validated: DataFrame) -> DataFrame:
    metadata_cols = {
        "joined": format_joined_time(F.current_timestamp()),
        "origin": F.lit("dump"),
    }
    return get_valid_records(validated).withColumns(metadata_cols)


def _count_outcomes(validated: DataFrame, target: DataFrame) -> DataFrame:
    """Count lines per outcome, taking the loaded count from the target table."""
    outcomes = validated.filter(f"outcome != '{LOADED}'").select("outcome")
    outcomes = outcomes.union(target.select(F.lit(LOADED)))
    return outcomes.groupBy("outcome").agg(F.count("*").alias("line_count"))
