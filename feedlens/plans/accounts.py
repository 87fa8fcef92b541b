"""Queries for account lookup, registration and activity metrics."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.times import format_joined_time
from feedlens.graph.model import FollowGraph
from feedlens.jobs import accounts as account_jobs
from feedlens.jobs.store import Store
from feedlens.operators import accounts, activity
from feedlens.operators.feeds import get_request_params
from feedlens.sources.inputs import read_table, read_tables


def find_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the account for each requested profile."""
    accounts_df, page_requests = read_tables(
        spark, data_dir, "accounts", "page_requests"
    )
    owners = get_request_params(page_requests, "profile", "owner_name")
    return accounts.find_users(accounts_df, owners).select(accounts_df.columns)


def format_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each signup's timestamp as an account's ``joined`` string."""
    signups = read_table(spark, data_dir, "signups").select("seq", "ts").distinct()
    return signups.withColumn("joined", format_joined_time("ts"))


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which signups would be accepted, without modifying any table."""
    return accounts.evaluate_signups(
        *read_tables(spark, data_dir, "signups", "accounts")
    )


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create accounts for signups with available usernames and return every signup's status."""
    accounts_df, signups = read_tables(spark, data_dir, "accounts", "signups")
    store = Store.temporary(spark).import_accounts(accounts_df)
    return account_jobs.register_accounts(store, signups, "all")


def dangling_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames referenced by follow lists or posts that have no matching account."""
    return accounts.find_orphaned_usernames(
        *read_tables(spark, data_dir, "accounts", "posts")
    )


def account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follower, followee and mutual follow counts and posting activity per account."""
    accounts_df, posts = read_tables(spark, data_dir, "accounts", "posts")
    return activity.compute_account_stats(FollowGraph.of(accounts_df), posts)


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that post each week, by monthly signup cohort."""
    return activity.compute_cohort_activity(
        *read_tables(spark, data_dir, "accounts", "posts")
    )


def approx_posting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the time between an author's consecutive posts."""
    return activity.estimate_posting_gap_quantiles(read_table(spark, data_dir, "posts"))
