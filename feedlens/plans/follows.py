"""Queries that read and update follow relationships."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import accounts as account_jobs
from feedlens.jobs import edges as edge_jobs
from feedlens.jobs.store import Store
from feedlens.operators import follow_log, follows
from feedlens.operators.accounts import deduplicate_accounts
from feedlens.operators.feeds import get_request_params
from feedlens.sources.inputs import read_table, read_tables

_DOCUMENT = ["username", "name", "followers", "following"]
_WHOLE_LOG = "all"


def _load_edges_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    accounts, requests = read_tables(spark, data_dir, "accounts", "follow_requests")
    return follows.extract_follow_edges(accounts), requests


def _load_edge_store_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[Store, DataFrame]:
    accounts, requests = read_tables(spark, data_dir, "accounts", "follow_requests")
    return Store.temporary(spark).import_follows(accounts), requests


def following_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested following list in stored order."""
    accounts, page_requests = read_tables(spark, data_dir, "accounts", "page_requests")
    return follows.get_following_list(
        accounts, get_request_params(page_requests, "following", "owner_name")
    )


def followers_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested followers list in stored order."""
    accounts, page_requests = read_tables(spark, data_dir, "accounts", "page_requests")
    return follows.get_followers_list(
        accounts, get_request_params(page_requests, "followers", "owner_name")
    )


def is_following(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the viewer of each requested profile follows its owner."""
    accounts, page_requests = read_tables(spark, data_dir, "accounts", "page_requests")
    profile_views = get_request_params(page_requests, "profile", "viewer", "owner_name")
    return follows.is_following(
        profile_views, follows.extract_follow_edges(accounts), "viewer", "owner_name"
    )


def edge_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each edge is recorded by the follower, the followee or both."""
    return follows.get_edge_status(read_table(spark, data_dir, "accounts"))


def user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild account documents so their followers and following lists are consistent."""
    store = Store.temporary(spark).import_accounts(
        read_table(spark, data_dir, "accounts")
    )
    account_jobs.rebuild_documents(store)
    return store.accounts.read().select(_DOCUMENT)


def apply_follow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all follow and unfollow requests and return the account documents."""
    accounts, requests = read_tables(spark, data_dir, "accounts", "follow_requests")
    store = Store.temporary(spark).import_accounts(accounts)
    account_jobs.apply_follow_requests(store, requests, _WHOLE_LOG)
    return deduplicate_accounts(store.accounts.read()).select(_DOCUMENT)


def follow_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each follow or unfollow request was applied, or why it was skipped."""
    return follow_log.compute_follow_outcomes(
        *read_tables(spark, data_dir, "accounts", "follow_requests")
    )


def add_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all requested follows into the edge table and return the table."""
    store, requests = _load_edge_store_and_requests(spark, data_dir)
    edge_jobs.add_follows(store, requests, _WHOLE_LOG)
    return store.edges()


def remove_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete edges that match an unfollow request and return the edge table."""
    store, requests = _load_edge_store_and_requests(spark, data_dir)
    edge_jobs.remove_follows(store, requests, _WHOLE_LOG)
    return store.edges().drop("seq")


def replay_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full request log in order and return the edge table."""
    store, requests = _load_edge_store_and_requests(spark, data_dir)
    edge_jobs.replay_follows(store, requests, _WHOLE_LOG)
    return store.edges()


def follow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with one row per edge validity period (SCD Type 2)."""
    store = Store.temporary(spark)
    edge_jobs.write_follow_history(store, *_load_edges_and_requests(spark, data_dir))
    return store.follow_history.read()


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily followers gained and lost per followee, with a running follower count."""
    return follow_log.compute_follower_growth(
        *_load_edges_and_requests(spark, data_dir)
    )


def follow_churners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who repeatedly follow accounts and unfollow them within 24 hours."""
    return follow_log.find_follow_churners(
        follow_log.follow_history(*_load_edges_and_requests(spark, data_dir))
    )
