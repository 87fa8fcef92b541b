"""Rebuild all service tables from the dumps and request logs."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.jobs.accounts import apply_follow_requests, register_accounts
from feedlens.jobs.loading import load_accounts, load_posts
from feedlens.jobs.store import Store, with_new_ids
from feedlens.operators import feeds, follows
from feedlens.operators.feeds import get_request_params
from feedlens.operators.posts import (
    build_accepted_posts,
    refused_drafts,
    filter_timestamped_posts,
    with_authors,
)
from feedlens.operators.trends import compute_trending_hashtags
from feedlens.sources.scratch import materialize
from feedlens.sources.tables import Table

_DUMP_BATCH = "replay-dump"
_LOGS_BATCH = "replay-logs"

_SERVING_SCHEMAS = {
    "home_pages": (
        "viewer STRING, viewer_name STRING, "
        "rnk BIGINT, post_id BIGINT, username STRING, display_time STRING, text STRING"
    ),
    "profile_pages": (
        "viewer STRING, owner_name STRING, fullname STRING, is_following BOOLEAN, action STRING, "
        "rnk BIGINT, post_id BIGINT, display_time STRING, text STRING"
    ),
    "following_pages": "username STRING, pos BIGINT, followee STRING",
    "followers_pages": "username STRING, pos BIGINT, follower STRING",
    "leaderboards": "window_end TIMESTAMP, tag STRING, cnt BIGINT, rnk BIGINT",
}


@dataclass(frozen=True)
class ServiceRecords:
    """All service inputs. Each field holds the input table of the same name."""

    account_lines: DataFrame
    post_lines: DataFrame
    signups: DataFrame
    follow_requests: DataFrame
    post_drafts: DataFrame
    page_requests: DataFrame


def get_serving_table(store: Store, name: str) -> Table:
    """Return one of the page or leaderboard tables written by :func:`replay_service`."""
    return Table(store.spark, f"{store.folder}/{name}", _SERVING_SCHEMAS[name])


def replay_service(store: Store, records: ServiceRecords) -> DataFrame:
    """Populate a store from the records and return ``(table_name, row_count)`` for its tables.

    The dumps are loaded first. Signups, follow requests and drafts are then applied in that order,
    and every requested page is rendered from the final state. Only live posts count towards trends,
    because posts loaded from a dump are never published. Every write has a batch ID, so a rerun on
    the same store resumes after the last completed step.
    """
    _load_dumps(store, records)
    _apply_logs(store, records)
    tables = {
        "accounts": store.accounts,
        "posts": store.posts,
        "follows": store.follows,
        "signups": store.signups,
        "rejected_accounts": store.rejected_accounts,
        "rejected_posts": store.rejected_posts,
        "refused_drafts": store.refused_drafts,
    }
    for name, render in _build_renderers(store, records.page_requests).items():
        tables[name] = get_serving_table(store, name)
        if not tables[name].has(_LOGS_BATCH):
            tables[name].replace(render(), _LOGS_BATCH)
    row_counts = [
        table.read().select(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, row_counts)


def _load_dumps(store: Store, records: ServiceRecords) -> None:
    if not store.accounts.has(_DUMP_BATCH):
        load_accounts(store, records.account_lines, _DUMP_BATCH)
    if not store.posts.has(_DUMP_BATCH):
        load_posts(store, records.post_lines, _DUMP_BATCH)


def _apply_logs(store: Store, records: ServiceRecords) -> None:
    register_accounts(store, records.signups, _LOGS_BATCH)
    apply_follow_requests(store, records.follow_requests, _LOGS_BATCH)
    accounts = store.accounts.read()
    store.follows.replace(
        follows.extract_follow_edges(accounts).withColumn("present", F.lit(True)),
        _LOGS_BATCH,
    )

    drafts = materialize(with_authors(records.post_drafts.distinct(), accounts))
    store.refused_drafts.append(refused_drafts(drafts), _LOGS_BATCH)
    if not store.posts.has(_LOGS_BATCH):
        live_posts = with_new_ids(
            build_accepted_posts(drafts), "post_id", store.posts.read(), "post_id"
        )
        store.posts.append(live_posts, _LOGS_BATCH)


def _build_renderers(
    store: Store, page_requests: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    accounts = store.accounts.read()
    posts = store.posts.read()
    home_viewers = get_request_params(page_requests, "home", "viewer")
    profile_views = get_request_params(page_requests, "profile", "viewer", "owner_name")
    following_owners = get_request_params(page_requests, "following", "owner_name")
    followers_owners = get_request_params(page_requests, "followers", "owner_name")
    return {
        "home_pages": lambda: feeds.build_home_timeline(home_viewers, accounts, posts),
        "profile_pages": lambda: feeds.build_profile_pages(
            profile_views, accounts, posts
        ),
        "following_pages": lambda: follows.get_following_list(
            accounts, following_owners
        ),
        "followers_pages": lambda: follows.get_followers_list(
            accounts, followers_owners
        ),
        "leaderboards": lambda: compute_trending_hashtags(
            filter_timestamped_posts(store.posts.written_by(_LOGS_BATCH))
        ),
    }
