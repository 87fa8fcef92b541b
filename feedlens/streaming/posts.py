"""Streaming jobs that store and publish new posts and maintain precomputed feeds.

Each micro-batch looks up only its own authors in the store, so new accounts and new follows take
effect immediately.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.times import utc_date
from feedlens.jobs.store import Store
from feedlens.operators.feeds import PAGE_SIZE, join_posts_to_followers
from feedlens.operators.posts import (
    filter_accepted_drafts,
    build_accepted_posts,
    refused_drafts,
    to_messages,
    with_authors,
)
from feedlens.scaling.ordering import get_top_k_per_key
from feedlens.sources.scratch import ScratchTable, materialize
from feedlens.sources.tables import KeyedTable, Table
from feedlens.sources.topics import Topic
from feedlens.streaming.runner import (
    BatchHandler,
    RunOptions,
    run_stream,
    build_time_range_metrics,
)

_DRAFT_KEY_COLUMNS = ["draft_id", "ts"]

_log = logging.getLogger(__name__)


def ingest_posts(
    drafts: DataFrame, store: Store, topic: Topic, options: RunOptions
) -> StreamingQuery:
    """Store each accepted draft exactly once as a timestamped post, then publish its text.

    Messages are built from the stored posts, so a message never precedes its post, and a restart
    between the two steps publishes what was stored. Rejected drafts go to a separate table.
    """

    def store_and_publish(batch: DataFrame, batch_label: str) -> None:
        drafts_with_authors = materialize(with_authors(batch, store.accounts_of(batch)))
        store.refused_drafts.append(refused_drafts(drafts_with_authors), batch_label)
        store.posts.append(build_accepted_posts(drafts_with_authors), batch_label)
        topic.publish(to_messages(store.posts.written_by(batch_label)), batch_label)
        _log.info("stored and published batch %s", batch_label)

    def read_processed(start: Column, end: Column) -> DataFrame:
        in_date_range = F.col("created_date").between(utc_date(start), utc_date(end))
        posts = store.posts.read().filter(in_date_range).select("post_id", "created_ts")
        return store.refused_drafts.read().select(_DRAFT_KEY_COLUMNS).union(posts)

    return _run_deduplicated_draft_stream(
        drafts, store_and_publish, read_processed, options
    )


def _run_deduplicated_draft_stream(
    drafts: DataFrame,
    handler: BatchHandler,
    read_processed: Callable[[Column, Column], DataFrame],
    options: RunOptions,
) -> StreamingQuery:
    """Pass each draft to ``handler`` once, even if it is redelivered or arrives late.

    With ``max_lateness``, streaming deduplication drops very late drafts as well as duplicates.
    To recover them, the dropped rows are anti-joined against ``read_processed(start, end)``, which
    must include every draft already processed in that time range.
    """
    deduped = options.once_each(drafts, "draft_id")
    if not options.max_lateness:
        return run_stream(deduped, handler, options)

    def process_with_late_drafts(batch: DataFrame, batch_label: str) -> None:
        new_df = batch.filter("is_first").drop("is_first")
        table = ScratchTable(batch.sparkSession)
        dropped = (
            batch.drop("is_first")
            .distinct()
            .join(new_df, _DRAFT_KEY_COLUMNS, "left_anti")
        )
        dropped = table.write(dropped, **build_time_range_metrics())
        if table.metrics["first"] is not None:
            start, end = (
                F.timestamp_micros(F.lit(table.metrics[k])) for k in ("first", "last")
            )
            seen = read_processed(start, end).filter(F.col("ts").between(start, end))
            new_df = materialize(
                new_df.unionByName(dropped.join(seen, _DRAFT_KEY_COLUMNS, "left_anti"))
            )
        handler(new_df, batch_label)

    flagged = deduped.selectExpr("*", "true AS is_first").union(
        drafts.selectExpr("*", "false")
    )
    return run_stream(flagged, process_with_late_drafts, options)


class TimelineFanout:
    """Appends each accepted post to the timeline of everyone who follows its author."""

    def __init__(self, spark: SparkSession, output: str):
        schema = "viewer STRING, draft_id BIGINT, username STRING, ts TIMESTAMP"
        self._deliveries = Table(spark, f"{output}/deliveries", schema)

    def start(
        self, drafts: DataFrame, store: Store, options: RunOptions
    ) -> StreamingQuery:
        """Start or resume the fan-out, using the stored follow edges as of each post's arrival."""

        def fan_out(batch: DataFrame, batch_label: str) -> None:
            edges = materialize(store.edges_to(batch))
            accepted = materialize(
                filter_accepted_drafts(batch, store.accounts_of(batch))
            )
            self._deliveries.append(
                join_posts_to_followers(edges, accepted), batch_label
            )

        return _run_deduplicated_draft_stream(
            drafts.drop("text"), fan_out, lambda *_: self.read(), options
        )

    def read(self) -> DataFrame:
        """Return the current timeline entries as ``(viewer, draft_id, username, ts)``."""
        return self._deliveries.read()


class RecentPosts:
    """Maintains each author's ``k`` latest accepted posts for their profile page.

    The stored lists are the only state: a redelivered draft is either already in its author's list
    or too old to qualify, so there is no need to track seen ids.
    """

    def __init__(self, spark: SparkSession, output: str, k: int = PAGE_SIZE):
        schema = (
            "username STRING, rnk BIGINT, draft_id BIGINT, ts TIMESTAMP, text STRING"
        )
        self._lists = KeyedTable(spark, f"{output}/recent_posts", schema, ["username"])
        self._k = k

    def start(
        self, drafts: DataFrame, store: Store, options: RunOptions
    ) -> StreamingQuery:
        """Start or resume the query, accepting only authors who have an account in the store."""

        def upsert_recent_posts(batch: DataFrame, batch_label: str) -> None:
            stored = self._lists.matching(batch.select("username")).drop("rnk")
            posts = (
                filter_accepted_drafts(batch, store.accounts_of(batch))
                .unionByName(stored)
                .distinct()
            )
            order = [F.desc("ts"), F.desc("draft_id")]
            self._lists.upsert(
                get_top_k_per_key(posts, ["username"], order, self._k), batch_label
            )

        return run_stream(drafts, upsert_recent_posts, options.without_lateness())

    def read(self) -> DataFrame:
        """Return each author's latest posts as ``(username, rnk, draft_id, ts, text)``."""
        return self._lists.read()
