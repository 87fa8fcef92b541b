"""Streaming jobs that process follow requests.

The streaming state holds the highest ``seq`` per follower-followee pair, so a late or duplicate
request never overrides a newer one. Both jobs start from the edges in the store, which must not
reflect requests newer than those still to be processed. State is never evicted, because a removed
edge needs a tombstone for as long as an older follow request can arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.jobs.store import Store
from feedlens.operators.follow_log import get_latest_requests
from feedlens.operators.follows import EDGE_KEYS
from feedlens.sources.tables import KeyedTable
from feedlens.streaming.runner import RunOptions, run_stream


def stream_follows(
    requests: DataFrame, store: Store, options: RunOptions
) -> StreamingQuery:
    """Upsert each micro-batch into the store's edge table, without reading the existing edges."""
    latest_requests = get_latest_requests(requests)
    return run_stream(
        latest_requests, store.follows.upsert, options.without_lateness(), "update"
    )


class FollowerCounts:
    """Maintains the store's edge table and each user's follower and following counts."""

    def __init__(self, store: Store):
        schema = "username STRING, follower_count BIGINT, following_count BIGINT"
        self._counters = KeyedTable(
            store.spark, f"{store.folder}/counters", schema, ["username"]
        )
        self._edges = store.follows

    def start(self, requests: DataFrame, options: RunOptions) -> StreamingQuery:
        """Backfill the counts on the first run after an edge table load, then start the stream."""
        options = options.without_lateness()
        load_label = f"edges-{self._edges.load_label()}"
        if not self._counters.has(load_label):
            stored_edges = self._edges.read().selectExpr(
                *EDGE_KEYS, "bigint(present) AS change"
            )
            self._counters.load(
                _sum_counts_by_user(_to_count_deltas(stored_edges)), load_label
            )
        return run_stream(
            get_latest_requests(requests), self._update, options, "update"
        )

    def read(self) -> DataFrame:
        """Return ``(username, follower_count, following_count)`` per user in an edge or request."""
        return self._counters.read()

    def _update(self, batch_df: DataFrame, label: str) -> None:
        previous_edges = self._edges.matching(batch_df.select(EDGE_KEYS))
        previous_edges = previous_edges.selectExpr(*EDGE_KEYS, "present AS was_present")
        edge_changes = batch_df.join(previous_edges, EDGE_KEYS, "left").selectExpr(
            *EDGE_KEYS, "bigint(present) - bigint(was_present IS TRUE) AS change"
        )
        usernames = batch_df.selectExpr(
            "explode(array(follower, followee)) AS username"
        )
        counts = _sum_counts_by_user(
            _to_count_deltas(edge_changes).union(self._counters.matching(usernames))
        )
        # Upsert the counts first, because their deltas depend on the edges before this batch.
        self._counters.upsert(counts, label)
        self._edges.upsert(batch_df, label)


def _to_count_deltas(edge_changes: DataFrame) -> DataFrame:
    return edge_changes.selectExpr(
        "stack(2, followee, change, 0L, follower, 0L, change)"
        " AS (username, follower_count, following_count)"
    )


def _sum_counts_by_user(counts: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("follower_count", "following_count")
    ]
    return counts.groupBy("username").agg(*sum_exprs)
