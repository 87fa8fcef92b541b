"""Jobs that update the stored edge table.

``batch`` is the idempotency key for the requests; rerunning a completed job with it is a no-op.
Readers see the previous edges until the job commits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.jobs.store import Store
from feedlens.operators import follow_log


def add_follows(store: Store, requests: DataFrame, batch: str) -> None:
    """Insert the missing edges for follow requests. Unfollows are ignored."""
    to_insert = follow_log.get_edges_to_insert(store.edges(), requests)
    store.follows.upsert(to_insert.withColumn("present", F.lit(True)), f"add-{batch}")


def remove_follows(store: Store, requests: DataFrame, batch: str) -> None:
    """Delete the edges matching unfollow requests. Follows are ignored."""
    to_delete = follow_log.get_edges_to_delete(store.edges(), requests)
    store.follows.upsert(
        to_delete.withColumn("present", F.lit(False)), f"remove-{batch}"
    )


def replay_follows(store: Store, requests: DataFrame, batch: str) -> None:
    """Apply follows and unfollows in ``seq`` order and write the resulting edge table."""
    replayed = follow_log.replay_follows(store.edges(), requests)
    store.follows.replace(
        replayed.withColumn("present", F.lit(True)), f"replay-{batch}"
    )


def write_follow_history(store: Store, edges: DataFrame, requests: DataFrame) -> None:
    """Overwrite the history table with the follow intervals from replaying the log on ``edges``."""
    store.follow_history.replace(follow_log.follow_history(edges, requests))
