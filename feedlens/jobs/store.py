"""The service's persistent tables, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.times import utc_date
from feedlens.operators.follows import EDGE_KEYS, extract_follow_edges
from feedlens.operators.posts import with_created_ts
from feedlens.sources.scratch import create_scratch_dir
from feedlens.sources.tables import KeyedTable, Table

_ACCOUNTS_SCHEMA = (
    "account_id BIGINT, username STRING, name STRING, followers ARRAY<STRING>, "
    "following ARRAY<STRING>, joined STRING, origin STRING, extra STRING"
)
_POSTS_SCHEMA = (
    "post_id BIGINT, username STRING, name STRING, text STRING, created_at STRING, "
    "created_ts TIMESTAMP, origin STRING, extra STRING, created_date DATE"
)
_FOLLOWS_SCHEMA = "follower STRING, followee STRING, seq BIGINT, present BOOLEAN"
_FOLLOW_HISTORY_SCHEMA = (
    "follower STRING, followee STRING, period_no BIGINT, "
    "start_seq BIGINT, start_ts TIMESTAMP, end_seq BIGINT, end_ts TIMESTAMP"
)
_SIGNUPS_SCHEMA = (
    "seq BIGINT, username STRING, name STRING, status STRING, joined STRING"
)
_REJECTED_LINES_SCHEMA = "line_no BIGINT, reason STRING, line STRING"
_REJECTED_DRAFTS_SCHEMA = (
    "draft_id BIGINT, username STRING, text STRING, ts TIMESTAMP, reason STRING"
)


class Store:
    """The tables maintained by the jobs.

    ``accounts`` records the ``origin`` of each document: ``stored``, ``dump`` or ``signup``.
    ``posts`` is partitioned by date and sorted by author, and its ``origin`` is ``live`` for posts
    created from drafts. In both, ``extra`` holds a dump line's unknown fields as JSON. ``follows``
    soft-deletes edges by setting ``present`` to false; :meth:`edges` returns only active edges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.accounts = KeyedTable(
            spark,
            f"{folder}/accounts",
            _ACCOUNTS_SCHEMA,
            ["account_id"],
            bucket_by="username",
        )
        self.posts = Table(
            spark,
            f"{folder}/posts",
            _POSTS_SCHEMA,
            partition_by="created_date",
            sort_by="username",
        )
        self.follows = KeyedTable(
            spark, f"{folder}/follows", _FOLLOWS_SCHEMA, EDGE_KEYS, bucket_by="followee"
        )
        self.follow_history = Table(
            spark, f"{folder}/follow_history", _FOLLOW_HISTORY_SCHEMA
        )
        self.signups = Table(spark, f"{folder}/signups", _SIGNUPS_SCHEMA)
        self.rejected_accounts = Table(
            spark, f"{folder}/rejected_accounts", _REJECTED_LINES_SCHEMA
        )
        self.rejected_posts = Table(
            spark, f"{folder}/rejected_posts", _REJECTED_LINES_SCHEMA
        )
        self.refused_drafts = Table(
            spark, f"{folder}/refused_drafts", _REJECTED_DRAFTS_SCHEMA
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty, application-scoped store for testing a job on a copy of the data."""
        return cls(spark, create_scratch_dir(spark))

    def import_accounts(self, accounts: DataFrame) -> "Store":
        """Overwrite the accounts with the rows of an ``accounts`` input table."""
        self.load_accounts(accounts.withColumn("origin", F.lit("stored")))
        return self

    def load_accounts(self, accounts: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the accounts and clear the signups validated against the previous accounts."""
        if self.signups.exists() and not (batch_id and self.accounts.has(batch_id)):
            self.signups.load(self.signups.read().limit(0))
        self.accounts.load(accounts, batch_id)

    def import_posts(self, posts: DataFrame) -> "Store":
        """Overwrite the posts with the rows of a ``posts`` input table."""
        self.posts.load(
            with_created_ts(posts).withColumn("created_date", utc_date("created_ts"))
        )
        return self

    def import_follows(self, accounts: DataFrame) -> "Store":
        """Overwrite the edges with those in the accounts' ``following`` lists."""
        self.follows.load(
            extract_follow_edges(accounts).withColumn("present", F.lit(True))
        )
        return self

    def edges(self) -> DataFrame:
        """Return active edges as ``(follower, followee, seq)``. Imported edges have a null ``seq``."""
        return self.follows.read().filter("present").drop("present")

    def accounts_of(self, df: DataFrame) -> DataFrame:
        """Return the current accounts for each ``username`` in ``df``, using bucket pruning."""
        self.accounts.refresh()
        return self.accounts.matching(df.select("username"))

    def edges_to(self, df: DataFrame) -> DataFrame:
        """Return the currently active ``(follower, followee)`` edges to each ``username`` in ``df``.

        Like :meth:`accounts_of`, this reads only the matching buckets.
        """
        self.follows.refresh()
        edges = self.follows.matching(df.selectExpr("username AS followee"))
        return edges.filter("present").select(EDGE_KEYS)


def with_new_ids(
    df: DataFrame, order_col: str, existing: DataFrame, id_col: str
) -> DataFrame:
    """Add IDs in ``id_col`` that exceed all existing IDs and increase with numeric ``order_col``."""
    max_id = existing.agg(F.max(id_col)).first()[0] or 0
    min_order = df.agg(F.min(order_col)).first()[0] or 0
    return df.withColumn(id_col, F.col(order_col) - min_order + max_id + 1)
