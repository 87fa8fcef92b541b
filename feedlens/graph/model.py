"""The follow graph model shared by all graph analyses."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.accounts import get_distinct_usernames
from feedlens.operators.follows import EDGE_KEYS, extract_follow_edges
from feedlens.scaling.hot_keys import HotKeys
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import with_row_index
from feedlens.session import hot_rows, get_shuffle_partitions
from feedlens.sources.scratch import ScratchTable, materialize

PropagateFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class FollowGraph:
    """Directed graph of accounts, with ``nodes (username)`` and ``edges (follower, followee)``.

    Edges come from each follower's ``following`` list. Self-follows and usernames without an
    account are excluded.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, accounts: DataFrame) -> "FollowGraph":
        """Build the graph from the current account documents, materializing its edges once."""
        edges = extract_follow_edges(accounts).filter("follower != followee")
        edges = join_lookup(
            edges, get_distinct_usernames(accounts, "followee"), "followee", "left_semi"
        )
        return cls(
            get_distinct_usernames(accounts), materialize(edges.select(EDGE_KEYS))
        )

    def links(self) -> DataFrame:
        """Return the undirected edges as ``(a, b, a_follows, b_follows)``, with ``a < b``."""
        return self.edges.groupBy(
            F.least(*EDGE_KEYS).alias("a"), F.greatest(*EDGE_KEYS).alias("b")
        ).agg(
            F.expr("bool_or(follower < followee) AS a_follows"),
            F.expr("bool_or(follower > followee) AS b_follows"),
        )

    def audiences(self) -> DataFrame:
        """Return follower counts as ``(followee, audience)``, omitting nodes with no followers."""
        return self.edges.groupBy("followee").agg(F.count("*").alias("audience"))

    def numbered(self, by_name: bool = False) -> "NumberedGraph":
        """Encode usernames as integer ids, which are cheaper to iterate over.

        With ``by_name``, ids are assigned in username order, so both break ties the same way.
        """
        sort_keys = ["username"] if by_name else [F.xxhash64("username"), "username"]
        nodes = with_row_index(self.nodes, sort_keys, "id")
        edges = join_lookup(self.edges, nodes.toDF("follower", "src"), "follower")
        edges = join_lookup(edges, nodes.toDF("followee", "dst"), "followee")
        return NumberedGraph(nodes, materialize(edges.select("src", "dst")))


@dataclass(frozen=True)
class NumberedGraph:
    """Follow graph with integer ids: ``nodes (username, id)`` and ``edges (src, dst)``.

    By default ids are ordered by username hash, so they are deterministic but in pseudorandom
    order along any path.
    """

    nodes: DataFrame
    edges: DataFrame

    def both_ways(self) -> DataFrame:
        """Return every edge in both directions as ``(src, dst, mutual)``."""
        edges = self.edges.union(self.edges.select("dst", "src"))
        return edges.groupBy("src", "dst").agg(F.expr("count(*) > 1 AS mutual"))

    def name_groups(self, labels: DataFrame, group_col: str) -> DataFrame:
        """Convert ``(id, label)`` to ``(username, <group_col>, <group_col>_size)``.

        Each label must be the id of a group member. Groups are named after their lowest username,
        and unlabelled nodes form singleton groups.
        """
        members = self.nodes.join(labels, "id", "left").selectExpr(
            "username", "coalesce(label, id) AS label"
        )
        groups = members.groupBy("label").agg(
            F.min("username").alias(group_col), F.count("*").alias(f"{group_col}_size")
        )
        return join_lookup(members, groups, "label").drop("label")


def relabel(labels: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each label by looking it up as an id in ``mapping``. Both have ``(id, label)``."""
    return join_lookup(
        labels.toDF("id", "via"), mapping.toDF("via", "label"), "via"
    ).drop("via")


@contextmanager
def messaging(edges: DataFrame) -> Iterator[PropagateFn]:
    """Yield a function that joins per-node rows, keyed by ``id``, to each node's outgoing edges.

    The edges are partitioned and cached once, so an iteration shuffles only node values and
    partial aggregates. The edges of a hot node are salted across several partitions, and that
    node's row is replicated to each. A lost cache block is recomputed from ``edges``. Graphs that
    fit in a few tasks skip the partitioning and let Spark choose the join strategy.
    """
    table = ScratchTable(edges.sparkSession)
    edges = table.write(edges, size=F.count("*"))
    try:
        if table.metrics["size"] <= 4 * hot_rows(edges.sparkSession):
            yield lambda values: join_lookup(
                edges, values.withColumnRenamed("id", "src"), "src"
            )
        else:
            yield from _cached_propagator(edges)
    finally:
        table.discard()


def _cached_propagator(edges: DataFrame) -> Iterator[PropagateFn]:
    hot_keys = HotKeys.of(edges, ["src"])
    join_keys = ["src", "_salt"] if hot_keys else ["src"]
    if hot_keys:
        salt = F.expr("pmod(xxhash64(dst), _pieces)")
        edges = (
            hot_keys.with_pieces(edges, ["src"])
            .withColumn("_salt", salt)
            .drop("_pieces")
        )
    edges = edges.repartition(get_shuffle_partitions(edges.sparkSession), *join_keys)
    edges = edges.sortWithinPartitions(*join_keys).persist()

    def propagate(values: DataFrame) -> DataFrame:
        values = values.withColumnRenamed("id", "src")
        if hot_keys:
            all_salts = F.expr("explode(sequence(0L, _pieces - 1))")
            values = (
                hot_keys.with_pieces(values, ["src"])
                .withColumn("_salt", all_salts)
                .drop("_pieces")
            )
        return edges.join(values, join_keys)

    try:
        # Spark only knows a cached table's partitioning once the cache has been materialized.
        edges.count()
        yield propagate
    finally:
        edges.unpersist()
