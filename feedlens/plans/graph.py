"""Analytics queries on the follow graph."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.graph import (
    cascades,
    cohesion,
    communities,
    components,
    distances,
    influence,
    neighbours,
)
from feedlens.graph.model import FollowGraph
from feedlens.operators.feeds import get_request_params
from feedlens.sources.inputs import read_table


def _load_graph(spark: SparkSession, data_dir: str) -> FollowGraph:
    return FollowGraph.of(read_table(spark, data_dir, "accounts"))


def followers_you_know(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewed profile, find the viewer's followees who follow its owner."""
    page_requests = read_table(spark, data_dir, "page_requests")
    profile_views = get_request_params(page_requests, "profile", "viewer", "owner_name")
    return neighbours.followers_you_know(_load_graph(spark, data_dir), profile_views)


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten follow suggestions per account, based on two-hop follow paths."""
    return neighbours.follow_suggestions(_load_graph(spark, data_dir))


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account, return the top ten others by Jaccard similarity of follower sets."""
    return neighbours.similar_accounts(_load_graph(spark, data_dir))


def approx_lookalike_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with near-duplicate following lists, a sign of automated followers."""
    return neighbours.find_similar_followers(_load_graph(spark, data_dir))


def follow_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's triangle count and local clustering coefficient."""
    return cohesion.follow_triangles(_load_graph(spark, data_dir))


def follow_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's k-core number in the mutual follow graph."""
    return cohesion.follow_core_numbers(_load_graph(spark, data_dir))


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank."""
    return influence.influence_rank(_load_graph(spark, data_dir))


def topic_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account influence among the users of each of the top three hashtags."""
    return influence.topic_influence(
        _load_graph(spark, data_dir), read_table(spark, data_dir, "posts")
    )


def follow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the follow graph."""
    return components.follow_components(_load_graph(spark, data_dir))


def follow_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the follow graph."""
    return components.follow_strong_components(_load_graph(spark, data_dir))


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities whose members follow each other more than they follow non-members."""
    return communities.follow_communities(_load_graph(spark, data_dir))


def hops_from_top_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest path length between each account and the most followed account."""
    return distances.hops_from_top_account(_load_graph(spark, data_dir))


def approx_follower_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts are reachable from each account within three follower hops."""
    return distances.approx_follower_reach(_load_graph(spark, data_dir))


def hashtag_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each account's adoption of a hashtag to its parent and the cascade root."""
    return cascades.hashtag_cascades(
        _load_graph(spark, data_dir), read_table(spark, data_dir, "posts")
    )
