"""Prediction, recommendation and clustering queries trained on posts and follows.

Predictive queries train only on data before ``cutoff``, holding out the rest for evaluation.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from feedlens.graph.model import FollowGraph
from feedlens.learning import (
    follows,
    forecasts,
    hashtags,
    interests,
    tag_vectors,
    themes,
)
from feedlens.sources.inputs import read_table, read_tables

POST_CUTOFF = datetime(2024, 12, 30, tzinfo=UTC)
FOLLOW_CUTOFF = datetime(2025, 1, 8, tzinfo=UTC)


def predict_follows(
    spark: SparkSession, data_dir: str, cutoff: datetime = FOLLOW_CUTOFF
) -> DataFrame:
    """Predict the ten accounts each account is most likely to follow next."""
    accounts, requests = read_tables(spark, data_dir, "accounts", "follow_requests")
    return follows.predict_follows(FollowGraph.of(accounts), requests, cutoff)


def suggest_hashtags(
    spark: SparkSession, data_dir: str, cutoff: datetime = POST_CUTOFF
) -> DataFrame:
    """Suggest three hashtags for each new post based on its text."""
    return hashtags.suggest_hashtags(read_table(spark, data_dir, "posts"), cutoff)


def recommend_hashtags(
    spark: SparkSession, data_dir: str, cutoff: datetime = POST_CUTOFF
) -> DataFrame:
    """Recommend ten hashtags each author has not used, via collaborative filtering."""
    return hashtags.recommend_hashtags(read_table(spark, data_dir, "posts"), cutoff)


def forecast_hashtags(
    spark: SparkSession, data_dir: str, cutoff: datetime = POST_CUTOFF
) -> DataFrame:
    """Forecast hourly usage of the top ten hashtags for the week after ``cutoff``."""
    return forecasts.forecast_hashtags(read_table(spark, data_dir, "posts"), cutoff)


def predict_silent_authors(
    spark: SparkSession, data_dir: str, cutoff: datetime = POST_CUTOFF
) -> DataFrame:
    """Predict each author's probability of not posting in the week after ``cutoff``."""
    return forecasts.predict_silent_authors(
        read_table(spark, data_dir, "posts"), cutoff
    )


def author_interest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster authors into sixteen groups by hashtag usage."""
    return interests.author_interest_groups(read_table(spark, data_dir, "posts"))


def post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on all posts and return each post's topic distribution."""
    posts = read_table(spark, data_dir, "posts")
    return themes.post_topics(posts, themes.Themes.learn(posts))


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top three dominant topics by post count, including untagged posts."""
    posts = read_table(spark, data_dir, "posts")
    return themes.trending_topics(posts, themes.Themes.learn(posts))


def related_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hashtag, return the ten most similar hashtags based on co-occurring words."""
    return tag_vectors.related_hashtags(read_table(spark, data_dir, "posts"))
