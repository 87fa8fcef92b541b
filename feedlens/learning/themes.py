"""Topic modeling on post text, so that posts without hashtags also contribute to trends."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import with_pushdown_barrier, coalesce_to_empty_array
from feedlens.functions.text import words
from feedlens.functions.times import HOUR, period_start
from feedlens.learning.mixtures import Mixture, bucket_of
from feedlens.operators.posts import filter_timestamped_posts
from feedlens.scaling.ordering import get_first_per_key, get_top_k_per_key
from feedlens.session import get_shuffle_partitions
from feedlens.sources.scratch import materialize

# Effective number of independent words that a post counts as, regardless of its length.
_EVIDENCE_THRESHOLD = 10
_LABEL_WORDS = 5


@dataclass(frozen=True)
class Themes:
    """A bag-of-words mixture model, with each topic labeled by its most distinctive words."""

    mixture: Mixture
    labels: list[str]

    @classmethod
    def learn(cls, posts: DataFrame, themes: int = 20) -> "Themes":
        """Fit on full texts, deduplicated so that mass reposts cannot form their own topic."""
        tokenized = posts.select(_words().alias("words")).distinct()
        tokenized = materialize(
            tokenized.repartition(get_shuffle_partitions(posts.sparkSession), "words")
        )
        mixture = Mixture.fit(
            tokenized.select(_hash_words(F.col("words"))), themes, _EVIDENCE_THRESHOLD
        )
        return cls(mixture, _build_topic_labels(mixture, tokenized))

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add the topic distribution ``mix`` and the dominant topic's id, label and ``share``.

        All four columns are null if a post has no words, or only words not seen in training.
        """
        topic_distribution = self.mixture.shares(
            posts.sparkSession, _hash_words(_words())
        )
        return (
            posts.withColumn("mix", with_pushdown_barrier(topic_distribution))
            .selectExpr("*", "array_max(mix) AS share")
            .selectExpr("*", "int(array_position(mix, share) - 1) AS topic_id")
            .withColumn(
                "topic_label",
                F.get(F.lit(self.labels).cast("array<string>"), "topic_id"),
            )
        )


def _words() -> Column:
    return coalesce_to_empty_array(words(F.lower("text")))


def _hash_words(word_list: Column) -> Column:
    return F.transform(word_list, bucket_of).alias("bag")


def _build_topic_labels(mixture: Mixture, tokenized: DataFrame) -> list[str]:
    """Label each topic with the most frequent word from each of its top hash buckets.

    Buckets are ranked by their frequency in the topic and their exclusivity to it.
    """
    rates = np.exp(mixture.log_rates)
    relevance = rates**3 / rates.sum(axis=1, keepdims=True) ** 2
    top_buckets = mixture.buckets[np.argsort(-relevance, axis=0)[:_LABEL_WORDS]]
    tokens = tokenized.select(F.explode("words").alias("word")).withColumn(
        "bucket", bucket_of("word")
    )
    is_top_bucket = F.col("bucket").isin(top_buckets.ravel().tolist())
    counts = tokens.filter(is_top_bucket).groupBy("bucket", "word").count()
    top_words = get_first_per_key(counts, ["bucket"], [F.desc("count"), "word"])
    word_by_bucket = {row.bucket: row.word for row in top_words.collect()}
    return [
        " ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in top_buckets.T.tolist()
    ]


def post_topics(posts: DataFrame, themes: Themes) -> DataFrame:
    """Return ``(post_id, topic_id, topic_label, share, mix)`` for every post."""
    texts = posts.select("post_id", "text").repartition(
        get_shuffle_partitions(posts.sparkSession)
    )
    return themes.assign(texts).select(
        "post_id", "topic_id", "topic_label", "share", "mix"
    )


def trending_topics(
    posts: DataFrame, themes: Themes, period: int = HOUR, k: int = 3
) -> DataFrame:
    """Return the top ``k`` topics by post count in each period.

    Each post counts toward its dominant topic, whether or not it has hashtags.
    """
    texts = filter_timestamped_posts(posts).select("ts", "text")
    assignments = themes.assign(
        texts.repartition(get_shuffle_partitions(posts.sparkSession))
    )
    counts = (
        assignments.filter("topic_id IS NOT NULL")
        .groupBy(
            period_start("ts", period).alias("period_start"), "topic_id", "topic_label"
        )
        .agg(F.count("*").alias("post_count"))
    )
    return get_top_k_per_key(
        counts, ["period_start"], [F.desc("post_count"), "topic_id"], k
    )
