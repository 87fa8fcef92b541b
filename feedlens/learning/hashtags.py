"""Hashtag suggestions for new posts, and hashtag recommendations for authors.

Both train only on posts before a ``cutoff``, so later posts can be used for evaluation.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import tags, words
from feedlens.learning.associations import (
    WEIGHT_SCALE,
    rank_targets,
    fit_association_weights,
)
from feedlens.learning.mixtures import Mixture, bucket_of
from feedlens.operators.posts import filter_timestamped_posts
from feedlens.operators.trends import hashtags
from feedlens.scaling.joins import join_many_to_many, join_lookup
from feedlens.scaling.ordering import rank_within_groups, get_top_k_per_key
from feedlens.session import hot_rows
from feedlens.sources.scratch import ScratchTable, materialize

# Cap on effective sample size: an author's tags count as at most this many independent observations.
_EVIDENCE_THRESHOLD = 3.5


class TagCooccurrences:
    """Word-hashtag co-occurrence counts over the distinct texts that contain a tag.

    ``texts`` is the number of such texts. ``words`` and ``tags`` hold document frequencies in
    ``count``, and ``together`` has ``(word, tag, count)``. Texts are deduplicated, so repeated
    posts don't bias the counts.
    """

    def __init__(self, posts: DataFrame):
        table = ScratchTable(posts.sparkSession)
        tokenized = (
            posts.select(
                F.array_distinct(words("text")), F.array_distinct(tags("text"))
            )
            .toDF("words", "tags")
            .filter("size(tags) > 0")
            .distinct()
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        is_oversized = F.expr(
            f"bigint(size(words)) * size(tags) > {hot_rows(posts.sparkSession)}"
        )
        texts = table.write(tokenized, size=F.count("*"), huge=F.count_if(is_oversized))
        word = F.explode("words").alias("word")
        tag = F.explode("tags").alias("tag")
        self.texts: int = table.metrics["size"]
        self.words = materialize(texts.select(word).groupBy("word").count())
        self.tags = materialize(texts.select(tag).groupBy("tag").count())
        pairs = texts.filter(~is_oversized).select("words", tag).select(word, "tag")
        if table.metrics["huge"]:
            # Use a shuffle join only for texts with too many word-tag pairs for a single task.
            join_sides = (
                texts.filter(is_oversized).select("text_id", column)
                for column in (word, tag)
            )
            pairs = pairs.union(
                join_many_to_many(*join_sides, "text_id").select("word", "tag")
            )
        self.together = pairs.groupBy("word", "tag").count()


def suggest_hashtags(posts: DataFrame, cutoff: datetime, k: int = 3) -> DataFrame:
    """Return ``(post_id, rnk, tag, score)``: the top ``k`` tags per post at or after the cutoff.

    Only a post's words are used as features, never its own tags. Posts without words are skipped.
    """
    posts = filter_timestamped_posts(posts)
    cooccurrences = TagCooccurrences(posts.filter(F.col("ts") < cutoff))
    base_rates = cooccurrences.tags.selectExpr(
        "tag AS target", f"count / {max(cooccurrences.texts, 1)} AS rate"
    )
    weights = fit_association_weights(
        cooccurrences.together.toDF("via", "target", "both"),
        cooccurrences.words.toDF("via", "examples"),
        base_rates,
    )
    new_posts = posts.filter(F.col("ts") >= cutoff)
    post_words = new_posts.select("post_id", F.explode(F.array_distinct(words("text"))))
    top_tags = rank_targets(
        materialize(post_words.toDF("origin", "via")), weights, base_rates, k
    )
    return top_tags.toDF("post_id", "rnk", "tag", "score")


def recommend_hashtags(
    posts: DataFrame, cutoff: datetime, k: int = 10, tastes: int = 20
) -> DataFrame:
    """Return ``(username, rnk, tag, score)``: the top ``k`` unused tags per author with tag history.

    The authors' full tag histories are modelled as a mixture with ``tastes`` components, which
    avoids generating tag or author pairs. Each author gets the most common tags in their dominant
    component that they haven't used. The score is the fraction of that component's authors who use
    the tag.
    """
    past_posts = filter_timestamped_posts(posts.filter("username IS NOT NULL")).filter(
        F.col("ts") < cutoff
    )
    author_tags = materialize(hashtags(past_posts).select("username", "tag").distinct())
    bag = F.sort_array(F.collect_set(bucket_of("tag"))).alias("bag")
    histories = materialize(
        author_tags.groupBy("username").agg(bag, F.count("*").alias("tag_count"))
    )
    posteriors = Mixture.fit(histories, tastes, _EVIDENCE_THRESHOLD).shares(
        posts.sparkSession, "bag"
    )
    authors = materialize(
        histories.select("username", "tag_count", posteriors.alias("mix"))
    )

    def sum_memberships(df: DataFrame, *keys: str) -> DataFrame:
        memberships = df.selectExpr(*keys, "posexplode(mix) AS (taste, share)")
        return memberships.groupBy("taste", *keys).agg(
            F.expr(f"sum(bigint(share * {WEIGHT_SCALE})) AS heads")
        )

    tag_weights = sum_memberships(join_lookup(author_tags, authors, "username"), "tag")
    scores = join_lookup(
        tag_weights, sum_memberships(authors).toDF("taste", "all_heads"), "taste"
    ).selectExpr("taste", "tag", "heads / greatest(all_heads, 1) AS score")
    ranked_tags = rank_within_groups(
        materialize(scores), ["taste"], [F.desc("score"), "tag"], name="place"
    )
    ranks = authors.selectExpr(
        "username",
        "int(array_position(mix, array_max(mix)) - 1) AS taste",
        f"explode(sequence(1L, tag_count + {k})) AS place",
    )
    unused = join_lookup(ranks, ranked_tags, ["taste", "place"]).join(
        author_tags, author_tags.columns, "left_anti"
    )
    return get_top_k_per_key(unused, ["username"], ["place"], k).select(
        "username", "rnk", "tag", "score"
    )
