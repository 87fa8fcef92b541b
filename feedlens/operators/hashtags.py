"""Hashtag analytics over stored posts: time rollups, spelling variants, co-occurrence and reach."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import HASHTAG_PREFIX, MENTION_PREFIX, base_tag, tags
from feedlens.functions.times import DAY, HOUR, WEEK, display_time, period_start
from feedlens.operators.accounts import get_distinct_usernames
from feedlens.operators.feeds import PAGE_SIZE, get_feed_sort_order
from feedlens.operators.follows import extract_follow_edges, is_following
from feedlens.operators.posts import filter_timestamped_posts, with_created_ts
from feedlens.operators.trends import hashtag_counts, hashtags
from feedlens.scaling.hubs import Overlaps, TwoHopPaths
from feedlens.scaling.joins import join_lookup
from feedlens.scaling.ordering import get_top_k_per_key
from feedlens.sources.scratch import ScratchTable, materialize

_GRAINS = {"hour": HOUR, "day": DAY, "week": WEEK}


def explode_distinct_hashtags(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct ``tag``."""
    return posts.withColumn("tag", F.explode(F.array_distinct(tags("text"))))


def _extract_tag_occurrences(
    posts: DataFrame, prefix: str = HASHTAG_PREFIX
) -> DataFrame:
    """Return one row per tag occurrence, with additive ``cnt`` and ``post_count`` measures.

    ``post_count`` flags a tag's first occurrence in each post, avoiding a distinct count of post ids.
    """
    # With an inner explode, Spark would evaluate the array again just to filter out empty ones.
    return (
        posts.withColumn("in_order", F.sort_array(tags("text", prefix)))
        .selectExpr("*", "posexplode_outer(in_order) AS (at, tag)")
        .filter("tag IS NOT NULL")
        .selectExpr(
            "*", "1 AS cnt", "int(NOT tag <=> get(in_order, at - 1)) AS post_count"
        )
        .drop("text", "in_order", "at")
    )


def _build_count_aggregates() -> list:
    return [F.sum("cnt").alias("cnt"), F.sum("post_count").alias("post_count")]


def compute_hashtag_rollup(posts: DataFrame) -> DataFrame:
    """Count occurrences, posts and distinct authors for each tag by hour, day and week.

    Posts without a timestamp are skipped. Posts with a null author count, except in ``authors``.
    """
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                period_start("ts", duration).alias("period_start"),
            )
            for grain, duration in _GRAINS.items()
        )
    )
    return (
        _extract_tag_occurrences(filter_timestamped_posts(posts))
        .select("tag", "username", "cnt", "post_count", F.inline(periods))
        .groupBy("grain", "period_start", "tag", "username")
        .agg(*_build_count_aggregates())
        .groupBy("grain", "period_start", "tag")
        .agg(*_build_count_aggregates(), F.count("username").alias("authors"))
    )


def find_hashtag_variants(posts: DataFrame) -> DataFrame:
    """Find tags with multiple spellings, along with the most frequent spelling of each.

    Spellings are grouped if they differ only in case, Unicode form or trailing punctuation.
    """
    return (
        hashtag_counts(posts)
        .withColumn("base_tag", base_tag("tag"))
        .groupBy("base_tag")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("cnt").alias("cnt"),
            F.expr("min_by(tag, struct(-cnt, tag)) AS top_spelling"),
            F.max("cnt").alias("top_cnt"),
        )
        .filter("spellings > 1")
    )


def find_cooccurring_hashtags(posts: DataFrame, min_posts: int = 3) -> DataFrame:
    """Find pairs of tags that co-occur in at least ``min_posts`` posts.

    ``lift`` is the ratio of observed to expected co-occurrence among tagged posts. Pairs are
    generated once per distinct tag set, and tags below ``min_posts`` are pruned beforehand.
    """
    scratch_table = ScratchTable(posts.sparkSession)
    tag_sets = scratch_table.write(
        posts.groupBy(F.sort_array(F.array_distinct(tags("text"))).alias("tags"))
        .agg(F.count("*").alias("weight"))
        .selectExpr("monotonically_increasing_id() AS via", "tags", "weight")
        .filter("size(tags) > 0"),
        tagged_posts=F.sum("weight"),
    )
    set_members = tag_sets.selectExpr("via", "explode(tags) AS item", "weight")
    post_counts = set_members.groupBy("item").agg(F.sum("weight").alias("posts"))
    frequent_tags = materialize(post_counts.filter(f"posts >= {min_posts}"))
    pairs = Overlaps.of(
        join_lookup(set_members, frequent_tags, "item", "left_semi"), min_posts
    ).pairs()
    for side in "ab":
        pairs = join_lookup(pairs, frequent_tags.toDF(side, f"{side}_posts"), side)
    tagged_post_count = scratch_table.metrics["tagged_posts"] or 0
    return pairs.selectExpr(
        "a AS tag_a",
        "b AS tag_b",
        "shared AS both_posts",
        "a_posts",
        "b_posts",
        f"double(shared) * {tagged_post_count} / (double(a_posts) * b_posts) AS lift",
    )


def build_hashtag_pages(posts: DataFrame, k: int = PAGE_SIZE) -> DataFrame:
    """Build a feed page of the ``k`` latest posts for each tag."""
    latest_posts = get_top_k_per_key(
        explode_distinct_hashtags(with_created_ts(posts)),
        ["tag"],
        get_feed_sort_order(),
        k,
    )
    formatted_time = display_time("created_ts").alias("display_time")
    return latest_posts.select(
        "tag", "rnk", "post_id", "username", formatted_time, "text"
    )


def compute_hashtag_reach(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count posts, timeline ``impressions`` and distinct accounts reached for each tag."""
    edges = materialize(extract_follow_edges(accounts))
    author_tag_counts = materialize(
        explode_distinct_hashtags(posts).groupBy("tag", "username").count()
    )
    follower_counts = edges.groupBy("followee").count().toDF("username", "audience")
    volume = (
        join_lookup(author_tag_counts, follower_counts, "username", "left")
        .groupBy("tag")
        .agg(
            F.expr("sum(count) AS post_count"),
            F.expr("sum(count * audience) AS impressions"),
        )
    )
    reach = TwoHopPaths(
        author_tag_counts.filter("username IS NOT NULL").selectExpr(
            "tag AS origin", "username AS via"
        ),
        edges.selectExpr("followee AS via", "follower AS target", "1 AS weight"),
    ).distinct_targets()
    return volume.join(reach.toDF("tag", "reach"), "tag", "left").fillna(0)


def compute_personal_trends(
    posts: DataFrame, accounts: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``k`` most used tags in each account's home timeline, with their author counts."""
    edges = extract_follow_edges(accounts).toDF("origin", "via")
    author_tag_counts = (
        hashtags(posts.filter("username IS NOT NULL"))
        .groupBy("username", "tag")
        .count()
    )
    paths = TwoHopPaths(
        materialize(edges),
        materialize(author_tag_counts.toDF("via", "target", "weight")),
    )
    return paths.strongest(k).toDF("viewer", "tag", "cnt", "authors", "rnk")


def count_mentions(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count mentions and posts per author and mentioned user, and add ``is_following``.

    A mention is a token consisting of ``@`` followed by an exact account username.
    """
    mentions = (
        _extract_tag_occurrences(posts.filter("username IS NOT NULL"), MENTION_PREFIX)
        .groupBy(
            "username",
            F.expr(f"substring(tag, {len(MENTION_PREFIX) + 1}) AS mentioned"),
        )
        .agg(*_build_count_aggregates())
    )
    valid_mentions = join_lookup(
        mentions,
        get_distinct_usernames(accounts, "mentioned"),
        "mentioned",
        "left_semi",
    )
    edges = extract_follow_edges(accounts)
    return is_following(
        valid_mentions.select(mentions.columns), edges, "username", "mentioned"
    )
