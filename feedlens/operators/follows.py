"""The follow graph: the two lists in each account document and the edge table derived from them.

Each account stores ``following`` and ``followers``. The lists are written separately and can be
inconsistent. Feeds read only ``following``, so it is the source of truth for edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import distinct_names, coalesce_to_empty_array
from feedlens.operators.accounts import (
    deduplicate_accounts,
    find_users,
    get_distinct_usernames,
)
from feedlens.scaling.joins import flag_matches, join_lookup
from feedlens.scaling.ordering import collect_sorted_lists
from feedlens.sources.scratch import materialize

EDGE_KEYS = ["follower", "followee"]


def extract_follow_edges(accounts: DataFrame) -> DataFrame:
    """Return distinct ``(follower, followee)`` pairs, keeping self-follows and unknown followees."""
    followees = F.explode(distinct_names("following"))
    return deduplicate_accounts(accounts).select("username", followees).toDF(*EDGE_KEYS)


def is_following(
    pairs: DataFrame, edges: DataFrame, follower_col: str, followee_col: str
) -> DataFrame:
    """Add a non-null ``is_following`` flag for the usernames in the two given columns."""
    return flag_matches(
        pairs, edges.select(EDGE_KEYS).toDF(follower_col, followee_col), "is_following"
    )


def _explode_follow_list(
    accounts: DataFrame, owners: DataFrame, list_col: str, output_col: str
) -> DataFrame:
    entries = find_users(accounts, owners).select("username", F.posexplode(list_col))
    return entries.selectExpr("username", "bigint(pos) AS pos", f"col AS {output_col}")


def get_following_list(accounts: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``(username, pos, followee)`` for each owner's ``following``, exactly as stored."""
    return _explode_follow_list(accounts, owners, "following", "followee")


def get_followers_list(accounts: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``(username, pos, follower)`` for each owner's ``followers``, exactly as stored."""
    return _explode_follow_list(accounts, owners, "followers", "follower")


def explode_list_entries(documents: DataFrame) -> DataFrame:
    """Explode both lists into ``(follower, followee, in_following, pos)``, including null entries.

    ``in_following`` identifies the entry's source list, and ``pos`` increases in list order.
    """
    combined_lists = documents.selectExpr(
        "username",
        "size(following) AS followees",
        "concat(following, followers) AS names",
    )
    return combined_lists.selectExpr(
        "*", "posexplode(names) AS (pos, other)"
    ).selectExpr(
        "if(pos < followees, username, other) AS follower",
        "if(pos < followees, other, username) AS followee",
        "pos < followees AS in_following",
        "pos",
    )


def _aggregate_recorded_edges(accounts: DataFrame) -> DataFrame:
    return (
        explode_list_entries(deduplicate_accounts(accounts))
        .dropna(subset=EDGE_KEYS)
        .groupBy(EDGE_KEYS)
        .agg(
            F.expr("bool_or(in_following) AS in_following"),
            F.expr("min(if(in_following, NULL, pos)) AS followers_pos"),
        )
    )


def get_edge_status(accounts: DataFrame) -> DataFrame:
    """Return every edge in either list, with ``in_following`` and ``in_followers`` flags."""
    return _aggregate_recorded_edges(accounts).selectExpr(
        *EDGE_KEYS, "in_following", "followers_pos IS NOT NULL AS in_followers"
    )


def rebuild_user_documents(accounts: DataFrame) -> DataFrame:
    """Rebuild both lists of each current document from the edges so that they are consistent.

    Lists are deduplicated and keep their stored order. Missing followers are appended in sorted
    order, and stored followers with no matching edge are dropped.
    """
    edges = _aggregate_recorded_edges(accounts).filter("in_following")
    entries = join_lookup(
        edges, get_distinct_usernames(accounts, "followee"), "followee", "left_semi"
    ).selectExpr(
        "followee AS username",
        "followers_pos IS NULL AS was_missing",
        "followers_pos",
        "follower AS rebuilt",
    )
    followers = collect_sorted_lists(
        materialize(entries),
        ["username"],
        ["was_missing", "followers_pos", "rebuilt"],
        "rebuilt",
    )
    return (
        deduplicate_accounts(accounts)
        .join(followers, "username", "left")
        .withColumns(
            {
                "followers": coalesce_to_empty_array("rebuilt"),
                "following": distinct_names("following"),
            }
        )
        .select(accounts.columns)
    )
