"""Apply the follow/unfollow request log to edges and account documents.

Requests take effect in ``seq`` order, regardless of ``ts``. Each affects a single pair, so the log
is never replayed sequentially: a pair's state is derived from grouped and running aggregates over
its own requests. Duplicate deliveries of a request count once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import coalesce_to_empty_array
from feedlens.functions.times import DAY, MICROS, micros_between, utc_date
from feedlens.operators.accounts import find_users, get_distinct_usernames
from feedlens.operators.follows import EDGE_KEYS, get_edge_status, explode_list_entries
from feedlens.scaling.hot_keys import HotKeys
from feedlens.scaling.joins import flag_matches, join_lookup
from feedlens.scaling.ordering import running_max, add_running_aggregates, total
from feedlens.sources.scratch import materialize

_IS_VALID = (
    "follower IS NOT NULL AND followee IS NOT NULL AND op IN ('follow', 'unfollow')"
)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with non-null edge keys and a known operation, and add ``is_follow``."""
    return requests.filter(_IS_VALID).selectExpr("*", "op = 'follow' AS is_follow")


def get_edges_to_insert(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(follower, followee, seq)`` for the first follow of each pair not in ``edges``."""
    follows = filter_valid_requests(requests).filter("is_follow")
    return (
        follows.groupBy(EDGE_KEYS)
        .agg(F.min("seq").alias("seq"))
        .join(edges, EDGE_KEYS, "left_anti")
    )


def get_edges_to_delete(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``(follower, followee, seq)`` for the last unfollow of each pair in ``edges``."""
    unfollows = filter_valid_requests(requests).filter("NOT is_follow")
    return (
        unfollows.groupBy(EDGE_KEYS)
        .agg(F.max("seq").alias("seq"))
        .join(edges, EDGE_KEYS, "left_semi")
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return ``(follower, followee, seq, present)`` for each pair's latest request.

    Supports both batch and streaming input.
    """
    return (
        filter_valid_requests(requests)
        .groupBy(EDGE_KEYS)
        .agg(
            F.max("seq").alias("seq"),
            F.expr("max(if(is_follow, seq, NULL)) AS last_follow"),
        )
        .selectExpr(*EDGE_KEYS, "seq", "seq <=> last_follow AS present")
    )


def _compute_net_changes(requests: DataFrame) -> DataFrame:
    """Reduce the log to one net change per pair.

    ``cleared`` is true if the pair has any unfollow. ``seq`` is the first follow with no later
    unfollow, or null if there is none.
    """
    requests = filter_valid_requests(requests)
    last_unfollows = (
        requests.filter("NOT is_follow")
        .groupBy(EDGE_KEYS)
        .agg(F.max("seq").alias("cut"))
    )
    return (
        join_lookup(requests, last_unfollows, EDGE_KEYS, "left")
        .groupBy(EDGE_KEYS)
        .agg(
            F.expr("count(cut) > 0 AS cleared"),
            F.expr("min(if(cut IS NULL OR seq > cut, seq, NULL)) AS seq"),
        )
    )


def replay_follows(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the log to ``edges``. ``seq`` identifies the request that last added each edge, if any.

    ``edges`` has the same three columns, with a null ``seq`` for edges that predate all requests.
    """
    stored_edges = edges.selectExpr(*EDGE_KEYS, "seq AS stored_seq", "true AS stored")
    return (
        stored_edges.join(_compute_net_changes(requests), EDGE_KEYS, "full")
        .selectExpr("*", "stored IS TRUE AND cleared IS NOT TRUE AS survives")
        .filter("survives OR seq IS NOT NULL")
        .selectExpr(*EDGE_KEYS, "if(survives, stored_seq, seq) AS seq")
    )


def _with_previous_state(
    requests: DataFrame, initial_edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``was_present`` to valid requests.

    ``initial_edges`` seed the state as follow rows with a null ``seq``, which sort first.
    """
    events = requests.unionByName(
        initial_edges.selectExpr(*EDGE_KEYS, "true AS is_follow"),
        allowMissingColumns=True,
    )
    previous = running_max(F.struct("seq", "is_follow"), before=True)
    return (
        add_running_aggregates(events, EDGE_KEYS, ["seq"], hot_keys, previous=previous)
        .selectExpr("*", "previous.is_follow IS TRUE AS was_present")
        .drop("previous")
    )


def _get_edge_changes(
    edges: DataFrame, requests: DataFrame
) -> tuple[DataFrame, HotKeys]:
    """Return the union of stored edges and state-changing requests, along with the hot keys."""
    requests = filter_valid_requests(requests)
    hot_keys = HotKeys.of(requests, EDGE_KEYS)
    return (
        _with_previous_state(requests, edges, hot_keys).filter(
            "is_follow != was_present"
        ),
        hot_keys,
    )


def compute_follow_outcomes(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each request's ``outcome`` under the service's precondition check.

    The check treats a pair as recorded if either account lists the other. It rejects a follow of a
    recorded pair as ``already_following`` and an unfollow of any other as ``already_unfollowed``.
    A follow where neither user has an account is ``applied`` but never recorded. A request with a
    null username or an unknown operation is ``invalid``.
    """
    columns = ["seq", *EDGE_KEYS, "op"]
    requests = requests.select(columns)
    valid = filter_valid_requests(requests)
    events = _with_previous_state(
        valid.distinct(), get_edge_status(accounts), HotKeys.of(valid, EDGE_KEYS)
    )
    events = events.filter("seq IS NOT NULL")
    for key in EDGE_KEYS:
        events = flag_matches(
            events, get_distinct_usernames(accounts, key), f"{key}_exists"
        )
    outcome_expr = """
        CASE WHEN is_follow != (was_present AND (follower_exists OR followee_exists)) THEN 'applied'
             WHEN is_follow THEN 'already_following'
             ELSE 'already_unfollowed' END AS outcome
    """
    invalid = requests.filter(f"({_IS_VALID}) IS NOT TRUE").distinct()
    return events.selectExpr(*columns, outcome_expr).union(
        invalid.selectExpr("*", "'invalid'")
    )


def build_updated_documents(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the documents referenced by the log, with both lists updated by the service's rules.

    An unfollow removes every occurrence of the username, and a follow that passes the precondition
    check appends it. All other entries keep their order, including duplicates and nulls. Only the
    edits are collected and sorted; they are then applied directly to each array.
    """
    usernames = filter_valid_requests(requests).selectExpr(
        "explode(array(follower, followee))"
    )
    documents = materialize(find_users(accounts, usernames))
    positions = F.expr("collect_list(struct(in_following, pos)) AS places")
    recorded_edges = (
        explode_list_entries(documents)
        .dropna(subset=EDGE_KEYS)
        .groupBy(EDGE_KEYS)
        .agg(positions)
    )
    edits = (
        _compute_net_changes(requests)
        .join(recorded_edges, EDGE_KEYS, "left")
        .selectExpr(
            "stack(2, follower, true, followee, followee, false, follower)"
            " AS (username, is_own, entry)",
            "if(cleared, places, NULL) AS removed",
            "if(cleared OR places IS NULL, seq, NULL) AS seq",
        )
        .filter("removed IS NOT NULL OR seq IS NOT NULL")
    )
    additions_template = "sort_array(collect_list(if({} AND seq IS NOT NULL, struct(seq, entry), NULL))).entry"
    edits = edits.groupBy("username").agg(
        F.expr(
            "flatten(collect_list(filter(removed, p -> p.in_following = is_own).pos)) AS gone"
        ),
        F.expr(additions_template.format("is_own")).alias("new_following"),
        F.expr(additions_template.format("NOT is_own")).alias("new_followers"),
    )

    def apply_edits(list_col: str, offset: str) -> Column:
        retained_positions = (
            f"array_except(transform({list_col}, (entry, at) -> at + {offset}), gone)"
        )
        retained_entries = (
            f"transform({retained_positions}, pos -> {list_col}[pos - {offset}])"
        )
        return F.concat(
            F.expr(f"if(size(gone) > 0, {retained_entries}, {list_col})"),
            coalesce_to_empty_array(f"new_{list_col}"),
        )

    offsets = {"following": "0", "followers": "size(following)"}
    return (
        documents.join(edits, "username", "left")
        .withColumns(
            {
                list_col: apply_edits(list_col, offset)
                for list_col, offset in offsets.items()
            }
        )
        .select(accounts.columns)
    )


def follow_history(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per validity interval of each edge, numbered per pair.

    The start is null for a stored edge's first interval, and the end is null for an open interval.
    """
    changes, hot_keys = _get_edge_changes(edges, requests)
    numbered_changes = add_running_aggregates(
        changes, EDGE_KEYS, ["seq"], hot_keys, period_no=total(F.expr("int(is_follow)"))
    )
    return numbered_changes.groupBy(*EDGE_KEYS, "period_no").agg(
        F.expr("max(if(is_follow, seq, NULL)) AS start_seq"),
        F.expr("max(if(is_follow, ts, NULL)) AS start_ts"),
        F.expr("max(if(is_follow, NULL, seq)) AS end_seq"),
        F.expr("max(if(is_follow, NULL, ts)) AS end_ts"),
    )


def compute_follower_growth(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute followers ``gained`` and ``lost`` per followee and day, with the end-of-day count."""
    changes, _ = _get_edge_changes(edges, requests)
    # Stored edges have a null day, so they sort first and seed the running total.
    daily_changes = changes.groupBy("followee", utc_date("ts").alias("change_day")).agg(
        F.expr("count_if(is_follow) AS gained"),
        F.expr("count_if(NOT is_follow) AS lost"),
    )
    running_total = F.expr("sum(gained - lost)").over(
        Window.partitionBy("followee").orderBy("change_day")
    )
    return daily_changes.withColumn("follower_count", running_total).filter(
        "change_day IS NOT NULL"
    )


def find_follow_churners(
    history: DataFrame, within_seconds: int = DAY, min_undone: int = 5
) -> DataFrame:
    """Find users who repeatedly unfollow at most ``within_seconds`` after following.

    Such follows must number at least ``min_undone`` and make up at least half of the user's total.
    """
    is_undone = micros_between("start_ts", "end_ts") <= within_seconds * MICROS
    return (
        history.filter("start_seq IS NOT NULL")
        .groupBy(EDGE_KEYS)
        .agg(F.count("*").alias("added"), F.count_if(is_undone).alias("undone"))
        .groupBy("follower")
        .agg(
            F.sum("added").alias("added"),
            F.sum("undone").alias("undone"),
            F.expr("count_if(undone > 0) AS followees"),
        )
        .filter(f"undone >= {min_undone} AND 2 * undone >= added")
    )
