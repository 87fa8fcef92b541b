"""Account deduplication and lookup, signup validation, and orphaned username detection.

Usernames are always matched exactly: case, whitespace and Unicode normalization form are
significant, and the empty string is a valid username.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import coalesce_to_empty_array
from feedlens.functions.times import format_joined_time
from feedlens.scaling.joins import flag_matches, join_lookup
from feedlens.scaling.ordering import get_first_per_key

CREATED = "created"
INVALID = "invalid"
USERNAME_TAKEN = "username-taken"


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Keep the oldest document per username and replace null follow lists with empty arrays.

    The store doesn't enforce unique usernames, and a lookup returns the oldest document. Documents
    with a null username can't be looked up, so they are dropped.
    """
    oldest_accounts = get_first_per_key(
        accounts.filter("username IS NOT NULL"), ["username"], ["account_id"]
    )
    return oldest_accounts.withColumns(
        {
            column: coalesce_to_empty_array(column)
            for column in ("followers", "following")
        }
    )


def get_distinct_usernames(
    accounts: DataFrame, output_col: str = "username"
) -> DataFrame:
    """Return the distinct non-null usernames in a column named by ``output_col``."""
    return accounts.select("username").dropna().distinct().toDF(output_col)


def filter_by_username(df: DataFrame, names: DataFrame | Collection[str]) -> DataFrame:
    """Keep the rows whose ``username`` is in ``names``, a single-column DataFrame or a short list.

    A list becomes a predicate that is pushed down to the scan.
    """
    if isinstance(names, DataFrame):
        return join_lookup(
            df, names.toDF("username").distinct(), "username", "left_semi"
        )
    return df.filter(F.col("username").isin(list(names)))


def find_users(accounts: DataFrame, names: DataFrame | Collection[str]) -> DataFrame:
    """Return the deduplicated account for each username in ``names`` that has one."""
    return deduplicate_accounts(filter_by_username(accounts, names))


def resolve_username_claims(
    claims: DataFrame, order_col: str, accounts: DataFrame | None = None
) -> DataFrame:
    """Add ``granted``, which is true for the first claim to a username with no existing account.

    ``order_col`` names a unique numeric column that determines which claim came first.
    """
    first_claims = (
        claims.filter("username IS NOT NULL")
        .groupBy("username")
        .agg(F.min(order_col).alias(order_col))
    )
    if accounts is not None:
        first_claims = first_claims.join(
            get_distinct_usernames(accounts), "username", "left_anti"
        )
    return flag_matches(claims, first_claims.select(order_col), "granted")


def evaluate_signups(signups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the result of each signup as ``(seq, username, name, status, joined)``.

    An existing account keeps its username; otherwise it goes to the lowest ``seq``. ``joined`` is
    set only for created accounts. Signups delivered more than once are deduplicated.
    """
    resolved_claims = resolve_username_claims(signups.distinct(), "seq", accounts)
    is_granted = F.col("granted")
    status = (
        F.when(F.isnull("username"), INVALID)
        .when(is_granted, CREATED)
        .otherwise(USERNAME_TAKEN)
    )
    joined_time = F.when(is_granted, format_joined_time("ts"))
    return resolved_claims.select(
        "seq", "username", "name", status.alias("status"), joined_time.alias("joined")
    )


def find_orphaned_usernames(accounts: DataFrame, posts: DataFrame) -> DataFrame:
    """Return usernames without an account, with their follow list and post reference counts.

    Pages for these usernames would fail to load. All stored documents count, including duplicates.
    """
    references = (
        accounts.selectExpr("explode(following) AS username", "'following' AS kind")
        .union(accounts.selectExpr("explode(followers)", "'followers'"))
        .union(posts.selectExpr("username", "'post'"))
    )
    reference_kinds = ("following", "followers", "post")
    count_exprs = [
        F.expr(f"count_if(kind = '{kind}') AS {kind}_refs") for kind in reference_kinds
    ]
    account_usernames = accounts.selectExpr("username", "'account'")
    return (
        references.union(account_usernames)
        .filter("username IS NOT NULL")
        .groupBy("username")
        .agg(*count_exprs, F.expr("bool_or(kind = 'account') AS has_account"))
        .filter("NOT has_account")
        .drop("has_account")
    )
