"""Pages rendered from a store, including the posts and follows ingested by the streams so far."""

from pyspark.sql import DataFrame

from feedlens.jobs.store import Store
from feedlens.operators import feeds


def home_pages(store: Store, viewers: DataFrame) -> DataFrame:
    """Build the home page for each username in a single-column DataFrame."""
    accounts = store.accounts_of(viewers.toDF("username"))
    return feeds.build_home_timeline(
        viewers, accounts, store.posts.read(), edges=store.edges()
    )


def profile_pages(store: Store, views: DataFrame) -> DataFrame:
    """Build the profile page for each ``(viewer, owner_name)``, with the current follow flag."""
    accounts = store.accounts_of(
        views.selectExpr("explode(array(viewer, owner_name)) AS username")
    )
    edges = store.edges_to(views.selectExpr("owner_name AS username"))
    return feeds.build_profile_pages(views, accounts, store.posts.read(), edges=edges)


def all_pages(store: Store) -> DataFrame:
    """Return the posts on every account's home and profile pages."""
    return feeds.build_account_pages(
        store.accounts.read(), store.edges(), store.posts.read()
    )
