"""Jobs that update the stored account documents.

``batch`` is the idempotency key for the requests being applied. Rerunning a job with the same key
completes any unfinished writes without applying anything twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.jobs.store import Store, with_new_ids
from feedlens.operators.accounts import CREATED, evaluate_signups
from feedlens.operators.follow_log import build_updated_documents
from feedlens.operators.follows import rebuild_user_documents


def register_accounts(store: Store, signups: DataFrame, batch: str) -> DataFrame:
    """Create an account with empty follow lists per available username, and return all decisions.

    The decisions are persisted first, so a rerun returns the same results.
    """
    batch_label = f"signups-{batch}"
    existing = store.accounts.read()
    store.signups.append(evaluate_signups(signups, existing), batch_label)
    decisions = store.signups.written_by(batch_label)
    if not store.accounts.has(batch_label):
        empty_array = F.array().cast("array<string>")
        created = decisions.filter(f"status = '{CREATED}'").withColumns(
            {
                "followers": empty_array,
                "following": empty_array,
                "origin": F.lit("signup"),
            }
        )
        store.accounts.upsert(
            with_new_ids(created, "seq", existing, "account_id"), batch_label
        )
    return decisions


def apply_follow_requests(store: Store, requests: DataFrame, batch: str) -> None:
    """Apply follows and unfollows to both accounts' lists, upserting only affected documents."""
    batch_label = f"follows-{batch}"
    if not store.accounts.has(batch_label):
        store.accounts.upsert(
            build_updated_documents(store.accounts.read(), requests), batch_label
        )


def rebuild_documents(store: Store) -> None:
    """Deduplicate documents by username and reconcile their follower and following lists."""
    store.accounts.replace(rebuild_user_documents(store.accounts.read()))
