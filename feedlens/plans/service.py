"""End-to-end replay that rebuilds the whole service in one run."""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.replay import ServiceRecords, replay_service
from feedlens.jobs.store import Store
from feedlens.sources.inputs import read_tables


def service_replay(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Rebuild accounts, posts, follows, pages and leaderboards from the dumps and logs.

    Returns the row count of each table. With a persistent ``store``, an interrupted run resumes.
    """
    tables = read_tables(
        spark, data_dir, *(field.name for field in fields(ServiceRecords))
    )
    return replay_service(store or Store.temporary(spark), ServiceRecords(*tables))
