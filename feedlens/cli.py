"""Command-line interface for built-in queries, batch jobs on a store, and streaming jobs."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlens.jobs import accounts, edges, loading, pages
from feedlens.jobs.store import Store
from feedlens.operators.feeds import get_request_params
from feedlens.operators.posts import to_messages
from feedlens.plans.catalog import get_all_queries
from feedlens.plans.service import service_replay
from feedlens.session import configure_session
from feedlens.sources.dumps import read_lines
from feedlens.sources.inputs import read_files, read_tables, stream_files
from feedlens.sources.topics import open_topic
from feedlens.streaming import follows, posts, trends, visits
from feedlens.streaming.on_time import OnTimeTrends
from feedlens.streaming.runner import LIVE_INTERVAL, RunOptions

Command = Callable[[SparkSession, Namespace], StreamingQuery | None]

_PATH_ARGUMENTS = {
    "data": "folder of input tables, each named <table>.parquet",
    "store": "folder of the stored tables",
    "output": "folder for the results",
    "checkpoint": "folder in which the stream keeps its progress and state",
    "topic": "kafka://<servers>[/<topic>], or a folder of message files",
    "account-dump": "JSON-lines file or folder of accounts",
    "post-dump": "JSON-lines file or folder of posts",
    "signups": "Parquet file or folder of signups",
    "requests": "Parquet file or folder of follow requests",
    "drafts": "Parquet file or folder of post drafts",
    "pages": "Parquet file or folder of page requests",
    "batch": "a name for this input; running the job again under it repeats nothing",
}
# Streaming jobs whose state size can be bounded with --max-lateness.
_COMMANDS_WITH_LATENESS = {
    "ingest",
    "trends",
    "trends-approx",
    "counts",
    "bursts",
    "fanout",
    "sessions",
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *required_args: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required_args)
        return handler

    return register


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(
        args.checkpoint, None if args.once else args.interval, args.max_lateness
    )


def _read_stream(
    spark: SparkSession, args: Namespace, path: str, table: str
) -> DataFrame:
    return stream_files(spark, path, table, files_per_batch=args.batch_size)


def _ensure_edge_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    return (
        store if store.follows.exists() else store.import_follows(store.accounts.read())
    )


@_register_command("query", "data")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result."""
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


@_register_command("import", "data", "store")
def _import_tables(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored accounts, posts and edges from the input tables."""
    accounts_df, posts_df = read_tables(spark, args.data, "accounts", "posts")
    store = Store(spark, args.store)
    store.import_accounts(accounts_df).import_posts(posts_df).import_follows(
        accounts_df
    )


@_register_command("bulk-load", "account-dump", "post-dump", "store")
def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite accounts, edges and posts from two dumps and show the load report."""
    report = loading.bulk_load(
        Store(spark, args.store), args.account_dump, args.post_dump
    )
    report.orderBy("source", "outcome").show()


@_register_command("merge-accounts", "account-dump", "store", "batch")
def _merge_accounts(spark: SparkSession, args: Namespace) -> None:
    """Insert accounts from a dump, skipping usernames that already exist."""
    lines = read_lines(spark, args.account_dump)
    loading.merge_account_dump(Store(spark, args.store), lines, args.batch)


@_register_command("append-posts", "post-dump", "store", "batch")
def _append_posts(spark: SparkSession, args: Namespace) -> None:
    """Append posts from a dump to the posts table."""
    loading.append_posts(
        Store(spark, args.store), read_lines(spark, args.post_dump), args.batch
    )


@_register_command("register", "signups", "store", "batch")
def _register_accounts(spark: SparkSession, args: Namespace) -> None:
    """Create accounts for signups whose usernames are available."""
    signups = read_files(spark, args.signups, "signups")
    signup_results = accounts.register_accounts(
        Store(spark, args.store), signups, args.batch
    )
    signup_results.groupBy("status").count().show()


@_register_command("apply-follows", "requests", "store", "batch")
def _apply_follows(spark: SparkSession, args: Namespace) -> None:
    """Apply follow and unfollow requests to the edge table and the accounts' follow lists."""
    store = _ensure_edge_store(spark, args)
    requests = read_files(spark, args.requests, "follow_requests")
    edges.replay_follows(store, requests, args.batch)
    accounts.apply_follow_requests(store, requests, args.batch)


@_register_command("rebuild-documents", "store")
def _rebuild_documents(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the accounts' follower and following lists so that they are consistent."""
    accounts.rebuild_documents(Store(spark, args.store))


@_register_command("publish", "store", "topic", "batch")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the text of every stored post."""
    open_topic(args.topic).publish(
        to_messages(Store(spark, args.store).posts.read()), args.batch
    )


@_register_command("home", "pages", "store", "output")
def _write_home_pages(spark: SparkSession, args: Namespace) -> None:
    """Write every requested home page using the current posts and follows."""
    viewers = get_request_params(
        read_files(spark, args.pages, "page_requests"), "home", "viewer"
    )
    pages.home_pages(_ensure_edge_store(spark, args), viewers).write.parquet(
        args.output
    )


@_register_command("profile", "pages", "store", "output")
def _write_profile_pages(spark: SparkSession, args: Namespace) -> None:
    """Write every requested profile page using the current posts and follows."""
    page_requests = read_files(spark, args.pages, "page_requests")
    views = get_request_params(page_requests, "profile", "viewer", "owner_name")
    pages.profile_pages(_ensure_edge_store(spark, args), views).write.parquet(
        args.output
    )


@_register_command("replay", "data", "store")
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all service state from dumps and logs, or resume an interrupted replay."""
    service_replay(spark, args.data, Store(spark, args.store)).show()


@_register_command("ingest", "drafts", "store", "topic", "checkpoint")
def _ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Timestamp, store and publish new posts from a stream of drafts."""
    drafts = _read_stream(spark, args, args.drafts, "post_drafts")
    store = Store(spark, args.store)
    topic = open_topic(args.topic)
    return posts.ingest_posts(drafts, store, topic, _build_run_options(args))


def _start_topic_consumer(
    job_class: type, spark: SparkSession, args: Namespace
) -> StreamingQuery:
    messages = open_topic(args.topic).subscribe(spark, args.batch_size)
    return job_class(spark, args.output).start(messages, _build_run_options(args))


@_register_command("trends", "topic", "output", "checkpoint")
def _start_trends(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track each minute's top ten hashtags and write the current ranking to a text file."""
    return _start_topic_consumer(trends.LiveTrends, spark, args)


@_register_command("trends-on-time", "topic", "output", "checkpoint")
def _start_trends_on_time(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish each minute's top ten hashtags once, after a two-minute grace period."""
    return _start_topic_consumer(OnTimeTrends, spark, args)


@_register_command("close-on-time", "output")
def _flush_on_time_windows(spark: SparkSession, args: Namespace) -> None:
    """Publish the windows that a stopped trends-on-time job has left open."""
    OnTimeTrends(spark, args.output).close()


@_register_command("trends-approx", "topic", "output", "checkpoint")
def _start_trends_approx(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Estimate each minute's top ten hashtags using fixed-size state per window."""
    return _start_topic_consumer(trends.ApproxTrends, spark, args)


@_register_command("counts", "topic", "output", "checkpoint")
def _counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain hashtag counts per ten-minute window."""
    return _start_topic_consumer(trends.LiveCounts, spark, args)


@_register_command("bursts", "topic", "output", "checkpoint")
def _start_burst_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Raise alerts for hashtags whose usage spikes compared with the previous hour."""
    return _start_topic_consumer(trends.BurstAlerts, spark, args)


@_register_command("fanout", "drafts", "store", "output", "checkpoint")
def _start_fanout(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Fan out each new post to every follower's timeline."""
    job = posts.TimelineFanout(spark, args.output)
    drafts = _read_stream(spark, args, args.drafts, "post_drafts")
    return job.start(drafts, _ensure_edge_store(spark, args), _build_run_options(args))


@_register_command("recent-posts", "drafts", "store", "output", "checkpoint")
def _start_recent_posts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain each author's ten latest posts."""
    job = posts.RecentPosts(spark, args.output)
    drafts = _read_stream(spark, args, args.drafts, "post_drafts")
    return job.start(drafts, Store(spark, args.store), _build_run_options(args))


@_register_command("follows", "requests", "store", "checkpoint")
def _follows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update the edge table from a stream of follow requests."""
    requests = _read_stream(spark, args, args.requests, "follow_requests")
    return follows.stream_follows(
        requests, _ensure_edge_store(spark, args), _build_run_options(args)
    )


@_register_command("follower-counts", "requests", "store", "checkpoint")
def _start_follower_counts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain the edge table and each account's follower and following counts."""
    requests = _read_stream(spark, args, args.requests, "follow_requests")
    return follows.FollowerCounts(_ensure_edge_store(spark, args)).start(
        requests, _build_run_options(args)
    )


@_register_command("sessions", "pages", "output", "checkpoint")
def _sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Sessionize page requests by viewer."""
    page_requests = _read_stream(spark, args, args.pages, "page_requests")
    return visits.ViewerSessions(spark, args.output).start(
        page_requests, _build_run_options(args)
    )


@_register_command("profile-follows", "pages", "requests", "output", "checkpoint")
def _start_profile_follows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Join profile views to the follows that they lead to."""
    page_requests = _read_stream(spark, args, args.pages, "page_requests")
    follow_requests = _read_stream(spark, args, args.requests, "follow_requests")
    return visits.ProfileFollows(spark, args.output).start(
        page_requests, follow_requests, _build_run_options(args)
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__)
    parser.set_defaults(max_lateness=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, required_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        for arg_name in required_args:
            subparser.add_argument(
                f"--{arg_name}", required=True, help=_PATH_ARGUMENTS[arg_name]
            )
        if "checkpoint" in required_args:
            subparser.add_argument(
                "--once", action="store_true", help="stop at the end of the input"
            )
            subparser.add_argument(
                "--interval", default=LIVE_INTERVAL, help="time between batches"
            )
            subparser.add_argument(
                "--batch-size",
                type=int,
                help="most files per batch; for Kafka, most messages",
            )
        if name in _COMMANDS_WITH_LATENESS:
            subparser.add_argument(
                "--max-lateness", help="bound the state, for example '2 hours'"
            )
    query_parser = subparsers.choices["query"]
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and its settings come from ``spark-submit`` or its defaults."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedlens").setLevel(logging.INFO)
    spark = configure_session(
        SparkSession.builder.appName(f"feedlens {args.command}").getOrCreate()
    )
    streaming_query = _COMMANDS[args.command][0](spark, args)
    if streaming_query is not None:
        streaming_query.awaitTermination()
