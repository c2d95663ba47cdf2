"""Run the lakehouse's jobs and queries from a shell or a scheduler."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import zoned
from tillhouse.identity.identifiers import SHARING_LIMIT
from tillhouse.ingest.payloads import topic_streams
from tillhouse.plans.jobs import BRONZE_SOURCES, JOBS, run_jobs
from tillhouse.plans.live import STREAM_JOBS, load_files
from tillhouse.plans.run import Run
from tillhouse.privacy.erasure import erase_all_layers
from tillhouse.privacy.export import FORMAT_OPTIONS, export_subjects
from tillhouse.risk.scores import FLAG_THRESHOLD, TERMS, Weights
from tillhouse.session import build_session
from tillhouse.sources.schemas import FILE_FEEDS
from tillhouse.sources.streams import parquet_stream_source, read_kafka_messages
from tillhouse.sources.tables import (
    Source,
    export_source,
    as_extract_source,
    jdbc_source,
    mongodb_source,
    parquet_source,
)
from tillhouse.storage.catalog import create_layers, publish
from tillhouse.storage.compaction import TARGET_FILE_BYTES, compact
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming.events import publish_events
from tillhouse.streaming.runs import StreamRun

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "analytics",
    "cleanse",
    "identity",
    "ingest",
    "inventory",
    "maintenance",
    "plans",
    "privacy",
    "quality",
    "risk",
    "warehouse",
)


def find_queries() -> dict[str, Query]:
    """The public functions of the ``queries`` module of each of the lakehouse's ``AREAS``, by name."""
    modules = (
        import_module(f"{__package__}.{area}.queries") for area in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv``, by default the process's arguments, names."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.command(args)


def _list(args: Namespace) -> None:
    """List the batch jobs, streaming jobs and queries."""
    groups = {
        "run": {name: job.action for name, job in JOBS.items()},
        "stream": STREAM_JOBS,
        "query": find_queries(),
    }
    for command, functions in groups.items():
        for name, function in functions.items():
            summary = inspect.getdoc(getattr(function, "func", function)).splitlines()[
                0
            ]
            print(f"{command:6} {name:30} {summary}")


def _query(args: Namespace) -> None:
    """Run a query on a folder of raw tables, and show or save its result."""
    result = find_queries()[args.name](_get_session(args), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _setup(args: Namespace) -> None:
    """Create the layers in the catalog, and point it at the latest version of every table."""
    lake = _open_lakehouse(args)
    create_layers(lake, args.prefix)
    for name in lake.table_names():
        print(publish(lake, name, args.prefix))


def _run(args: Namespace) -> None:
    """Run batch jobs, all by default, after those that they need."""
    lake = _open_lakehouse(args)
    incremental = dict(args.incremental)
    run = Run(
        args.run_id,
        _build_batch_source(lake.spark, args, [*incremental, *args.partial]),
        tables=args.table,
        change_feed=args.change_feed,
        incremental=incremental,
        overlap=timedelta(minutes=args.overlap_minutes),
        partial=args.partial,
        adopt=args.adopt,
        close_deleted=args.close_deleted,
        by_trust=args.by_trust,
        sharing_limit=args.sharing_limit,
        run_date=args.run_date,
        weights=Weights(*args.weights),
        threshold=args.threshold,
        retrain=args.retrain,
    )
    for name in run_jobs(lake, run, args.jobs or None):
        print(name)


def _land(args: Namespace) -> None:
    """Load the files of a landing folder into Bronze, each once."""
    load_files(
        _open_lakehouse(args),
        args.feed,
        args.folder,
        _build_stream_run(args),
        args.keep_new_columns,
    ).awaitTermination()


def _stream(args: Namespace) -> None:
    """Run a streaming job."""
    lake = _open_lakehouse(args)
    STREAM_JOBS[args.job](
        lake, _build_stream_source(lake.spark, args), _build_stream_run(args)
    ).awaitTermination()


def _publish(args: Namespace) -> None:
    """Publish cleaned events as keyed JSON messages."""
    messages = _build_stream_source(_get_session(args), args)("topic_messages")
    publish_events(
        messages, args.sink, dict(args.option), _build_stream_run(args)
    ).awaitTermination()


def _compact(args: Namespace) -> None:
    """Rewrite a table's small files into few, clustered by some columns."""
    compact(
        _open_lakehouse(args)[args.table],
        args.cluster_by,
        args.file_bytes,
        args.partition,
        args.bloom_filters,
    )


def _erase(args: Namespace) -> None:
    """Apply erasure requests to every layer, and list the superseded folders that remain to be deleted."""
    lake = _open_lakehouse(args)
    for folder in erase_all_layers(
        lake, _build_batch_source(lake.spark, args)("privacy_requests")
    ):
        print(folder)


def _export(args: Namespace) -> None:
    """Answer access requests, with a subfolder for each customer."""
    lake = _open_lakehouse(args)
    export_subjects(
        lake,
        _build_batch_source(lake.spark, args)("privacy_requests"),
        args.output,
        args.output_format,
        args.as_of,
    )


def _get_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.local)


def _open_lakehouse(args: Namespace) -> Lakehouse:
    return Lakehouse(_get_session(args), args.lake)


def _build_batch_source(
    spark: SparkSession, args: Namespace, incremental: Collection[str] = ()
) -> Source | None:
    if args.jdbc:
        source = jdbc_source(spark, dict(args.jdbc), dict(args.split))
    elif args.mongodb:
        source = mongodb_source(spark, dict(args.mongodb))
    elif args.data is None:
        return None
    elif args.data_format == "parquet":
        source = parquet_source(spark, args.data)
    else:
        source = export_source(spark, args.data, args.data_format)
    return as_extract_source(source, dict(args.named), incremental)


def _build_stream_source(spark: SparkSession, args: Namespace) -> Source:
    from_broker = (
        topic_streams(read_kafka_messages(spark, dict(args.kafka)))
        if args.kafka
        else {}
    )

    def stream(name: str) -> DataFrame:
        if name in from_broker:
            return from_broker[name]
        if args.arrivals is None:
            raise SystemExit(f"the job reads {name}: give --arrivals")
        return parquet_stream_source(spark, args.arrivals)(name)

    return stream


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.once else args.interval)


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_KEY_VALUE_OPTIONS = {
    "action": "append",
    "default": [],
    "type": _pair,
    "metavar": "NAME=VALUE",
}


def _build_parser() -> ArgumentParser:
    epilog = "Arguments can be read from a file, one per line, given as @FILE. That keeps passwords out of sight."
    parser = ArgumentParser(
        "tillhouse", description=__doc__, epilog=epilog, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], None], *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(command=action)
        for add_arguments in groups:
            add_arguments(sub)
        return sub

    command(_list)

    query = command(_query)
    query.add_argument("name", choices=find_queries(), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="a folder with TABLE.parquet for each raw table"
    )
    query.add_argument("--output", help="a new folder for the result, as Parquet")

    command(_setup, _lake_arguments).add_argument(
        "--prefix", default="", help="goes before each database name"
    )

    run = command(_run, _lake_arguments)
    _source_arguments(run, required=False)
    run.add_argument("jobs", nargs="*", metavar="JOB")
    run.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="rises from run to run; repeat one to resume it",
    )
    run.add_argument(
        "--table",
        action="append",
        choices=BRONZE_SOURCES.values(),
        help="load only these source tables",
    )
    run.add_argument(
        "--incremental",
        **_KEY_VALUE_OPTIONS,
        help="a table to load by high-water mark, and its time column",
    )
    run.add_argument(
        "--overlap-minutes",
        type=int,
        default=0,
        help="how far those loads reach back before the mark",
    )
    run.add_argument(
        "--partial",
        action="append",
        default=[],
        metavar="TABLE",
        help="a table that gives only changes",
    )
    run.add_argument(
        "--change-feed",
        action="store_true",
        help="also load captured order changes, deletes included",
    )
    run.add_argument(
        "--adopt",
        action="append",
        default=[],
        metavar="COLUMN",
        help="carry a new order column to Gold",
    )
    run.add_argument(
        "--close-deleted",
        action="store_true",
        help="end the history of accounts that are gone",
    )
    run.add_argument(
        "--by-trust",
        action="store_true",
        help="group customers by the hierarchy of trust from now on",
    )
    run.add_argument(
        "--sharing-limit",
        type=int,
        default=SHARING_LIMIT,
        help="the most accounts on one identifier",
    )
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="the day to score risk for"
    )
    run.add_argument(
        "--weights", type=float, nargs=len(TERMS), default=[], metavar=TERMS
    )
    run.add_argument(
        "--threshold",
        type=float,
        default=FLAG_THRESHOLD,
        help="the score from which orders are flagged",
    )
    run.add_argument("--retrain", action="store_true", help="train a new fraud model")

    land = command(_land, _lake_arguments, _progress_arguments)
    land.add_argument("feed", choices=FILE_FEEDS)
    land.add_argument("--folder", required=True)
    land.add_argument(
        "--keep-new-columns",
        action="store_true",
        help="add further CSV columns to Bronze as text",
    )

    stream = command(_stream, _lake_arguments, _progress_arguments, _stream_arguments)
    stream.add_argument("job", choices=STREAM_JOBS, metavar="JOB")

    publisher = command(_publish, _progress_arguments, _stream_arguments)
    publisher.add_argument("sink", choices=("kafka", "parquet"))
    publisher.add_argument(
        "--option",
        **_KEY_VALUE_OPTIONS,
        help="an option of the sink, such as topic or path",
    )

    compaction = command(_compact, _lake_arguments)
    compaction.add_argument("table")
    compaction.add_argument("--cluster-by", nargs="+", required=True, metavar="COLUMN")
    compaction.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    compaction.add_argument(
        "--partition", action="append", help="rewrite only these partitions"
    )
    compaction.add_argument(
        "--bloom-filters",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="for point lookups",
    )

    command(_erase, _lake_arguments, _source_arguments)

    export = command(_export, _lake_arguments, _source_arguments)
    export.add_argument("--output", required=True, help="a new folder")
    export.add_argument("--output-format", choices=FORMAT_OPTIONS, default="json")
    export.add_argument(
        "--as-of", type=zoned, help="export the tables as they stood at this time"
    )
    return parser


def _lake_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lake", required=True, help="the root folder of the lakehouse"
    )


def _source_arguments(parser: ArgumentParser, required: bool = True) -> None:
    source = parser.add_mutually_exclusive_group(required=required)
    source.add_argument(
        "--data",
        help="a folder with TABLE.parquet or, in other formats, a subfolder per table",
    )
    source.add_argument(
        "--jdbc",
        **_KEY_VALUE_OPTIONS,
        help="an option of Spark's JDBC reader, such as url",
    )
    source.add_argument(
        "--mongodb", **_KEY_VALUE_OPTIONS, help="an option of the MongoDB connector"
    )
    parser.add_argument(
        "--data-format",
        choices=("parquet", "json", "csv", "orc", "avro"),
        default="parquet",
    )
    parser.add_argument(
        "--named", **_KEY_VALUE_OPTIONS, help="a raw table and what the source calls it"
    )
    parser.add_argument(
        "--split",
        **_KEY_VALUE_OPTIONS,
        help="a source table and the column by which JDBC reads it in parallel",
    )


def _progress_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="the folder that keeps this job's progress"
    )
    parser.add_argument(
        "--interval", default=StreamRun.interval, help="the time between micro-batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )


def _stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka",
        **_KEY_VALUE_OPTIONS,
        help="an option of Spark's Kafka source, for messages and events",
    )
    parser.add_argument(
        "--arrivals",
        help="a folder in whose subfolders, one per raw table, Parquet files arrive",
    )
