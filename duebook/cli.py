"""Command-line interface. Run ``python -m duebook COMMAND``, or pass ``duebook/__main__.py`` to spark-submit."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from duebook import tables
from duebook.ledger.redate import redate_export
from duebook.news.jobs import load_delivered_news
from duebook.news.pretrained import PretrainedScorer
from duebook.plans.benchmarks import benchmark_models
from duebook.plans.book import RawBook, StoredBook
from duebook.plans.catalog import discover_queries
from duebook.plans.incremental import merge_and_rescore, refresh_report
from duebook.plans.ingest import ingest
from duebook.plans.refresh import Deliveries, refresh
from duebook.plans.run import (
    STAGES,
    Mode,
    RunOptions,
    RunStopped,
    import_models,
    load_tables,
    run,
    stage_log,
)
from duebook.reporting.jobs import export_dashboards, publish_dashboard_tables
from duebook.risk.jobs import require_risk_model
from duebook.session import build_session, tune_shuffle_partitions
from duebook.sources.files import Folder
from duebook.sources.landing import Landing
from duebook.sources.raw import RawInputs
from duebook.sources.warehouse import Warehouse
from duebook.streaming import news as news_streams
from duebook.streaming import receivables as receivable_streams
from duebook.streaming.runner import run_available_now, read_folder_stream

log = logging.getLogger(__name__)

# Maps each streaming job to its source dataset.
STREAMS = {
    "stories": "rss_items",
    "sector_sentiment": "rss_items",
    "inbox_receivables": "inbox_files",
    "payer_profiles": "receivable_updates",
    "version_scores": "receivable_updates",
}

OPTIONS = {
    "--inputs": {
        "required": True,
        "help": "folder with the raw inputs, as NAME.parquet",
    },
    "--warehouse": {
        "required": True,
        "help": "folder with the stored tables and models",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day up to which unpaid receivables age",
    },
    "--target": {"required": True, "help": "new folder to write to"},
    "--companies-csv": {"help": "read the companies from this CSV export"},
    "--receivables-csv": {"help": "read the receivables from this CSV export"},
    "--multiline-csv": {
        "action": "store_true",
        "help": "let quoted values span lines; each file is then one task",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail the load if any row is rejected",
    },
}
_LOAD_OPTIONS = [option for option in OPTIONS if option != "--target"]


def _build_raw_inputs(spark: SparkSession, args: Namespace) -> RawInputs:
    csv_paths = {"companies": args.companies_csv, "receivables": args.receivables_csv}
    return RawInputs(
        spark,
        args.inputs,
        {name: path for name, path in csv_paths.items() if path},
        args.multiline_csv,
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Load, score, segment and report."""
    warehouse = Warehouse(spark, args.warehouse)
    scorer = PretrainedScorer(*args.sentiment_model) if args.sentiment_model else None
    options = RunOptions(strict=args.strict, scorer=scorer, stop_in=args.stop_in)
    inputs = _build_raw_inputs(spark, args) if args.inputs else None
    try:
        if args.load_only:
            load_tables(warehouse, inputs, args.as_of, options)
        else:
            run(warehouse, args.mode, args.as_of, inputs, options, args.resume)
    except RunStopped as exc:
        log.warning("%s", exc)
    stage_log(warehouse).show()


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load only companies, receivables and indicators."""
    ingest(
        Warehouse(spark, args.warehouse),
        _build_raw_inputs(spark, args),
        args.as_of,
        args.strict,
    ).show()


def _import_models(spark: SparkSession, args: Namespace) -> None:
    """Import the pretrained random forest and segmentation models into the warehouse."""
    import_models(Warehouse(spark, args.warehouse), RawBook(spark, args.inputs))


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the change feed and rescore the affected rows with the saved random forest."""
    updates_df = RawInputs(spark, args.inputs).read("receivable_updates")
    merge_and_rescore(
        Warehouse(spark, args.warehouse), updates_df, args.as_of, args.processed_at
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored report from the current tables, without running the models."""
    refresh_report(Warehouse(spark, args.warehouse))


def _news(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the stored news with the RSS documents and search responses in the landing directory."""
    policy = RawBook(spark, args.inputs, args.as_of).news_policy
    load_delivered_news(
        Warehouse(spark, args.warehouse), Landing(spark, args.landing).inbox(), policy
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed files and the change feed, then score, segment and report with the saved models."""
    book = RawBook(spark, args.inputs, args.as_of)
    landing = Landing(spark, args.landing)
    deliveries = Deliveries(
        landing.inbox(), landing.responses(), book.inputs.read("receivable_updates")
    )
    refresh(Warehouse(spark, args.warehouse), deliveries, args.as_of, book.news_policy)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the report and headlines to fixed paths for dashboards."""
    publish_dashboard_tables(Warehouse(spark, args.warehouse), args.target)


def _benchmark(spark: SparkSession, args: Namespace) -> None:
    """Evaluate both models on warehouse data and write the report, confusion matrix and segment map."""
    benchmark_models(Warehouse(spark, args.warehouse), args.target).show(vertical=True)


def _dashboards(spark: SparkSession, args: Namespace) -> None:
    """Export dashboard metrics from a scored warehouse."""
    book = StoredBook(Warehouse(spark, args.warehouse))
    panels = export_dashboards(
        book, RawBook(spark, args.inputs).word_lists.stop, args.target
    )
    log.info("wrote %s to %s", ", ".join(panels), args.target)


def _build_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, args: Namespace
) -> DataStreamWriter:
    if STREAMS[args.job] == "rss_items":
        build_writer = (
            news_streams.stories_writer
            if args.job == "stories"
            else news_streams.sector_sentiment_writer
        )
        return build_writer(
            stream_df,
            warehouse,
            RawBook(warehouse.spark, args.inputs, args.as_of).news_policy,
        )
    book = StoredBook(warehouse)
    if args.job == "inbox_receivables":
        return receivable_streams.inbox_receivables_writer(
            stream_df, warehouse, book.companies, args.as_of
        )
    if args.job == "payer_profiles":
        return receivable_streams.payer_profiles_writer(
            stream_df, warehouse, book.companies, args.as_of
        )
    model = require_risk_model(warehouse)
    return receivable_streams.version_scores_writer(
        stream_df, warehouse, book.pin("timeline", "calendar"), model, args.as_of
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream files from a landing directory into the warehouse."""
    stream_df = read_folder_stream(spark, args.landing, STREAMS[args.job])
    writer = _build_stream_writer(stream_df, Warehouse(spark, args.warehouse), args)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _redate(spark: SparkSession, args: Namespace) -> None:
    """Copy a receivable export with its due dates spread over the last two years."""
    redate_export(
        spark, args.source, args.target, args.as_of, multiline=args.multiline_csv
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the raw inputs."""
    result_df = discover_queries()[args.name](spark, args.inputs)
    if args.target:
        result_df.write.parquet(args.target)
    else:
        result_df.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duebook", description="Credit-risk analytics for receivables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            conflict_handler="resolve",
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        return subparser

    subparser = add_command("run", _run, *_LOAD_OPTIONS)
    subparser.add_argument(
        "--inputs", help="folder with the raw inputs; only the full mode needs it"
    )
    subparser.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.FULL)
    subparser.add_argument(
        "--load-only",
        action="store_true",
        help="only the four loading stages of the full mode",
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="continue the last run, skipping its finished stages",
    )
    subparser.add_argument(
        "--stop-in",
        choices=STAGES,
        help="do this stage's work, then stop without publishing it",
    )
    subparser.add_argument(
        "--sentiment-model",
        nargs=2,
        metavar=("ONNX", "TOKENIZER"),
        help="score news with this model",
    )

    add_command("ingest", _ingest, *_LOAD_OPTIONS)
    add_command("import-models", _import_models, "--inputs", "--warehouse")

    subparser = add_command("merge", _merge, "--inputs", "--warehouse", "--as-of")
    subparser.add_argument(
        "--processed-at",
        type=datetime.fromisoformat,
        help="the time to stamp on the new scores",
    )

    for name, action in (("news", _news), ("refresh", _refresh)):
        subparser = add_command(name, action, "--inputs", "--warehouse", "--as-of")
        subparser.add_argument(
            "--landing",
            required=True,
            help="folder with the fetched CSV, XML and JSON files",
        )

    add_command("report", _report, "--warehouse")
    for name, action in (("publish", _publish), ("benchmark", _benchmark)):
        subparser = add_command(name, action, "--warehouse")
        subparser.add_argument(
            "--target",
            required=True,
            help="folder to publish in; the last edition there is replaced",
        )
    add_command("dashboards", _dashboards, "--inputs", "--warehouse", "--target")

    subparser = add_command("stream", _stream, "--inputs", "--warehouse", "--as-of")
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    subparser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up once",
    )

    subparser = add_command("redate", _redate, "--target", "--as-of", "--multiline-csv")
    subparser.add_argument("source", help="the CSV export")

    subparser = add_command("query", _query, "--inputs")
    subparser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    subparser.add_argument(
        "--target",
        help="write Parquet to this new folder instead of showing the first rows",
    )
    return parser


def _get_max_input_bytes(spark: SparkSession, args: Namespace) -> int:
    """Return the size in bytes of the largest dataset referenced by the command's arguments."""
    paths = (
        getattr(args, option, None)
        for option in ("inputs", "receivables_csv", "source")
    )
    sizes = [Folder(spark, path).size() for path in paths if path]
    if "warehouse" in args:
        receivables_table = Warehouse(spark, args.warehouse).table(tables.RECEIVABLES)
        sizes.append(receivables_table.size(receivables_table.parts()))
    return max(sizes)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    tune_shuffle_partitions(spark, _get_max_input_bytes(spark, args))
    args.action(spark, args)
