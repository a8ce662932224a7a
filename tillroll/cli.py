"""Command-line interface."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.jobs.dashboard import run_dashboard
from tillroll.jobs.ingest import append_new_transactions
from tillroll.jobs.reporting import run_reporting
from tillroll.jobs.store import SourceChangedError, update_store
from tillroll.plans.catalogue import get_all_plans
from tillroll.reports import text
from tillroll.session import build_session
from tillroll.sources import files, samples, tables
from tillroll.sources.formats import save_table, write_csv, write_parquet
from tillroll.streaming.runner import StreamJob, await_queries
from tillroll.streaming.text import start_word_count

WRITERS = {"parquet": write_parquet, "csv": write_csv}
PLAN_OPTIONS = ("output_dir", "interval", "backtest", "statement", "rule")
USER_ERRORS = (
    tables.MissingTableError,
    tables.SchemaMismatchError,
    files.UnsafePathError,
    SourceChangedError,
)


def _list_plans() -> None:
    plans = get_all_plans()
    width = max(map(len, plans))
    for name, plan in plans.items():
        print(f"{name:{width}}  {inspect.getdoc(plan)}")


def _get_plan_options(args: argparse.Namespace) -> dict:
    return {
        name: getattr(args, name)
        for name in PLAN_OPTIONS
        if getattr(args, name) is not None
    }


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_all_plans()[args.plan](spark, args.data_dir, **_get_plan_options(args))
    if args.explain:
        result.explain(args.explain)
    elif args.save:
        files.require_disjoint_paths(
            spark, args.save, *(t.path(args.data_dir) for t in tables.SHOP_TABLES)
        )
        WRITERS[args.format](result, args.save)
    else:
        result.printSchema()
        result.show(args.rows, truncate=40)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    print(json.dumps(run_dashboard(spark, args.transactions, args.output_dir)))


def _run_reporting(spark: SparkSession, args: argparse.Namespace) -> None:
    print(json.dumps(run_reporting(spark, args.feed, args.output_dir)))


def _append_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    added = append_new_transactions(spark, args.feed, args.transactions, args.rejects)
    print(json.dumps({"added": added.count()}))


def _update_store(spark: SparkSession, args: argparse.Namespace) -> None:
    messages = tables.FEED.read(spark, args.feed) if args.feed else None
    changes = tables.CHANGES.read(spark, args.changes) if args.changes else None
    store = update_store(spark, args.transactions, args.store_dir, messages, changes)
    store.monthly_totals().orderBy("year", "month", ascending=False).show(12)


def _count_words(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.incremental:
        job = StreamJob(spark, args.output_dir)
        await_queries(start_word_count(tables.stream_text_files(spark, args.text), job))
        counts = job.result()
    else:
        lines = tables.read_text_files(spark, args.text)
        counts = save_table(text.word_counts(lines), f"{args.output_dir}/word_counts")
    text.most_frequent(counts).show(truncate=False)


def _write_samples(spark: SparkSession, args: argparse.Namespace) -> None:
    num_transactions = args.rows
    num_extra_rows = args.rows // 10
    options = {"customers": args.customers, "seed": args.seed}
    for table, df in (
        (
            tables.TRANSACTIONS,
            samples.sample_transactions(spark, num_transactions, **options),
        ),
        (tables.PRODUCT_COSTS, samples.sample_costs(spark)),
        (
            tables.FEED,
            samples.sample_feed(
                spark, num_extra_rows, after_id=num_transactions, **options
            ),
        ),
        (
            tables.CHANGES,
            samples.sample_changes(
                spark, num_extra_rows, last_id=num_transactions, **options
            ),
        ),
        (tables.TEXT_LINES, samples.sample_text(spark, num_extra_rows, args.seed)),
        (tables.KEYED_VALUES, samples.sample_pairs(spark, args.pairs, args.seed)),
    ):
        # Fail if the path exists, so that sample data never overwrites a real table.
        df.write.parquet(table.path(args.data_dir))


def _parse_setting(argument: str) -> tuple[str, str]:
    key, separator, value = argument.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {argument!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Sales analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be given several times",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    run = commands.add_parser("run", help="run a ready-made query on a data folder")
    run.add_argument(
        "plan", choices=get_all_plans(), metavar="NAME", help="see 'tillroll list'"
    )
    run.add_argument("data_dir", help="folder that holds the tables")
    run.add_argument("--output-dir", help="where a job keeps what it saves")
    run.add_argument(
        "--interval", help="keep a stream running, for example with '1 minute'"
    )
    run.add_argument(
        "--backtest",
        action=argparse.BooleanOptionalAction,
        help="predict the latest days and show what happened (the default), or the days to come",
    )
    run.add_argument("--statement", help="SQL for adhoc_sql_report")
    run.add_argument(
        "--rule", type=pkgutil.resolve_name, help="custom_row_rule's module:function"
    )
    run.add_argument("--rows", type=int, default=20, help="how many rows to print")
    run.add_argument(
        "--format", choices=WRITERS, default="parquet", help="format for --save"
    )
    output_group = run.add_mutually_exclusive_group()
    output_group.add_argument(
        "--save", metavar="PATH", help="write the result instead of printing it"
    )
    output_group.add_argument(
        "--explain", choices=("formatted", "extended"), help="print Spark's plan"
    )
    run.set_defaults(action=_run_plan)

    dashboard = commands.add_parser("dashboard", help="save the four dashboard reports")
    dashboard.add_argument("transactions", help="Parquet table of transactions")
    dashboard.add_argument("output_dir")
    dashboard.set_defaults(action=_run_dashboard)

    reporting = commands.add_parser(
        "reporting", help="store a raw feed and report on it"
    )
    reporting.add_argument("feed", help="Parquet table of raw records")
    reporting.add_argument("output_dir", help="reuse it to resume after a stop")
    reporting.set_defaults(action=_run_reporting)

    append = commands.add_parser(
        "append", help="add a feed's new transactions to a table in place"
    )
    append.add_argument("feed", help="Parquet table of raw records")
    append.add_argument("transactions", help="Parquet folder of transactions")
    append.add_argument("rejects", help="where this feed's unusable records go")
    append.set_defaults(action=_append_feed)

    update = commands.add_parser(
        "update", help="take a delivery into a store and its totals"
    )
    update.add_argument("transactions", help="Parquet table that the store starts from")
    update.add_argument("store_dir", help="reuse it for every delivery")
    update.add_argument("--feed", help="Parquet table of raw records")
    update.add_argument(
        "--changes", help="Parquet table of corrections and cancellations"
    )
    update.set_defaults(action=_update_store)

    words = commands.add_parser("words", help="count the words in text files")
    words.add_argument("text", help="UTF-8 text file or folder")
    words.add_argument("output_dir")
    words.add_argument(
        "--incremental", action="store_true", help="add only a folder's new files"
    )
    words.set_defaults(action=_count_words)

    sample = commands.add_parser(
        "sample", help="fill a new data folder with sample tables"
    )
    sample.add_argument("data_dir")
    sample.add_argument(
        "--rows", type=int, default=10_000, help="number of transactions"
    )
    sample.add_argument("--customers", type=int, default=100)
    sample.add_argument(
        "--pairs", type=int, default=100_000, help="number of keyed values"
    )
    sample.add_argument("--seed", type=int, default=0)
    sample.set_defaults(action=_write_samples)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_plans()
        return 0
    if args.command == "run":
        plan_params = inspect.signature(get_all_plans()[args.plan]).parameters
        for name in _get_plan_options(args).keys() - plan_params.keys():
            parser.error(f"{args.plan} does not take --{name.replace('_', '-')}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.action(build_session(dict(args.conf)), args)
    except USER_ERRORS as error:
        print(f"tillroll: {error}", file=sys.stderr)
        return 1
    return 0
