"""CLI with one subcommand per job. Each prints a JSON report, then the first result rows."""

import argparse
import inspect
import json
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import astuple
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lapsewatch.errors import InputError
from lapsewatch.operators.campaign import CAPACITIES
from lapsewatch.operators.pricing import STANDARD_POLICIES, Policies, OfferTerms
from lapsewatch.operators.rule_checks import backtest_rule
from lapsewatch.operators.scoring import RuleWeights
from lapsewatch.operators.segments import SPEND
from lapsewatch.operators.snapshot import SnapshotWindows
from lapsewatch.plans import (
    campaigns,
    end_to_end,
    forecasts,
    ingest,
    launch,
    merges,
    processing,
    reports,
    snapshots,
    training,
)
from lapsewatch.plans.result import JobResult
from lapsewatch.queries.catalog import all_queries
from lapsewatch.session import build_session
from lapsewatch.sources import tables
from lapsewatch.streaming.customers import CustomerFeatureStream, LapseAlertStream
from lapsewatch.streaming.lines import CleaningStream, DailyQualityStream
from lapsewatch.streaming.uploads import WorkbookStream

Job = Callable[[SparkSession, argparse.Namespace], JobResult]

_STREAMS = {
    "workbooks": WorkbookStream,
    "lines": CleaningStream,
    "quality": DailyQualityStream,
    "features": CustomerFeatureStream,
    "lapses": LapseAlertStream,
}
_DATE_LIST_KWARGS = {"nargs": "+", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PROBABILITY_HELP = (
    f"{', '.join(campaigns.PROBABILITY_SOURCES)} or a column of the snapshot"
)
_ARGUMENTS = {
    "root": {"help": "storage root that holds the zones"},
    "folder": {"help": "folder of input files"},
    "lines": {"help": "Parquet table of invoice lines"},
    "snapshot": {"help": "location of a stored snapshot"},
    "later": {"help": "location of a later snapshot"},
    "model": {"help": "location of a saved model"},
    "policies": {"help": "Parquet table of policy terms"},
    "contacts": {"help": "Parquet table of earlier campaigns' contacts"},
    "stream": {"choices": list(_STREAMS)},
    "name": {"help": "a name that `queries` lists"},
    "--source": {"help": "read this table instead of the zone under the root"},
    "--dates": {**_DATE_LIST_KWARGS, "help": "ingest dates (default: all)"},
    "--root": {"help": "storage root whose quarantine keeps the rejected policies"},
    "--redo": {
        **_DATE_LIST_KWARGS,
        "default": (),
        "help": "finished ingest dates to publish again",
    },
    "--date-pattern": {
        "help": "layout of text dates that are not ISO, such as 'M/d/yyyy H:mm'"
    },
    "--references": {
        **_DATE_LIST_KWARGS,
        "help": "reference dates (default: every 30 days)",
    },
    "--lookback": {
        "type": int,
        "default": SnapshotWindows().lookback_days,
        "metavar": "DAYS",
    },
    "--horizon": {
        "type": int,
        "default": SnapshotWindows().horizon_days,
        "metavar": "DAYS",
    },
    "--hold-out": {
        "type": float,
        "default": training.HoldOut().share,
        "metavar": "SHARE",
    },
    "--seed": {"type": int, "default": training.HoldOut().seed},
    "--capacities": {"nargs": "+", "type": int, "default": CAPACITIES, "metavar": "K"},
    "--terms": {
        "nargs": 4,
        "action": "append",
        "metavar": ("POLICY", "SEGMENT", "COST", "UPLIFT"),
        "help": "one segment's terms; repeat for each (default: the two standard policies)",
    },
    "--weights": {
        "nargs": 3,
        "type": int,
        "default": astuple(RuleWeights()),
        "metavar": ("RECENCY", "FREQUENCY", "SPEND"),
        "help": "the rule's weights, as whole percentages that add up to 100",
    },
    "--probability": {
        "default": "rule",
        "help": f"chance of churn: {_PROBABILITY_HELP}",
    },
    "--probabilities": {"nargs": "+", "default": list(campaigns.PROBABILITY_SOURCES)},
    "--value": {"default": SPEND, "help": "column that holds a customer's value"},
    "--values": {"nargs": "+", "default": campaigns.VALUE_COLUMNS},
    "--order": {
        "default": "rule",
        "help": f"who is contacted first: {_PROBABILITY_HELP}",
    },
    "--control-share": {
        "type": float,
        "default": launch.CONTROL_SHARE,
        "metavar": "SHARE",
    },
    "--capacity": {
        "type": int,
        "metavar": "K",
        "help": "list at most this many customers",
    },
    "--days": {
        "type": int,
        "default": forecasts.FORECAST_DAYS,
        "help": "length of the forecast",
    },
    "--top": {
        "type": int,
        "default": 100,
        "metavar": "K",
        "help": "length of a target list",
    },
    "--per-country": {"action": "store_true", "help": "give each country its own list"},
    "--every": {"help": "keep running, at an interval such as '1 minute'"},
    "--show": {"type": int, "default": 20, "metavar": "ROWS", "help": "rows to print"},
    "--output": {
        "metavar": "FOLDER",
        "help": "also write the whole result to this new folder",
    },
    "--side-tables": {
        "metavar": "FOLDER",
        "help": "write further results, such as rejected rows",
    },
    "--conf": {
        "nargs": 2,
        "action": "append",
        "metavar": ("KEY", "VALUE"),
        "help": "a Spark setting that overrides this program's defaults",
    },
}
_COMMON_OPTIONS = ("--show", "--output", "--side-tables", "--conf")
_WINDOW_OPTIONS = ("--lookback", "--horizon")
_HOLD_OUT_OPTIONS = ("--hold-out", "--seed")
_PRICING_OPTIONS = ("--capacities", "--terms")
_CAMPAIGN_LIST_OPTIONS = ("--control-share", "--seed", "--capacity")
_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = (job, arguments)
        return job

    return register


def _windows(args: argparse.Namespace) -> SnapshotWindows:
    return SnapshotWindows(args.lookback, args.horizon)


def _hold_out(args: argparse.Namespace) -> training.HoldOut:
    return training.HoldOut(args.hold_out, args.seed)


def _probability_column(name: str) -> str:
    return campaigns.PROBABILITY_SOURCES.get(name, name)


def _policies(
    args: argparse.Namespace, default: Policies = STANDARD_POLICIES
) -> Policies:
    custom_policies = defaultdict(dict)
    for policy, segment, cost, uplift in args.terms or ():
        custom_policies[policy][segment] = OfferTerms(float(cost), float(uplift))
    return dict(custom_policies) or default


@_command("ingest", "folder")
def _ingest(spark, args):
    """Load a workbook, or a folder of them, as one typed table."""
    return ingest.ingest_workbooks(spark, args.folder)


@_command("process", "root", "--dates")
def _process(spark, args):
    """Publish the valid invoice lines from the workbooks in the raw zone."""
    return ingest.process_workbooks(spark, args.root, args.dates)


@_command("backfill", "lines", "root", "--redo", "--date-pattern")
def _backfill(spark, args):
    """Clean and publish all pending raw batches."""
    raw_df = tables.read_raw_lines(spark, args.lines)
    return processing.backfill_batches(
        raw_df, args.root, redo=args.redo, date_pattern=args.date_pattern
    )


@_command("prepare", "root", "--date-pattern", "--source", *_WINDOW_OPTIONS)
def _prepare(spark, args):
    """Publish the valid raw lines and their snapshot."""
    return end_to_end.publish_lines_and_snapshot(
        spark, args.root, args.date_pattern, args.source, _windows(args)
    )


@_command("funnel", "lines", "root")
def _funnel(spark, args):
    """Count raw lines by cleaning outcome and quarantine the rejected ones."""
    return processing.audit_line_outcomes(
        tables.read_raw_lines(spark, args.lines), args.root
    )


@_command("import", "folder", "root")
def _import(spark, args):
    """Publish processed Parquet files that have nanosecond timestamps."""
    return processing.import_nanosecond_lines(spark, args.folder, args.root)


@_command("profile", "lines", "--seed")
def _profile(spark, args):
    """Profile raw lines."""
    return reports.profile_raw_lines(spark, args.lines, args.seed)


@_command("snapshot", "root", *_WINDOW_OPTIONS, "--source", "--dates")
def _snapshot(spark, args):
    """Build and publish the latest labelled snapshot."""
    return snapshots.publish_snapshot(
        spark, args.root, _windows(args), args.source, args.dates
    )


@_command("history", "root", *_WINDOW_OPTIONS, "--references", "--source")
def _history(spark, args):
    """Build and publish snapshots for past reference dates."""
    return snapshots.publish_snapshot_history(
        spark, args.root, _windows(args), args.references, args.source
    )


@_command("merge-days", "lines", "root", "--dates")
def _merge_days(spark, args):
    """Merge new processed batches into the daily activity table."""
    lines_df = tables.read_processed_lines(spark, args.lines)
    return merges.merge_batches(lines_df, args.root, args.dates)


@_command("upsert", "snapshot", "root")
def _upsert(spark, args):
    """Upsert a snapshot into the customer table."""
    return merges.upsert_snapshot(tables.read_snapshot(spark, args.snapshot), args.root)


@_command("explore", "snapshot")
def _explore(spark, args):
    """Show how churn varies with each feature and how the scoring rule performs."""
    return reports.explore_snapshot(spark, args.snapshot)


@_command("clusters", "snapshot", "--seed")
def _clusters(spark, args):
    """Cluster customers into four behavioural segments."""
    return reports.cluster_snapshot(spark, args.snapshot, seed=args.seed)


@_command("drift", "snapshot", "later")
def _drift(spark, args):
    """Report feature drift between a snapshot and a later one."""
    return reports.compare_snapshots(spark, args.snapshot, args.later)


@_command("targets", "lines", "--top", "--per-country", "--lookback", "--weights")
def _targets(spark, args):
    """List the customers with the highest current churn risk."""
    rule_params = (SnapshotWindows(args.lookback), RuleWeights(*args.weights))
    return campaigns.list_targets(
        spark, args.lines, args.top, args.per_country, *rule_params
    )


@_command("backtest", "lines", *_WINDOW_OPTIONS, "--weights")
def _backtest(spark, args):
    """Measure the scoring rule's precision and lift at a series of past dates."""
    lines_df = tables.read_processed_lines(spark, args.lines)
    metrics_df = backtest_rule(lines_df, _windows(args), RuleWeights(*args.weights))
    return JobResult(metrics_df, {"weights": args.weights})


@_command("baseline", "snapshot", *_HOLD_OUT_OPTIONS)
def _baseline(spark, args):
    """Compare the baseline model with the scoring rule on held-out customers."""
    return training.compare_with_rule(spark, args.snapshot, _hold_out(args))


@_command("gain", "snapshot", *_HOLD_OUT_OPTIONS)
def _gain(spark, args):
    """Estimate a confidence interval for the model's gain over the scoring rule."""
    return training.estimate_gain(spark, args.snapshot, _hold_out(args))


@_command("cross-validate", "snapshot", "--seed")
def _cross_validate(spark, args):
    """Cross-validate the baseline model at several regularization strengths."""
    return training.cross_validate(spark, args.snapshot, seed=args.seed)


@_command("challenger", "snapshot", *_HOLD_OUT_OPTIONS)
def _challenger(spark, args):
    """Train a random forest and compare it with the baseline model."""
    return training.train_challenger(spark, args.snapshot, _hold_out(args))


@_command("fit", "snapshot", "model")
def _fit(spark, args):
    """Fit the baseline model on a full snapshot and save it."""
    return training.fit_model(spark, args.snapshot, args.model)


@_command("score", "snapshot", "model")
def _score(spark, args):
    """Apply a saved model to a snapshot."""
    return training.apply_model(tables.read_snapshot(spark, args.snapshot), args.model)


@_command("forecast", "root", "--days", *_HOLD_OUT_OPTIONS, "--source")
def _forecast(spark, args):
    """Train a spend model, compare it with past spend and publish current customers' forecasts."""
    return forecasts.forecast_value(
        spark, args.root, args.days, _hold_out(args), args.source
    )


@_command(
    "price",
    "snapshot",
    *_PRICING_OPTIONS,
    "--weights",
    "--probability",
    "--value",
    "--order",
)
def _price(spark, args):
    """Price a campaign at each capacity."""
    pricing_params = (args.capacities, _policies(args), RuleWeights(*args.weights))
    columns = (
        _probability_column(args.probability),
        args.value,
        _probability_column(args.order),
    )
    return campaigns.price_campaign(spark, args.snapshot, *pricing_params, *columns)


@_command(
    "reprice", "snapshot", *_PRICING_OPTIONS, "--probabilities", "--values", "--order"
)
def _reprice(spark, args):
    """Price a campaign under several churn probabilities and customer values."""
    probability_cols = {name: _probability_column(name) for name in args.probabilities}
    columns = (probability_cols, args.values, _probability_column(args.order))
    return campaigns.reprice_campaign(
        spark, args.snapshot, args.capacities, _policies(args), *columns
    )


@_command("scenarios", "snapshot", "policies", "--root")
def _scenarios(spark, args):
    """Compare the policies defined in a table of offer terms."""
    return campaigns.compare_policies(spark, args.snapshot, args.policies, args.root)


@_command("launch", "root", "contacts", "--terms", *_CAMPAIGN_LIST_OPTIONS, "--source")
def _launch(spark, args):
    """Publish the next campaign's target list, with a random control group."""
    campaign_params = (
        _policies(args, launch.SEGMENTED_POLICIES),
        args.control_share,
        args.seed,
        args.capacity,
    )
    return launch.launch_campaign(
        spark, args.root, args.contacts, *campaign_params, args.source
    )


@_command(
    "run",
    "root",
    "--source",
    *_WINDOW_OPTIONS,
    *_PRICING_OPTIONS,
    "--weights",
    "--redo",
    "--date-pattern",
)
def _run(spark, args):
    """Run every stage from raw lines to priced customers, resuming any interrupted run."""
    pipeline_params = (
        _windows(args),
        _policies(args),
        args.capacities,
        RuleWeights(*args.weights),
    )
    return end_to_end.run_all_stages(
        spark, args.root, args.source, *pipeline_params, args.redo, args.date_pattern
    )


@_command("current", "root")
def _current(spark, args):
    """Show the priced customers from the last completed run, unless a batch has changed since."""
    return end_to_end.read_latest_run(spark, args.root)


@_command("stream", "stream", "folder", "root", "--every")
def _stream(spark, args):
    """Ingest new files from a folder as a stream."""
    stream = _STREAMS[args.stream](spark, args.folder, args.root)
    stream.run(args.every)
    return JobResult(stream.read(), {"stream": args.stream})


@_command("query", "name", "folder")
def _query(spark, args):
    """Run a predefined query on a folder of tables."""
    queries = all_queries()
    if args.name not in queries:
        raise InputError(f"there is no query named {args.name}; `queries` lists them")
    return JobResult(queries[args.name](spark, args.folder), {"query": args.name})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapsewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made questions.")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in (*arguments, *_COMMON_OPTIONS):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _output_result(result: JobResult, args: argparse.Namespace) -> None:
    df = result.table
    if args.output:
        df.write.parquet(args.output)
        df = df.sparkSession.read.parquet(args.output)
    if args.side_tables:
        for name, side_table in result.side_tables.items():
            side_table.write.parquet(f"{args.side_tables}/{name}")
    print(json.dumps(result.report, default=str, ensure_ascii=False, indent=2))
    if args.show:
        df.show(args.show, truncate=40)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on invalid input."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    job, _ = _COMMANDS[args.command]
    try:
        _output_result(job(spark or build_session(dict(args.conf or ())), args), args)
    except (ValueError, AnalysisException) as error:
        print(f"lapsewatch {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
