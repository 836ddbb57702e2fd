"""Command-line interface: `python -m tallyhouse run | import | history | job | jobs`."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.catalog import JOBS
from tallyhouse.operators.alerts import DINGTALK, FEISHU
from tallyhouse.operators.summary import build_narratives
from tallyhouse.plans import publishing
from tallyhouse.plans.csv_folder import import_exports
from tallyhouse.plans.history import read_published_history
from tallyhouse.rules import DEFAULT_THRESHOLD, Rules
from tallyhouse.session import session_builder
from tallyhouse.sources.csv_exports import ExportFolder
from tallyhouse.sources.tables import TableFolder
from tallyhouse.storage.runs import Run

WEBHOOK_ENV_VAR = "TALLYHOUSE_WEBHOOK_URL"

_SOURCES_BY_FORMAT = {"csv": ExportFolder, "parquet": TableFolder}
_SETTING_PARSERS = {
    bool: lambda text: text.lower() == "true",
    int: int,
    int | None: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (ValueError, FileNotFoundError) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Reconcile orders with payments."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="reconcile a folder; publish report, narrative and alert"
    )
    run_parser.add_argument("input_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument("--format", choices=_SOURCES_BY_FORMAT, default="csv")
    run_parser.add_argument("--threshold", default=DEFAULT_THRESHOLD)
    run_parser.add_argument(
        "--strict-ids", action="store_true", help="absent order ids never match"
    )
    run_parser.add_argument(
        "--run-id", help="YYYYMMDD_HHMMSS; that of a stopped run completes it"
    )
    run_parser.add_argument("--channel", choices=(FEISHU, DINGTALK), default=FEISHU)
    run_parser.epilog = (
        f"The alert is posted to the address in ${WEBHOOK_ENV_VAR}, if that is set."
    )
    run_parser.set_defaults(command=_run)

    import_parser = subparsers.add_parser(
        "import", help="turn CSV exports into tables for the other jobs"
    )
    import_parser.add_argument("export_dir")
    import_parser.add_argument("data_dir")
    import_parser.set_defaults(command=_import)

    history_parser = subparsers.add_parser(
        "history", help="list the finished runs of an output folder"
    )
    history_parser.add_argument("output_dir")
    history_parser.set_defaults(command=_history)

    job_parser = subparsers.add_parser(
        "job", help="run any job on a folder of Parquet tables"
    )
    job_parser.add_argument("name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("settings", nargs="*", metavar="PARAMETER=VALUE")
    job_parser.add_argument(
        "--save", metavar="PATH", help="write the returned rows; else show a few"
    )
    job_parser.set_defaults(command=_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run(arguments: argparse.Namespace) -> None:
    rules = Rules(arguments.threshold, null_ids_match=not arguments.strict_ids)
    webhook = publishing.Webhook(os.environ.get(WEBHOOK_ENV_VAR), arguments.channel)
    spark = session_builder().getOrCreate()
    folder = _SOURCES_BY_FORMAT[arguments.format](spark, arguments.input_dir)
    run = Run.start(spark, arguments.output_dir, arguments.run_id, rules)
    publishing.publish_run(run, folder, webhook, with_report=True)

    for load in run.read(publishing.LOADS).collect():
        counts = {"rows": load.row_count, "orders": load.order_count}
        counts_text = "".join(
            f", {count} {unit}" for unit, count in counts.items() if count is not None
        )
        print(f"{load.source}: {load.status}{counts_text}")
    summary_df = run.read(publishing.SUMMARY)
    alert = run.read(
        publishing.DELIVERIES if webhook.url else publishing.ALERTS
    ).first()
    print(build_narratives(summary_df).first().narrative, end="\n\n")
    metrics = summary_df.drop("top_missing", "top_pending").first().asDict()
    for name, value in {
        "run_id": run.run_id,
        **metrics,
        "alert": alert.delivery_status,
    }.items():
        print(f"{name:<18} {value}")


def _import(arguments: argparse.Namespace) -> None:
    import_exports(
        session_builder().getOrCreate(), arguments.export_dir, arguments.data_dir
    )


def _history(arguments: argparse.Namespace) -> None:
    runs_df = read_published_history(
        session_builder().getOrCreate(), arguments.output_dir
    )
    for run in runs_df.toLocalIterator():
        print(f"== {run.run_time_text} UTC, run {run.run_id}\n{run.report_text}\n")


def _job(arguments: argparse.Namespace) -> None:
    job = JOBS.get(arguments.name)
    if job is None:
        raise ValueError(
            f"unknown job {arguments.name!r}; `tallyhouse jobs` lists them"
        )
    settings = dict(_parse_setting(job, text) for text in arguments.settings)
    result_df = job(session_builder().getOrCreate(), arguments.data_dir, **settings)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


def _parse_setting(job: Callable[..., DataFrame], text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in parameters:
        valid_names = ", ".join(parameters) or "no settings"
        raise ValueError(f"{job.__name__} takes {valid_names}, not {name}")
    if isinstance(parameters[name].default, tuple):
        return name, value.split(",")
    return name, _SETTING_PARSERS.get(parameters[name].annotation, str)(value)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:<28} {inspect.getdoc(job).splitlines()[0]}")
