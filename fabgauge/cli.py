"""CLI to ingest a file share, run the daily pipeline or a single job, or reconcile an inbox."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from fabgauge import plans, streaming
from fabgauge.filesystem import Folder
from fabgauge.operators.catalog import FolderRules
from fabgauge.plans.daily import DAILY_JOBS, FAILED, run_jobs
from fabgauge.plans.inbox import import_deliveries, read_inbox_documents
from fabgauge.plans.landing import land_lots, land_settings, land_share
from fabgauge.plans.reconciliation import ORIGINS, reconcile_inbox
from fabgauge.session import build_session, qualify_path
from fabgauge.settings import apply_overrides
from fabgauge.sinks.outbox import RecordLedger, format_run_tag
from fabgauge.sources.lots import LotDatabase


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` functions in `plans` and `streaming`, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs.update(inspect.getmembers(import_module(module.name), _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


def _apply_job_overrides(job: Callable, overrides: Mapping[str, object]) -> Callable:
    """Return `job` with `overrides` applied to its default arguments."""
    parameters = inspect.signature(job).parameters
    if unknown := overrides.keys() - parameters.keys():
        raise SystemExit(f"{job.__name__} takes no {' or '.join(sorted(unknown))}")
    kwargs = {
        name: apply_overrides(parameters[name].default, value)
        for name, value in overrides.items()
    }
    return partial(job, **kwargs)


def _setting(text: str) -> tuple[str, object]:
    """Parse `name=value`, treating the value as a plain string if it is not valid JSON."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list(options: argparse.Namespace) -> int:
    jobs = available_jobs().items()
    print(
        "\n".join(
            f"{name:30} {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
        )
    )
    return 0


def _land(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    lots = options.lots
    if lots.startswith("jdbc:"):
        lots = LotDatabase(lots, options.lot_table)
    land_settings(spark, options.settings, options.data)
    land_lots(spark, lots, options.data)
    exclusions = FolderRules(options.skip, options.skip_digit_led)
    decode_failures = land_share(
        spark, options.share, options.data, options.previous, exclusions
    )
    return 1 if decode_failures else 0


def _daily(options: argparse.Namespace) -> int:
    overrides = (
        json.loads(options.options.read_text("utf-8")) if options.options else {}
    )
    if unknown := overrides.keys() - DAILY_JOBS.keys():
        raise SystemExit(f"the daily run has no {' or '.join(sorted(unknown))}")
    jobs = {
        name: _apply_job_overrides(DAILY_JOBS[name], overrides.get(name, {}))
        for name in options.jobs
    }
    log_df = run_jobs(
        build_session(options.master), options.data, options.out, options.as_of, jobs
    )
    log_df.show(len(jobs), truncate=60)
    return 0 if log_df.filter(log_df.state == FAILED).isEmpty() else 1


def _run(options: argparse.Namespace) -> int:
    job = available_jobs()[options.job]
    if "as_of" in inspect.signature(job).parameters and options.as_of is None:
        raise SystemExit(f"{options.job} needs --as-of")
    overrides = {"out_dir": options.out, "as_of": options.as_of, **dict(options.set)}
    job = _apply_job_overrides(
        job, {name: value for name, value in overrides.items() if value is not None}
    )
    result_df = job(build_session(options.master), options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=40)
    return 0


def _import(options: argparse.Namespace) -> int:
    documents = read_inbox_documents(build_session(options.master), options.inbox)
    import_deliveries(documents, options.out, options.csv_dir).show(truncate=40)
    return 0


def _reconcile(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    metrics = reconcile_inbox(spark, options.data, options.out, options.origin).metrics
    print(json.dumps(metrics))
    return 1 if any(metrics.values()) else 0


def _counts(options: argparse.Namespace) -> int:
    spark = build_session(options.master)
    out_dir = qualify_path(spark, options.out)
    tag = options.as_of and format_run_tag(options.as_of)
    for job in Folder(out_dir).names():
        for version in RecordLedger(spark, f"{out_dir}/{job}").table.versions():
            if tag in (None, version.tag):
                print(json.dumps({"job": job, "run": version.tag, **version.metrics}))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fabgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name and describe every job").set_defaults(
        handler=_list
    )

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser

    land = add_command(
        "land", _land, "turn a folder tree of files into a new folder of input tables"
    )
    land.add_argument("--share", required=True, help="root folder of the files")
    land.add_argument("--settings", required=True, help="folder of the JSON settings")
    land.add_argument(
        "--lots", required=True, help="Parquet path or JDBC URL of the lots"
    )
    land.add_argument(
        "--lot-table", default="lots", help="table or subquery in the database"
    )
    land.add_argument(
        "--previous", help="earlier data folder whose unchanged cells are reused"
    )
    land.add_argument(
        "--skip", nargs="+", default=[], metavar="NAME", help="folders not to enter"
    )
    land.add_argument(
        "--skip-digit-led", action="store_true", help="nor those led by a digit"
    )

    as_of_kwargs = {
        "type": datetime.fromisoformat,
        "help": "the plant's time, as 2025-03-31T12:00",
    }
    daily = add_command(
        "daily", _daily, "run the publishing jobs, resuming an unfinished run"
    )
    daily.add_argument(
        "--out", required=True, help="folder for published files and state"
    )
    daily.add_argument("--as-of", required=True, **as_of_kwargs)
    daily.add_argument(
        "--jobs", nargs="+", choices=DAILY_JOBS, default=list(DAILY_JOBS)
    )
    daily.add_argument(
        "--options", type=Path, help="JSON file of further arguments, by job"
    )

    run = add_command("run", _run, "run one job or report")
    run.add_argument("job", choices=available_jobs(), metavar="JOB")
    run.add_argument("--out", help="folder for published files and state")
    run.add_argument("--as-of", **as_of_kwargs)
    run.add_argument(
        "--save", help="new folder for the returned rows, instead of showing some"
    )
    run.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job, such as days=10",
    )

    inbox = add_command(
        "import", _import, "load delivered documents and batches as a table of items"
    )
    inbox.add_argument("--inbox", required=True, help="root folder of the XML files")
    inbox.add_argument(
        "--out", required=True, help="folder for the items and the problems"
    )
    inbox.add_argument(
        "--csv-dir", help="where the batches lie, if not where their manifests say"
    )

    reconcile = add_command(
        "reconcile", _reconcile, "compare an imported inbox with the log sheets"
    )
    reconcile.add_argument(
        "--out", required=True, help="folder that the inbox was imported into"
    )
    reconcile.add_argument(
        "--origin", choices=ORIGINS, default="csv", help="the delivered form"
    )
    for subparser in (land, daily, run, reconcile):
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )

    counts = add_command(
        "counts", _counts, "show what each run published, and each filter dropped"
    )
    counts.add_argument(
        "--out", required=True, help="folder of the jobs' files and state"
    )
    counts.add_argument("--as-of", **as_of_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fabgauge").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return options.handler(options)
