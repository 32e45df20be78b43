"""Command-line interface for running the daily pipeline, a single stage, SQL on a lake, or any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.jobs import Job, discover_jobs, get_job_summary
from tallyhouse.merges.erasure import erase_customers
from tallyhouse.plans.daily import daily_run, daily_stages, run_stage
from tallyhouse.plans.publishing import query_lake
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import FILES, JDBC, Database, Extracts
from tallyhouse.storage import audit
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.tables import Lake
from tallyhouse.streaming.runner import Pace

# Job parameter parsers, keyed by the type of the default value. A Pace is specified by its interval.
PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Pace: Pace,
}
SAVE_HELP = (
    "write the result to this new Parquet folder instead of showing its first rows"
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("list", help="list all jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run or resume the daily job")
    _add_run_arguments(run_parser)
    run_parser.set_defaults(command=_run)

    stage_parser = subparsers.add_parser(
        "stage",
        help="run one task of the daily job, for a scheduler that orders them itself",
    )
    stage_parser.add_argument("task", choices=audit.TASKS)
    _add_run_arguments(stage_parser)
    stage_parser.set_defaults(command=_run_stage)

    sql_parser = subparsers.add_parser(
        "sql", help="query the tables of a lake by their names"
    )
    sql_parser.add_argument("lake")
    sql_parser.add_argument("query")
    sql_parser.add_argument("--save", help=SAVE_HELP)
    sql_parser.set_defaults(command=_run_sql)

    erase_parser = subparsers.add_parser(
        "erase", help="erase customers' personal data from a lake"
    )
    erase_parser.add_argument("lake")
    erase_parser.add_argument(
        "requests", help="a Parquet table with the column customer_id"
    )
    erase_parser.set_defaults(command=_erase)

    job_parser = subparsers.add_parser("job", help="run any job by name")
    job_parser.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="name",
        help="one of the names that `list` prints",
    )
    job_parser.add_argument("source", help="a folder of extracts, or a lake")
    job_parser.add_argument("--lake", help="where a job that stores tables keeps them")
    job_parser.add_argument("--save", help=SAVE_HELP)
    job_parser.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    job_parser.set_defaults(command=_run_job)
    return parser


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="the folder of extracts")
    parser.add_argument(
        "lake", help="the folder that receives all zones and the audit log"
    )
    parser.add_argument(
        "--run-id", default=audit.MANUAL_RUN, help="name a run to be able to resume it"
    )
    parser.add_argument(
        "--execution-date",
        type=date.fromisoformat,
        help="the day the run is for; today by default",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed stage is retried",
    )
    parser.add_argument(
        "--database",
        help="a JDBC URL or a folder with profiles and rates; the source by default",
    )
    parser.add_argument(
        "--multiline-csv",
        action="store_true",
        help="let quoted CSV fields hold line breaks",
    )
    parser.add_argument(
        "--jdbc-option", type=_pair, action="append", default=[], metavar="NAME=VALUE"
    )


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_database(options: argparse.Namespace) -> Database | None:
    if options.database is None:
        return None
    source_type = JDBC if options.database.startswith("jdbc:") else FILES
    return Database(options.database, source_type, dict(options.jdbc_option))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:35} {get_job_summary(job)}")


def _run(options: argparse.Namespace) -> None:
    daily_run(
        build_session(),
        options.source,
        options.lake,
        options.run_id,
        _build_database(options),
        options.execution_date,
        options.retry_delay,
        options.multiline_csv,
    )


def _run_stage(options: argparse.Namespace) -> None:
    lake = Lake(build_session(), options.lake)
    audit_log = audit.AuditLog(lake, options.run_id, options.execution_date)
    if options.task == audit.CLOSING:
        audit_log.record(audit.CLOSING, audit.SUCCESS)
    else:
        stages = daily_stages(
            Extracts(
                lake.spark,
                options.source,
                _build_database(options),
                options.multiline_csv,
            ),
            lake,
        )
        run_stage(options.task, stages[options.task], audit_log, options.retry_delay)


def _run_job(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    params = _parse_job_parameters(job, options.lake, dict(options.set))
    spark = build_session()
    with scratch_scope(spark):
        _save_or_show(job(spark, options.source, **params), options.save)


def _run_sql(options: argparse.Namespace) -> None:
    _save_or_show(
        query_lake(build_session(), options.lake, options.query), options.save
    )


def _erase(options: argparse.Namespace) -> None:
    spark = build_session()
    _save_or_show(
        erase_customers(
            Lake(spark, options.lake), spark.read.parquet(options.requests)
        ),
        None,
    )


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _parse_job_parameters(
    job: Job, lake_dir: str | None, raw_params: Mapping[str, str]
) -> dict[str, object]:
    declared_params = inspect.signature(job).parameters
    if "output_dir" in declared_params and not lake_dir:
        raise SystemExit(f"{job.__name__} stores tables and needs --lake")
    if "output_dir" not in declared_params and lake_dir:
        raise SystemExit(f"{job.__name__} stores no table; keep its result with --save")
    params: dict[str, object] = {"output_dir": lake_dir} if lake_dir else {}
    allowed_names = [
        name
        for name, param in declared_params.items()
        if type(param.default) in PARAMETER_PARSERS
    ]
    for name, raw_value in raw_params.items():
        if name not in allowed_names:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has: {', '.join(allowed_names) or 'none'}"
            )
        try:
            params[name] = PARAMETER_PARSERS[type(declared_params[name].default)](
                raw_value
            )
        except ValueError as error:
            raise SystemExit(f"cannot read {name}: {error}") from error
    return params
