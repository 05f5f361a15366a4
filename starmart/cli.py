"""Command-line interface. Run ``python -m starmart --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from starmart.config import ConfigurationError, LoadConfig, read_config
from starmart.jobs import discover_jobs
from starmart.plans.batch_load import (
    create_targets,
    load_sources,
    run_load,
    target_database,
)
from starmart.plans.model_load import run_model_load
from starmart.plans.purge import purge_leavers
from starmart.session import build_session, session_settings
from starmart.sources.catalog import bare_name
from starmart.sources.extracts import register_external_tables
from starmart.sources.source_set import SourceError
from starmart.storage.layout import MAX_FILE_ROWS, compact
from starmart.storage.table import Database
from starmart.streaming.attendance import (
    LeaveMatchStream,
    SiteTrafficStream,
    WorkStreakStream,
)
from starmart.streaming.job import Landing
from starmart.streaming.timesheets import TimesheetStream
from starmart.streaming.warehouse import (
    EmployeeDimensionStream,
    PayrollFactStream,
    WorkFactStream,
)

_STREAMS = {
    "work_fact": WorkFactStream,
    "dim_employee": EmployeeDimensionStream,
    "payroll_fact": PayrollFactStream,
    "timesheets": TimesheetStream,
    "site_traffic": SiteTrafficStream,
    "leave_matches": LeaveMatchStream,
    "work_streaks": WorkStreakStream,
}
_OPTION_PARSERS = {
    date: date.fromisoformat,
    int: int,
    float: float,
    tuple: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        options.action(options)
    except (ConfigurationError, SourceError) as error:
        parser.exit(2, f"starmart: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="A workforce and payroll warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, uses_config: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        if uses_config:
            sub.add_argument(
                "--config",
                action="append",
                default=[],
                help="a configuration file; may be repeated",
            )
            sub.add_argument(
                "--run-date",
                type=date.fromisoformat,
                help="the value of :run_date in source filters",
            )
            sub.add_argument("--target-root", help="the folder of the target database")
            sub.add_argument(
                "--extracts",
                help="a folder of Parquet extracts to register as the source tables",
            )
        return sub

    add_command("load", _load)
    model = add_command("model", _model)
    model.add_argument(
        "--model-file", help="a model to use besides the configured mapping sheet"
    )
    model.add_argument(
        "--model-tables",
        action="store_true",
        help="use the sources' model_targets and model_columns",
    )
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--landing", required=True, help="the folder with one subfolder per feed"
    )
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the stream keeps its progress",
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files per feed in one batch"
    )
    stream.add_argument(
        "--keep-superseded",
        type=int,
        help="delete all but so many of the folders this run replaces",
    )
    stream.add_argument(
        "--skip-seed",
        action="store_true",
        help="no batch load has run since this stream last did",
    )
    purge = add_command("purge", _purge)
    purge.add_argument(
        "--left-before",
        type=date.fromisoformat,
        required=True,
        help="the retention cutoff",
    )
    compaction = add_command("compact", _compact)
    compaction.add_argument("table")
    compaction.add_argument("--max-file-rows", type=int, default=MAX_FILE_ROWS)
    add_command("jobs", _list_jobs, uses_config=False)
    run = add_command("run", _run_job, uses_config=False)
    run.add_argument("name")
    run.add_argument("data_dir", help="a folder of Parquet extracts")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a keyword argument of the job",
    )
    run.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    return parser


def _init_spark_and_config(
    options: argparse.Namespace,
) -> tuple[SparkSession, LoadConfig]:
    spark = build_session()
    config = read_config(
        spark,
        *options.config,
        run_date=options.run_date,
        target_root=options.target_root,
    )
    if options.extracts:
        register_external_tables(
            Database.ensure(spark, config.source_database), options.extracts
        )
    return spark, config


def _load(options: argparse.Namespace) -> None:
    """Run the configured batch load."""
    run_load(*_init_spark_and_config(options))


def _model(options: argparse.Namespace) -> None:
    """Load the targets defined in a mapping sheet, model file or model tables."""
    run_model_load(
        *_init_spark_and_config(options), options.model_file, options.model_tables
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that writes to the configured database."""
    spark, config = _init_spark_and_config(options)
    specs = {
        bare_name(spec.name, config.table_suffix): spec for spec in config.target_tables
    }
    match options.name:
        case "work_fact":
            inputs = [load_sources(spark, config), specs.get("fact_employee_work")]
        case "dim_employee":
            inputs = [
                None if options.skip_seed else load_sources(spark, config),
                specs.get("dim_employee"),
            ]
        case "payroll_fact":
            inputs = [
                None if options.skip_seed else load_sources(spark, config),
                specs.get("fact_payroll"),
            ]
        case "timesheets":
            inputs = [load_sources(spark, config).required("employees")]
        case _:
            inputs = []
    landing = Landing(spark, options.landing, options.max_files)
    with session_settings(spark, config.spark_settings):
        job = _STREAMS[options.name](target_database(spark, config), *inputs)
        job.start(
            landing, options.checkpoint, options.interval, options.keep_superseded
        ).awaitTermination()


def _purge(options: argparse.Namespace) -> None:
    """Purge former employees from the configured database and print the old folders that still need deleting."""
    print(
        *purge_leavers(
            *_init_spark_and_config(options), options.left_before
        ).folders_left,
        sep="\n",
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact a configured target table and print its superseded folders."""
    tables = create_targets(*_init_spark_and_config(options))
    if options.table not in tables:
        raise ConfigurationError(f"{options.table} isn't a configured target")
    compact(tables[options.table], options.max_file_rows)
    print(*tables[options.table].superseded_folders(), sep="\n")


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in discover_jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(options: argparse.Namespace) -> None:
    """Run one job on a folder of extracts."""
    if not (job := discover_jobs().get(options.name)):
        raise ConfigurationError(
            f"there is no job {options.name}; 'starmart jobs' lists them"
        )
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise ConfigurationError(
                f"{options.name} takes {', '.join(defaults) or 'no settings'}, not {name}"
            )
        try:
            kwargs[name] = _OPTION_PARSERS.get(type(defaults[name]), str)(raw_value)
        except ValueError as error:
            raise ConfigurationError(f"{name}: {error}") from error
    result = job(build_session(), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=32)
