"""The command line: run the report, validate a table, look after an output table, or run any job by name."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date

from tallyline.catalog import JOBS
from tallyline.operators.compaction import (
    TARGET_FILE_BYTES,
    compact,
    count_files_per_date,
)
from tallyline.plans.report.job import launch_report
from tallyline.plans.report.questions import TOP_N
from tallyline.quality.documents import load_suite_files, get_suite_path
from tallyline.quality.stored import validate_location
from tallyline.session import (
    ANONYMOUS_S3_SETTINGS,
    DEFAULT_APP_NAME,
    open_session,
    read_settings,
)
from tallyline.sources.outputs import OutputTable

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    return options.command(options) or 0


def _report(options: argparse.Namespace) -> None:
    """Answer the three standing questions about the events at a location."""
    launch_report(
        options.input,
        **_get_session_options(options),
        n=options.top_n,
        validate=options.validate,
        save_suites=options.save_suites,
        suite_dir=options.suite_dir,
        upper_case=options.upper_case,
    )


def _validate(options: argparse.Namespace) -> int:
    """Check a Parquet table against saved suites; the exit status is 1 if a check fails."""
    if options.task and not options.suite_dir or not (options.task or options.suite):
        raise SystemExit("name the suites with --suite, or with --suite-dir and --task")
    paths = {task: get_suite_path(options.suite_dir, task) for task in options.task}
    paths.update(zip(options.suite, options.suite))
    spark = open_session(**_get_session_options(options))
    outcomes = validate_location(
        spark, options.input, *load_suite_files(spark, paths).values(), by=options.by
    )
    return 0 if outcomes.filter("NOT success").isEmpty() else 1


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of a date-partitioned Parquet table."""
    table = OutputTable.open(
        open_session(**_get_session_options(options)), options.table
    )
    compact(table, options.target_bytes)
    count_files_per_date(table).orderBy("date", ascending=False).show(MAX_DISPLAY_ROWS)


def _run(options: argparse.Namespace) -> None:
    """Run a job on the tables in a data folder, and show or store its result."""
    job = JOBS[options.job]
    parameters = {
        name: _parse_parameter_value(job, name, text) for name, text in options.set
    }
    spark = open_session(**_get_session_options(options))
    result = job(spark, options.data_dir, **parameters)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the jobs with their parameters."""
    for name, job in JOBS.items():
        print(
            f"{name}({', '.join(_get_parameter_defaults(job))})\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="Spark master; left to spark-submit by default"
    )
    session.add_argument("--app-name", default=DEFAULT_APP_NAME)
    session.add_argument(
        "--settings", metavar="FILE", help="a flat YAML or JSON map of Spark settings"
    )
    session.add_argument(
        "--conf", metavar="NAME=VALUE", type=_assignment, action="append", default=[]
    )
    session.add_argument(
        "--anonymous-s3",
        action="store_true",
        help="read public s3a:// buckets without credentials",
    )

    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, parents: Sequence = (session,)
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    report = add_command("report", _report)
    report.add_argument("input", help="a Parquet file, folder or object-store address")
    report.add_argument("--top-n", type=int, default=TOP_N)
    report.add_argument(
        "--validate", action="store_true", help="check the input and each result"
    )
    report.add_argument(
        "--save-suites", action="store_true", help="save the four suites as JSON files"
    )
    report.add_argument(
        "--suite-dir",
        help="where to save them; without --save-suites, the suites to validate with",
    )
    report.add_argument(
        "--upper-case",
        action="store_true",
        help="the input's column names are in upper case",
    )

    check = add_command("validate", _validate)
    check.add_argument("input", help="a Parquet file, folder or object-store address")
    check.add_argument(
        "--suite",
        action="append",
        default=[],
        metavar="FILE",
        help="a suite file; may be repeated",
    )
    check.add_argument("--suite-dir", help="the folder with the suites of --task")
    check.add_argument(
        "--task",
        action="append",
        default=[],
        help="use expectation_TASK.json; may be repeated",
    )
    check.add_argument(
        "--by",
        action="append",
        default=[],
        metavar="COLUMN",
        help="judge each value's rows separately",
    )

    compaction = add_command("compact", _compact)
    compaction.add_argument("table")
    compaction.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job", help="see the list command")
    run.add_argument(
        "data_dir",
        help="the folder that holds usage_events.parquet and the other tables",
    )
    run.add_argument(
        "--set",
        metavar="NAME=VALUE",
        type=_assignment,
        action="append",
        default=[],
        help="a parameter",
    )
    run.add_argument(
        "--result", metavar="PATH", help="write the result to this new Parquet folder"
    )

    add_command("list", _list, parents=())
    return parser


def _get_session_options(options: argparse.Namespace) -> dict:
    settings = {
        **(ANONYMOUS_S3_SETTINGS if options.anonymous_s3 else {}),
        **(read_settings(options.settings) if options.settings else {}),
        **dict(options.conf),
    }
    return {
        "master": options.master,
        "app_name": options.app_name,
        "settings": settings,
    }


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_parameter_value(job: Callable, name: str, text: str) -> object:
    """Read a value by the type of the parameter's default: dates in ISO form, lists with commas, maps as JSON."""

    def read(text: str, example: object) -> object:
        if isinstance(example, tuple):
            return tuple(read(item, example[0]) for item in text.split(","))
        if isinstance(example, date):
            return date.fromisoformat(text)
        return (
            json.loads(text)
            if isinstance(example, int | float) or text.startswith("{")
            else text
        )

    defaults = _get_parameter_defaults(job)
    if name not in defaults:
        raise SystemExit(
            f"{job.__name__} has no parameter {name}; it takes: {', '.join(defaults) or 'none'}"
        )
    try:
        return read(text, defaults[name])
    except ValueError as error:
        raise SystemExit(f"cannot read {name}={text}: {error}") from error
