"""The command line: import person files, run any job, or leave a streaming job running."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wagepanel.errors import InputError
from wagepanel.plans import (
    diagnostics,
    exploration,
    features,
    figures,
    ingest,
    panel,
    quality,
    revision,
    segmentation,
    study,
    training,
    validation,
)
from wagepanel.session import build_session
from wagepanel.sources.formats import WaveFile
from wagepanel.sources.importing import import_waves
from wagepanel.streaming import deliveries, fieldwork

_JOB_MODULES = (
    study,
    ingest,
    revision,
    quality,
    exploration,
    panel,
    features,
    segmentation,
    training,
    validation,
    diagnostics,
    figures,
    deliveries,
    fieldwork,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in _JOB_MODULES for name in module.__all__
}

STREAMS = {
    "stream_prepare_deliveries": deliveries.preparation_job,
    "stream_latest_records": deliveries.latest_records_job,
    "stream_exclusion_waterfall": fieldwork.waterfall_job,
    "stream_duplicate_keys": fieldwork.duplicates_job,
    "stream_salary_medians": fieldwork.medians_job,
    "stream_error_monitor": fieldwork.errors_job,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code: 0 on success, 1 on an input error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wagepanel").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except InputError as error:
        print(f"wagepanel: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(_: argparse.Namespace) -> None:
    lines = []
    for module in _JOB_MODULES:
        lines.append(_get_doc_summary(module))
        lines += [
            f"  {name:28}{_get_doc_summary(JOBS[name])}" for name in module.__all__
        ]
    print("\n".join(lines))


def _run_import(arguments: argparse.Namespace) -> None:
    one_line_per_row = arguments.one_line_per_row
    files = [
        WaveFile(path, period, one_line_per_row=one_line_per_row)
        for period, path in arguments.files
    ]
    spark = _create_session("import", arguments)
    import_waves(spark, files, arguments.data, arguments.replace).show()


def _run_batch_job(arguments: argparse.Namespace) -> None:
    result_df = _invoke_job(JOBS[arguments.job], arguments, models_dir=arguments.models)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.printSchema()
        result_df.orderBy(*result_df.columns).show(arguments.show, truncate=False)


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    job = _invoke_job(STREAMS[arguments.job], arguments)
    job.start(processingTime=arguments.every).awaitTermination()


def _invoke_job(
    job: Callable, arguments: argparse.Namespace, models_dir: str | None = None
):
    """Validate the CLI directories and options against the job's signature, then call the job."""
    dir_options = {"output_dir": arguments.output, "models_dir": models_dir}
    options = {name: path for name, path in dir_options.items() if path} | dict(
        arguments.set
    )
    supported = list(inspect.signature(job).parameters)[2:]
    if unsupported := [name for name in options if name not in supported]:
        raise InputError(
            f"{arguments.job} does not take {unsupported}; its options are {supported}"
        )
    return job(_create_session(arguments.job, arguments), arguments.data, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wagepanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    def add_spark_command(
        name: str, command: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_key_value,
            action="append",
            default=[],
            help="a Spark setting, as NAME=VALUE",
        )
        return subparser

    import_parser = add_spark_command(
        "import", _run_import, "store person files as waves"
    )
    import_parser.add_argument(
        "files", type=_parse_key_value, nargs="+", metavar="PERIOD=PATH"
    )
    import_parser.add_argument(
        "--replace", action="store_true", help="replace waves that are there"
    )
    import_parser.add_argument(
        "--one-line-per-row", action="store_true", help="no CSV cell holds a line break"
    )

    run_parser = add_spark_command("run", _run_batch_job, "run a job once")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--output", help="the folder for the job's tables, reports and models"
    )
    run_parser.add_argument(
        "--models", help="a folder of saved models to use instead of new ones"
    )
    run_parser.add_argument(
        "--save", help="a new folder to write the result to, as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=40, help="how many result rows to print"
    )

    follow_parser = add_spark_command(
        "follow", _run_streaming_job, "leave a streaming job running"
    )
    follow_parser.add_argument("job", choices=STREAMS, metavar="JOB")
    follow_parser.add_argument(
        "--output", required=True, help="the folder for table and checkpoint"
    )
    follow_parser.add_argument(
        "--every", default="5 minutes", help="how often to look for new files"
    )

    for subparser in (run_parser, follow_parser):
        subparser.add_argument(
            "--set",
            type=_parse_option,
            action="append",
            default=[],
            help="a job option, as NAME=VALUE",
        )
    return parser


def _create_session(job_name: str, arguments: argparse.Namespace) -> SparkSession:
    return build_session(f"wagepanel {job_name}", dict(arguments.conf))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to the raw string."""
    name, value = _parse_key_value(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
