"""Run a job from the command line."""

import argparse
import inspect
import logging
import typing
from collections.abc import Collection, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tablefit.jobs import JOBS, Job
from tablefit.session import start_session
from tablefit.sources.inputs import SCHEMAS, Source, resolve_input_path
from tablefit.sources.outputs import Output
from tablefit.sources.records import MalformedInputError


def build_parser(
    jobs: Mapping[str, Job] = JOBS, input_names: Collection[str] = SCHEMAS
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="tablefit", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_arguments(subparser, job)
        subparser.set_defaults(job=job, input_names=input_names)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and write its tables to the output directory."""
    job = args.job
    source = _resolve_source(spark, args.input, args.input_names)
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output" in inspect.signature(job).parameters:
        return job(spark, source, args.output, **options)
    return Output(spark, args.output).result(job(spark, source, **options))


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablefit").setLevel(logging.INFO)
    spark_conf = dict(entry.partition("=")[::2] for entry in args.conf)
    with start_session(f"tablefit {args.name}", spark_conf) as spark:
        try:
            run(spark, args).show()
        except MalformedInputError as error:
            raise SystemExit(f"malformed input: {error}") from None
        except AnalysisException as error:
            raise SystemExit(str(error)) from None


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--input",
        action="append",
        required=True,
        metavar="[NAME=]LOCATION",
        help="the folder that holds the inputs, or where one of them lies; may be repeated",
    )
    subparser.add_argument(
        "--output", required=True, help="the folder to write tables to"
    )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        default = option.default
        if isinstance(default, bool):
            kwargs = {"action": "store_true"}
        elif isinstance(default, tuple):
            kwargs = {"type": type(default[0]), "nargs": "+"}
        elif default is None:
            kwargs = {"type": typing.get_args(option.annotation)[0]}
        else:
            kwargs = {"type": type(default)}
        subparser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _resolve_source(
    spark: SparkSession, inputs: Sequence[str], names: Collection[str]
) -> Source:
    """Map input names to paths. Explicit `NAME=LOCATION` entries override the input directory."""
    default_paths, overrides = {}, {}
    for entry in inputs:
        name, separator, path = entry.partition("=")
        if separator and name in names:
            overrides[name] = path
        else:
            default_paths = {
                name: resolve_input_path(spark, entry, name) for name in names
            }
    return default_paths | overrides
