"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from leadlake import commands
from leadlake.lakehouse import Lakehouse
from leadlake.queries.catalog import all_queries, get_public_functions
from leadlake.session import build_session

_OPTION_HELP = {
    "start": "the first cell of the header",
    "every": "keep running at this interval, such as '5 minutes', instead of stopping when done",
    "files_per_batch": "the most files that one micro-batch takes",
    "from_deliveries": "follow what stream-workbooks appends instead of Bronze's feed",
}
_DATE_FORMAT_HELP = (
    "a pattern, such as 'M/d/yy H:mm', for dates that are not ISO; may be repeated"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and await its streaming query, if any. Failures give a non-zero exit code."""
    arguments = vars(build_parser().parse_args(argv))
    name = arguments.pop("command")
    handler = arguments.pop("run")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(f"leadlake {name}")
    target = spark
    if "lake" in arguments:
        target = Lakehouse(spark, arguments.pop("lake"), arguments.pop("date_format"))
    if stream := handler(target, **arguments):
        stream.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="leadlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in get_public_functions(commands).items():
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        _add_command_arguments(subparser, command)

    query = subparsers.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new Parquet folder for the result, instead of a preview"
    )
    query.set_defaults(run=_run_query)
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(run=command)
    parser.add_argument(
        "--lake", required=True, help="the root folder of the lakehouse"
    )
    parser.add_argument(
        "--date-format", action="append", default=[], help=_DATE_FORMAT_HELP
    )
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        arg_type = parameter.annotation
        help_text = _OPTION_HELP.get(parameter.name)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(option, action="store_true", help=help_text)
        else:
            parser.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    result = all_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()
