"""Command-line interface for the text jobs and named queries."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kithgraph import folders, plans
from kithgraph.jobs import month_end, release, reports, transfer
from kithgraph.jobs.report_run import ReportRunError, run_reports
from kithgraph.session import get_session
from kithgraph.sources.exports import BadIdError
from kithgraph.sources.results import write_table

log = logging.getLogger(__name__)

_SUPPORT_MODULES = ("definitions", "inputs")
_ARGUMENT_TYPES = {
    "one": int,
    "other": int,
    "k": int,
    "max_reports": int,
    "as_of": date.fromisoformat,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules in ``kithgraph.plans``, keyed by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.name not in _SUPPORT_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def save_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query over a folder of tables and write the result to a new Parquet table."""
    folders.require_absent(spark, output)
    return write_table(discover_queries()[name](spark, data_dir), output)


COMMANDS = {
    "mutual-friends": reports.write_mutual_friends,
    "top-pairs": reports.write_top_pairs,
    "pair-profiles": reports.write_pair_profiles,
    "youngest-friends": reports.write_youngest_friends,
    "top-users": reports.write_top_users,
    "all-reports": run_reports,
    "month-end": month_end.publish_month_end,
    "release": release.write_release,
    "load-adjacency": transfer.import_adjacency,
    "load-profiles": transfer.import_profiles,
    "query": save_query,
}


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise argparse.ArgumentTypeError(f"not of the form KEY=VALUE: {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, mapping each job's required parameters to positional arguments and the rest to options."""
    choices = {"on_bad_id": ["fail", "drop"], "name": sorted(discover_queries())}
    parser = argparse.ArgumentParser(prog="kithgraph", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            command, help=description.split("\n\n")[0], description=description
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            kwargs = {
                "type": _ARGUMENT_TYPES.get(name, str),
                "choices": choices.get(name),
            }
            if parameter.default is parameter.empty:
                subparser.add_argument(name, metavar=name, **kwargs)
            else:
                option = "--" + name.replace("_", "-")
                subparser.add_argument(option, default=parameter.default, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a precondition or the job failed."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kithgraph").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    spark = (
        SparkSession.builder.config(map=spark_conf).getOrCreate()
        if active_session
        else get_session(spark_conf)
    )
    try:
        result = COMMANDS[command](spark, **args)
    except (BadIdError, ReportRunError, OSError) as error:
        log.error("%s failed: %s", command, error)
        return 1
    log.info("%s finished: %s", command, result)
    return 0
