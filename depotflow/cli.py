"""Command-line interface with one subcommand per job, report and stream."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from depotflow.operators.audits import AuditFailure
from depotflow.operators.slicing import Between
from depotflow.plans import (
    dashboard,
    forecasting,
    full_run,
    inventory,
    loading,
    merging,
    outlook,
    policies,
    profiling,
    publishing,
    quality,
    sourcing,
    stock_dashboard,
    stock_reports,
    stress,
)
from depotflow.plans.findings import log
from depotflow.session import build_session
from depotflow.sources.folders import MissingTable, TableFolder
from depotflow.streaming import demand_feed, order_changes, stock_counts
from depotflow.streaming.runner import Pace

_MODULES = (
    full_run,
    loading,
    merging,
    quality,
    profiling,
    sourcing,
    forecasting,
    outlook,
    inventory,
    stock_reports,
    stock_dashboard,
    policies,
    stress,
    dashboard,
    publishing,
    demand_feed,
    stock_counts,
    order_changes,
)
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = vars(_parser().parse_args(argv))
    name = options.pop("command")
    input_dirs = options.pop("input")
    output_dir = options.pop("output", None)
    command = COMMANDS[name]
    parameters = inspect.signature(command).parameters
    if "pace" in parameters:
        options["pace"] = Pace(
            options.pop("files_per_batch", None), options.pop("every", None)
        )
    if "filters" in options:
        options["filters"] = dict(options["filters"])

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"depotflow {name}")
    try:
        if "output_dir" in parameters:
            result_df = command(spark, input_dirs, output_dir, **options)
        else:
            result_df = command(spark, input_dirs, **options)
            if output_dir:
                result_df = TableFolder(spark, output_dir).write(name, result_df)
    except (AuditFailure, MissingTable, ValueError) as exc:
        log.error("%s", exc)
        return 1
    rank_cols = [column for column in result_df.columns if column.endswith("_rank")]
    (result_df.orderBy(rank_cols) if rank_cols else result_df).show(truncate=40)
    return 0


def _day_range(text: str) -> range:
    first, last = map(int, text.split("-"))
    if first > last:
        raise argparse.ArgumentTypeError(f"day {first} comes after day {last}")
    return range(first, last + 1)


def _filter(text: str) -> tuple[str, Between | list[str]]:
    attribute, value_spec = text.split("=", 1)
    if ".." in value_spec:
        return attribute, Between(
            *(bound or None for bound in value_spec.split("..", 1))
        )
    return attribute, value_spec.split(",")


# argparse settings for each keyword parameter that a command may accept.
_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the business date",
    },
    "service_level": {
        "type": float,
        "help": "target chance of no stockout in a cycle, e.g. 0.95",
    },
    "point_in_time": {
        "action": "store_true",
        "help": "plan only on demand up to that date",
    },
    "warehouse": {
        "nargs": "?",
        "metavar": "ID",
        "help": "only this warehouse; no value means all",
    },
    "category": {
        "nargs": "?",
        "help": "only this product category; no value means all",
    },
    "demand_pct": {"type": int, "help": "change in demand, in percent"},
    "lead_time_pct": {"type": int, "help": "change in lead time, in percent"},
    "service_pct": {"type": int, "help": "service level, in percent"},
    "holding_pct": {"type": int, "help": "yearly holding rate, in percent"},
    "share": {"type": float, "help": "part of the volume to move, e.g. 0.3"},
    "strict": {
        "action": "store_true",
        "help": "exit with an error if the audit finds a fault",
    },
    "gzip": {"action": "store_true", "help": "compress the published CSV files"},
    "days": {
        "type": _day_range,
        "metavar": "FIRST-LAST",
        "help": "export day columns to load",
    },
    "seed": {"type": int, "help": "seed of the random draws"},
    "model": {"help": "name of a model in the forecast fact"},
    "promoted": {
        "action": "store_true",
        "help": "use the model that retraining last promoted",
    },
    "cycle_days": {"type": int, "help": "length of the review cycle"},
    "cover_days": {
        "type": int,
        "help": "days of demand to hold above the reorder point",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "redo only these count dates",
    },
    "boundaries": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "dates between the batches",
    },
    "max_files": {"type": int, "help": "most feed files to merge at a time"},
    "stage": {
        "type": int,
        "choices": full_run.STAGE_NUMBERS,
        "help": "run this stage alone",
    },
    "restart": {
        "action": "store_true",
        "help": "redo the stages that an earlier run finished",
    },
    "measures": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "measures to evaluate (default: all)",
    },
    "by": {"nargs": "*", "metavar": "COLUMN", "help": "attributes to group by"},
    "filters": {
        "type": _filter,
        "nargs": "+",
        "help": "COLUMN=A,B or COLUMN=LOW..HIGH",
    },
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "depotflow", description="Inventory analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(function).parameters
        subparser.add_argument(
            "--input",
            nargs="+",
            required=True,
            metavar="DIR",
            help="folders to search, in order",
        )
        subparser.add_argument(
            "--output",
            required="output_dir" in parameters,
            metavar="DIR",
            help="folder to write",
        )
        for option in (option for option in parameters if option in _OPTIONS):
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
        if "pace" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, help="most files in one batch"
            )
            subparser.add_argument(
                "--every", help='keep running at this interval, e.g. "5 minutes"'
            )
    return parser
