"""Run an operator and save its result: ``python -m depotflow.llm NAME --input DIR --output DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from depotflow.llm import exports, queries
from depotflow.session import build_session


def _discover_commands(
    module: ModuleType, *parameter_names: str
) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if tuple(inspect.signature(function).parameters) == parameter_names
    }


REPORTS = _discover_commands(queries, "spark", "folder")
EXPORTS = _discover_commands(exports, "spark", "folder", "output")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report or export specified on the command line."""
    parser = argparse.ArgumentParser(
        "depotflow.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, function in (REPORTS | EXPORTS).items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(function).replace("%", "%%")
        )
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="DIR", help="new folder"
        )
    options = parser.parse_args(argv)
    spark = build_session(f"depotflow {options.name}")
    if options.name in EXPORTS:
        EXPORTS[options.name](spark, options.input, options.output)
    else:
        REPORTS[options.name](spark, options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
