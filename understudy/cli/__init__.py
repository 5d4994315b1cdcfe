"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from understudy.cli import analysis, processing, synthesis
from understudy.cli.options import add_subcommands
from understudy.session import build_session
from understudy.sources.data_model import BUNDLED_CONFIG, Config
from understudy.sources.warehouse import VersionedOutput, Warehouse

COMMANDS = [*processing.commands, *synthesis.commands, *analysis.commands]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "understudy", description="Clean, anonymise, synthesise and score tables."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder that holds stages, exports, reports and the log",
    )
    parser.add_argument(
        "--config",
        type=Path,
        default=BUNDLED_CONFIG,
        help="the folder that holds the data models",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    add_subcommands(parser, COMMANDS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("understudy").setLevel(logging.INFO)
    try:
        _display_result(
            args.run(
                Warehouse(build_session(), args.warehouse, Config(args.config)), args
            ),
            args.show,
        )
    except (
        ValueError,
        LookupError,
        FileExistsError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"understudy: {error}\n")


def _display_result(result: object, n_rows: int) -> None:
    match result:
        case DataFrame():
            result.show(n_rows, truncate=False)
        case VersionedOutput():
            print(f"{result.area}/{result.name}: {result.current().folder}")
        case StreamingQuery():
            result.awaitTermination()
        case list():
            for item in result:
                _display_result(item, n_rows)
        case _:
            print(result)
