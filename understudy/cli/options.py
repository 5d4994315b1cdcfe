"""Subcommand registration helpers and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

from understudy.plans.runs import Remarks
from understudy.sources.csv_files import CsvFormat
from understudy.sources.warehouse import STAGES

# A job takes a context object, such as a warehouse, and the parsed arguments.
Job = Callable[[Any, Namespace], object]


class Option(NamedTuple):
    flag: str
    settings: dict[str, Any]


class Command(NamedTuple):
    name: str
    run: Job
    options: tuple[Option, ...]


class Commands(list[Command]):
    def add(self, *options: Option) -> Callable[[Job], Job]:
        """Register the decorated function as a subcommand named after it, with its docstring as help text."""

        def register(job: Job) -> Job:
            self.append(Command(job.__name__.replace("_", "-"), job, options))
            return job

        return register


def add_subcommands(
    parser: ArgumentParser, commands: Iterable[Command], *shared_options: Option
) -> None:
    """Add a subparser for each command, with ``shared_options`` before the command's own options."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job, options in commands:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for flag, settings in (*shared_options, *options):
            subparser.add_argument(flag, **settings)


def option(flag: str, help_text: str | None = None, **settings: Any) -> Option:
    return Option(flag, {"help": help_text, **settings})


def names(flag: str, help_text: str, **settings: Any) -> Option:
    return option(flag, help_text, nargs="+", default=[], **settings)


def boolean_option(flag: str, help_text: str) -> Option:
    return option(flag, help_text, action="store_true")


STORED_TABLE = (option("stage", choices=STAGES), option("table"))
SEED = option("--seed", "the same seed gives the same rows", type=int, default=0)
OVERWRITE = boolean_option("--overwrite", "replace the table if it exists")
TRIGGER_INTERVAL = option(
    "--every",
    "keep watching, such as '1 minute'; without it, stop when all input is read",
)
RUN_LOG_OPTIONS = (
    option("--version", "for the run log", default=""),
    option("--notes", "for the run log", default=""),
)
MISSING = names("--missing", "further spellings of a missing value")
DATE_FORMATS = names(
    "--date-formats", "further Spark patterns for timestamps, such as dd.MM.yyyy"
)
SINGLE_LINE = boolean_option(
    "--single-line", "no cell holds a line break, so a large file can be split"
)
CSV = (
    option("--separator", default=","),
    option(
        "--encoding", "by default UTF-8, or Latin-1 if the file is not valid in that"
    ),
    SINGLE_LINE,
)


def remarks(args: Namespace) -> Remarks:
    return Remarks(args.version, args.notes)


def csv_format(args: Namespace) -> CsvFormat:
    return CsvFormat(args.separator, args.encoding, not args.single_line)
