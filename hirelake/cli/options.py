"""CLI options shared by multiple jobs."""

from argparse import ArgumentParser
from datetime import date

from hirelake.sinks.database import Database
from hirelake.sinks.files import FORMAT_OPTIONS


class Option:
    """A reusable CLI option that stores the arguments for an `add_argument` call."""

    def __init__(self, name: str, description: str | None = None, **kwargs):
        self.name = name
        self.settings = {"help": description, **kwargs}

    def add_to(self, parser: ArgumentParser) -> None:
        parser.add_argument(self.name, **self.settings)


def flag_option(name: str, description: str) -> Option:
    return Option(name, description, action="store_true")


def day(name: str, description: str) -> Option:
    return Option(name, description, type=date.fromisoformat, metavar="YYYY-MM-DD")


LAKE = Option("--lake", "root folder of everything that is written", metavar="FOLDER")
DATA = Option("--data", "folder of the input tables", metavar="FOLDER")
BATCH = Option("--batch", "label of this run's outputs; the time by default")
CONNECTIONS = Option(
    "--connections",
    "most parallel database connections",
    type=int,
    default=Database.connections,
)
FORMAT = Option(
    "--format", "format of the written files", choices=FORMAT_OPTIONS, default="json"
)

STORE_OPTIONS = (
    Option(
        "--local-store",
        "folder of local raw files, in place of the lake_files table",
        metavar="FOLDER",
    ),
    Option(
        "--remote-store",
        "folder of remote raw files, in place of the lake_files table",
        metavar="FOLDER",
    ),
)
DATE_OPTIONS = (
    day("--day", "the day of the run"),
    day("--start", "first day of the range"),
    day("--end", "last day of the range"),
)
SEARCH_OPTIONS = (
    Option("--keywords", "only the searches for these keywords", nargs="+", default=()),
    Option(
        "--locations", "only the searches in these locations", nargs="+", default=()
    ),
)

SKIP_WAREHOUSE = flag_option("--skip-warehouse", "leave the warehouse alone")
OUTPUT_OPTIONS = (
    BATCH,
    FORMAT,
    SKIP_WAREHOUSE,
    flag_option("--skip-snapshot", "write no snapshot to the lake"),
    Option(
        "--local-copy", "also write the snapshot under this folder", metavar="FOLDER"
    ),
)
