"""The options of the commands."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from cinelake.cli import commands
from cinelake.functions.fields import BLANK_MARKERS
from cinelake.plans.events import SOURCES, UPDATE_WAREHOUSE
from cinelake.plans.maintenance import NOT_REPLICATED
from cinelake.queries import all_queries

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_STORE_HELP = "a folder, a jdbc: URL, or a .properties file with url, user and password"
_LOCATION_HELP = {
    "archive": "folder of the snapshots",
    "csv": "CSV file or folder",
    "database": "a jdbc: URL, or a .properties file with url, user and password",
    "detail-pages": "Parquet table of stored detail pages",
    "lake": "root folder of the lake",
    "listing-pages": "Parquet table of stored listing pages",
    "log": f"store of the task_events table: {_STORE_HELP}",
    "model": "folder of the saved model",
    "quarantine": "folder for rows that do not fit",
    "root": "folder for the lake, the topics, the warehouse and the replica",
    "source": _STORE_HELP,
    "staged": "folder of the staged batches",
    "tables": "folder of <table>.parquet tables",
    "target": "where to write",
    "topics": "a folder or kafka://host:port",
    "warehouse": _STORE_HELP,
    "work": "the job's own folder; give the same one on every run",
}


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(
        prog="cinelake", description="Run the movie catalogue's Spark jobs."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default Spark's own setting"
    )
    parser.add_argument(
        "--conf", type=commands.setting, action="append", default=[], metavar="K=V"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, locations: str, *groups: Callable) -> ArgumentParser:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        _add_location_args(sub, locations)
        for add_group in groups:
            add_group(sub)
        return sub

    add(commands.ingest, "lake archive topics log", _pages, _result)
    add(commands.extract, "target", _pages)
    add(commands.convert, "lake", _crawl_csv)
    add(commands.land, "staged lake archive").add_argument(
        "--date", required=True, **_DATE_ARG_OPTIONS
    )
    add(commands.compact, "target", _lake, _result).add_argument(
        "--date", nargs="+", **_DATE_ARG_OPTIONS
    )
    load = add(commands.load, "warehouse work", _lake, _user)
    load.add_argument("--date", nargs="+", required=True, **_DATE_ARG_OPTIONS)
    backfill = add(commands.backfill, "warehouse work", _lake, _user)
    backfill.add_argument(
        "--topics", help=f"announce each load to {_LOCATION_HELP['topics']}"
    )
    announce = add(commands.announce, "topics")
    announce.add_argument("--topic", choices=SOURCES, default=UPDATE_WAREHOUSE)
    announce.add_argument("--time", required=True, type=datetime.fromisoformat)
    add(commands.refresh, "topics warehouse target work", _interval)
    add(commands.import_csv, "csv warehouse", _layouts, _result)
    add(commands.migrate, "warehouse database quarantine", _result)
    add(commands.listen, "topics warehouse work", _lake, _user, _interval)
    add(commands.upsert, "warehouse quarantine", _crawl_csv, _result)
    delete = add(commands.delete, "warehouse")
    delete.add_argument("--where", required=True, help="SQL condition on movie_info")
    history = add(commands.history, "warehouse", _crawl_csv)
    history.add_argument(
        "--rebuild", action="store_true", help="start from the given crawls alone"
    )
    replicate = add(commands.replicate, "source target")
    replicate.add_argument("--skip", nargs="*", default=NOT_REPLICATED, metavar="TABLE")
    add(commands.publish, "warehouse target")
    add(commands.recommend, "warehouse", _criteria, _result)
    add(commands.run, "root", _pages, _criteria, _user, _result)
    add(commands.collect, "target", _pages)
    add(commands.preprocess, "csv target")
    add(commands.train, "warehouse model", _result)
    add(commands.predict, "warehouse model", _result)
    stream = add(commands.stream, "tables work", _interval, _result)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    query = add(commands.query, "tables", _result)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in all_queries().items()
    )
    return parser


def _add_location_args(parser: ArgumentParser, locations: str) -> None:
    for name in locations.split():
        parser.add_argument(f"--{name}", required=True, help=_LOCATION_HELP[name])


def _pages(parser: ArgumentParser) -> None:
    _add_location_args(parser, "listing-pages detail-pages")
    parser.add_argument(
        "--date", nargs="+", help="crawl dates; by default all", **_DATE_ARG_OPTIONS
    )


def _crawl_csv(parser: ArgumentParser) -> None:
    _add_location_args(parser, "csv")
    parser.add_argument(
        "--date",
        help="its crawl date; omit for crawl_date=<date> folders",
        **_DATE_ARG_OPTIONS,
    )


def _layouts(parser: ArgumentParser) -> None:
    pairs = {"type": commands.setting, "action": "append", "default": []}
    parser.add_argument("--alias", metavar="HEADER=COLUMN", **pairs)
    parser.add_argument(
        "--missing", nargs="+", default=BLANK_MARKERS, help="cells read as null"
    )


def _lake(parser: ArgumentParser) -> None:
    _add_location_args(parser, "lake")
    parser.add_argument("--layout", choices=commands.LAKE_LAYOUTS, default="documents")


def _criteria(parser: ArgumentParser) -> None:
    parser.add_argument("--genre")
    parser.add_argument("--year", type=int)
    parser.add_argument("--language")
    parser.add_argument("--min-score", type=float)
    parser.add_argument("--max-hours", type=float)


def _user(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--user", help="who the audit log names; by default Spark's user"
    )


def _interval(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="or else print N rows"
    )
