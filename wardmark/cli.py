"""The command line's arguments. What each command does is in ``commands``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from wardmark import commands
from wardmark.catalog import dataset_queries
from wardmark.operators.filters import LOOKBACK_DAYS
from wardmark.operators.layers import DISTRICT_TYPES
from wardmark.session import build_session
from wardmark.sources.boundaries import BoundaryError


def layer_and_file(text: str) -> tuple[str, str]:
    layer, _, file = text.partition("=")
    if layer.upper() not in DISTRICT_TYPES or not file:
        raise argparse.ArgumentTypeError(
            f"expected TYPE=FILE, with a TYPE of {', '.join(DISTRICT_TYPES)}"
        )
    return layer.upper(), file


_SHARED_OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet",
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the membership table, other results and exports",
    },
    "--boundaries": {
        "help": "take the layers from the shapefiles in this folder, not from --data"
    },
    "--layer": {
        "type": layer_and_file,
        "action": "append",
        "default": [],
        "metavar": "TYPE=FILE",
        "help": "the file in the folder of shapefiles that holds a layer, such as CD=districts_25a.shp; repeatable",
    },
    "--request-table": {
        "help": f"take the requests from this table at ${commands.JDBC_URL}, not from --data"
    },
    "--merge-into": {
        "help": f"also merge the run's tags into this table at ${commands.JDBC_URL}"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the job's local time; by default now",
    },
    "--every": {
        "help": 'keep running at this interval, such as "1 minute"; by default catch up and end'
    },
    "--files-per-batch": {"type": int, "default": 1000},
}
_TAGGING_OPTIONS = ("--data", "--warehouse", "--boundaries", "--layer")
_STREAM_OPTIONS = ("--every", "--files-per-batch")


def main(arguments: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.run is commands.refresh and (options.year is None) != (
        options.month is None
    ):
        parser.error("--year and --month must be given together")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardmark").setLevel(logging.INFO)
    try:
        options.run(commands.Context(build_session(options.master), options))
    except BoundaryError as error:
        raise SystemExit(str(error)) from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardmark", description="Tag requests with the districts they lie in."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    choices = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[commands.Context], None], *shared: str
    ) -> argparse.ArgumentParser:
        added = choices.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in shared:
            added.add_argument(option, **_SHARED_OPTIONS[option])
        return added

    def live_tags(added: argparse.ArgumentParser, required: bool) -> None:
        either = added.add_mutually_exclusive_group(required=required)
        either.add_argument(
            "--warehouse",
            help="take the tags from the membership table in this warehouse",
        )
        either.add_argument(
            "--tag-table", help=f"take the tags from this table at ${commands.JDBC_URL}"
        )

    refresh = command(
        commands.refresh,
        *_TAGGING_OPTIONS,
        "--as-of",
        "--request-table",
        "--merge-into",
    )
    refresh.add_argument(
        "--days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how far back the nightly job looks",
    )
    refresh.add_argument("--year", type=int)
    refresh.add_argument("--month", type=int, choices=range(1, 13))

    backfill = command(
        commands.backfill, *_TAGGING_OPTIONS, "--request-table", "--merge-into"
    )
    backfill.add_argument("first_month", type=year_and_month, help="as 2000-01")
    backfill.add_argument(
        "last_month", type=year_and_month, help="as 2024-12, inclusive"
    )
    backfill.add_argument(
        "--redo",
        action="store_true",
        help="start over even if this range was begun before",
    )

    repair = command(commands.repair, *_TAGGING_OPTIONS, "--merge-into")
    repair.add_argument(
        "path", help="a CSV file with SR_NUMBER, LAT and LON, or a folder of them"
    )

    dimensions = command(commands.dimensions, "--warehouse", "--layer")
    dimensions.add_argument("folder", help="folder of shapefiles")
    dimensions.add_argument(
        "--to-database", action="store_true", help=f"also write to ${commands.JDBC_URL}"
    )

    command(commands.check_boundaries, "--layer").add_argument(
        "folder", help="folder of shapefiles"
    )
    live_tags(
        command(commands.audit, "--data", "--as-of", "--request-table"), required=True
    )
    command(commands.repair_untagged, *_TAGGING_OPTIONS)
    command(commands.replay, "--data", "--warehouse")
    command(commands.apply_changes, *_TAGGING_OPTIONS)
    command(commands.clean, *_TAGGING_OPTIONS)
    command(commands.import_membership, "--data", "--warehouse")
    command(commands.export_membership, "--warehouse").add_argument(
        "path", help="a new Parquet folder"
    )

    watch = command(commands.watch, *_TAGGING_OPTIONS, *_STREAM_OPTIONS)
    watch.add_argument("job", choices=commands.STREAMING_JOBS)
    watch.add_argument("folder", help="where the job's input files land")

    staging = command(
        commands.watch_staging, "--warehouse", "--as-of", *_STREAM_OPTIONS
    )
    staging.add_argument("folder", help="where request files land")
    staging.add_argument("staged_folder", help="where staged tags land")
    staging.add_argument(
        "watch_from",
        type=datetime.fromisoformat,
        help="the earliest closing time to watch",
    )

    query = command(commands.query, "--data", "--as-of")
    query.add_argument(
        "name",
        choices=sorted(dataset_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    live_tags(query, required=False)
    query.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def year_and_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()
