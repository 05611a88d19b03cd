"""Aircraft telemetry on Spark. Options can also be read from a file, given as @FILE."""

from __future__ import annotations

import argparse
import inspect
import logging
import shlex
from collections.abc import Sequence
from datetime import datetime

from trackwatch.commands import COMMANDS, STREAMING_SERVICES
from trackwatch.plans.catalogue import QUERIES
from trackwatch.session import get_session
from trackwatch.settings import BoundingBox, Settings
from trackwatch.sources.landing import Landing
from trackwatch.sources.store import Store

_INPUT_FOLDERS = {
    "polls": "folder of poll responses",
    "vectors": "folder of typed state vectors",
    "positions": "folder of positions",
    "events": "folder of anomaly events",
    "drafts": "folder of sector drafts",
    "folder": "folder in which the service's input lands",
}
_TIME_ARGUMENT = {"type": datetime.fromisoformat, "metavar": "TIME"}
_ARGUMENTS = {
    **{name: {"help": help_text} for name, help_text in _INPUT_FOLDERS.items()},
    "store": {"help": "folder of the stored tables"},
    "archive": {"help": "folder with one <table>.parquet per table"},
    "output": {
        "help": "new folder for the whole result; without it, the result is shown"
    },
    "as_of": {
        **_TIME_ARGUMENT,
        "help": "the moment taken for now, in ISO 8601; UTC unless a zone is given",
    },
    "start": {**_TIME_ARGUMENT, "help": "the earliest time to read"},
    "held_out_from": {
        **_TIME_ARGUMENT,
        "help": "start of the period on which a model is judged instead of trained",
    },
    "model_dir": {
        "help": "folder in which a model is saved, or from which a saved one is used"
    },
    "code": {"help": "the code of a registered sector"},
    "columns": {"nargs": "+", "help": "the columns to read"},
    "once": {
        "action": "store_true",
        "help": "process what has arrived so far, and stop",
    },
    "input_ended": {
        "action": "store_true",
        "help": "no more input will come: hold nothing back, and stop",
    },
    "service": {"choices": sorted(STREAMING_SERVICES)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "a name that the command 'queries' lists",
    },
}
_SETTINGS_HELP = {
    "threshold": "implied acceleration in m/s² above which a speed change is an anomaly",
    "poll_interval": "seconds between polls; max-gap, lookback and active-window follow it unless set",
    "cycle_interval": "seconds between detector cycles and between refreshes of the board",
    "max_gap": "seconds beyond which two observations are not compared",
    "lookback": "seconds that a detector cycle looks back",
    "active_window": "seconds of silence after which an aircraft leaves the board",
    "flag_lifetime": "seconds for which an anomaly keeps its aircraft flagged",
    "retention": "seconds after which history is pruned",
    "prune_interval": "seconds between two prunings by the ingest service",
}


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _add_settings(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    group.add_argument(
        "--box",
        nargs=4,
        type=float,
        metavar=("WEST", "SOUTH", "EAST", "NORTH"),
        help="watched area",
    )
    for name, help_text in _SETTINGS_HELP.items():
        group.add_argument(
            f"--{_to_kebab_case(name)}", type=float, metavar="N", help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``. Parameters with a default become options."""
    parser = argparse.ArgumentParser(
        prog="trackwatch", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.convert_arg_line_to_args = shlex.split
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        parameters = inspect.signature(command).parameters
        for name, parameter in parameters.items():
            if name in _ARGUMENTS:
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    name if is_required else f"--{_to_kebab_case(name)}",
                    **_ARGUMENTS[name],
                )
        if parameters.keys() & _INPUT_FOLDERS.keys():
            subparser.add_argument(
                "--format",
                default="parquet",
                help="format of the input files, such as json",
            )
            if "once" in parameters:
                subparser.add_argument(
                    "--batch-bytes",
                    type=int,
                    metavar="N",
                    help="most input to take in one batch",
                )
        if "settings" in parameters:
            _add_settings(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    try:
        box = BoundingBox(*args.get("box", ()))
        args["settings"] = Settings(
            box, **{name: args[name] for name in _SETTINGS_HELP if name in args}
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("trackwatch").setLevel(logging.INFO)
    command = args["command"]
    parameters = inspect.signature(command).parameters
    spark = args["spark"] = get_session() if parameters else None
    for name in args.keys() & _INPUT_FOLDERS.keys():
        args[name] = Landing(spark, args[name], args["format"], args.get("batch_bytes"))
    if "store" in args:
        args["store"] = Store(spark, args["store"])
    command(**{name: args[name] for name in parameters if name in args})
