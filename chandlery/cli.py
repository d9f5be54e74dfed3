"""CLI with one subcommand per job in `commands`. Each prints the first rows of its report."""

import argparse
import logging
import math
from collections.abc import Sequence
from datetime import datetime

from chandlery import commands
from chandlery.parameters import DEFAULT_CAPITAL
from chandlery.session import build_session
from chandlery.sources.table import PERIODS


def _positive_float(text: str) -> float:
    if not 0 < float(text) < math.inf:
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return float(text)


_OPTIONS = {
    "store": {"help": "folder of the candle store"},
    "landing": {"help": "folder in which input files land"},
    "out": {"help": "folder for the job's tables and progress"},
    "endpoint": {"help": "URL of the exchange's candle endpoint"},
    "source": {
        "help": "raw candles: a Parquet file or folder, or a SQLite file (.db, .sqlite)"
    },
    "sets": {"help": "Parquet table of parameter sets"},
    "requests": {"help": "Parquet table of candle requests"},
    "runs": {"help": "Parquet table of requested runs"},
    "page-size": {
        "type": int,
        "help": "most candles per request and symbol (default: no limit)",
    },
    "buckets": {
        "type": int,
        "help": "buckets per table (default: the shuffle partitions)",
    },
    "table": {"choices": commands.LIVE_TABLES, "help": "the table to keep current"},
    "interval": {"default": "1h", "help": "bar interval (default: 1h)"},
    "symbols": {"nargs": "+", "help": "trading pairs"},
    "start": {"type": datetime.fromisoformat, "help": "first time, UTC, included"},
    "end": {"type": datetime.fromisoformat, "help": "last time, UTC, included"},
    "every": {
        "help": "poll this often, such as '1 minute', instead of ending when caught up"
    },
    "shared-mark": {
        "action": "store_true",
        "help": "go on from the whole store's latest time",
    },
    "capital": {
        "type": _positive_float,
        "default": DEFAULT_CAPITAL,
        "help": "cash and position size",
    },
    "sma-rolls": {
        "type": int,
        "nargs": "+",
        "help": "moving average lengths (default: 20 50 200)",
    },
    "rsi-length": {"type": int, "help": "RSI length (default: 14)"},
    "rsi-high": {"type": float, "help": "overbought level (default: 70)"},
    "rsi-low": {"type": float, "help": "oversold level (default: 30)"},
    "bb-rolls": {"type": int, "help": "band length (default: 20)"},
    "bb-k": {"type": float, "help": "band width in deviations (default: 2)"},
    "vsa-rolls": {"type": int, "help": "volume spread length (default: 20)"},
}
_RANGE_OPTIONS = ("interval", "symbols", "start", "end")
_STRATEGY_OPTIONS = (
    "sma-rolls",
    "rsi-length",
    "rsi-high",
    "rsi-low",
    "bb-rolls",
    "bb-k",
    "vsa-rolls",
)

# Subcommand name -> (handler, required options, optional options).
_COMMANDS = {
    "download": (
        commands.download,
        ("endpoint", "landing", *_RANGE_OPTIONS[1:]),
        ("interval",),
    ),
    "import": (commands.import_candles, ("source", "store"), ("interval",)),
    "adopt": (commands.adopt, ("source", "store"), ("interval",)),
    "load": (commands.load, ("landing", "store"), _RANGE_OPTIONS),
    "load-ranges": (
        commands.load_ranges,
        ("requests", "landing", "store"),
        ("page-size",),
    ),
    "update": (commands.update, ("landing", "store"), (*_RANGE_OPTIONS, "shared-mark")),
    "fill": (commands.fill, ("landing", "store"), _RANGE_OPTIONS),
    "correct": (commands.correct, ("landing", "store"), _RANGE_OPTIONS),
    "catch-up": (
        commands.catch_up,
        ("landing", "store", "out"),
        (*_RANGE_OPTIONS, "every"),
    ),
    "holes": (commands.holes, ("store",), ("interval", "symbols")),
    "marks": (commands.marks, ("store",), ("interval", "symbols")),
    "compact": (commands.compact, ("store",), ("interval",)),
    "superseded": (commands.superseded, ("store",), ("interval",)),
    "families": (
        commands.families,
        ("store", "out"),
        (*_RANGE_OPTIONS[:2], "buckets", *_STRATEGY_OPTIONS),
    ),
    "screen": (
        commands.screen,
        ("store", "out"),
        ("interval", "symbols", *_STRATEGY_OPTIONS),
    ),
    "extend": (
        commands.extend,
        ("store", "out"),
        ("interval", "symbols", *_STRATEGY_OPTIONS),
    ),
    "backtest": (
        commands.backtest,
        ("store", "out"),
        (*_RANGE_OPTIONS[:2], "capital", *_STRATEGY_OPTIONS),
    ),
    "curves": (
        commands.curves,
        ("store", "runs", "out"),
        ("interval", "symbols", *_STRATEGY_OPTIONS),
    ),
    "run": (
        commands.run,
        ("landing", "store", "out"),
        (*_RANGE_OPTIONS, "capital", *_STRATEGY_OPTIONS),
    ),
    "sweep": (
        commands.sweep,
        ("store", "sets", "out"),
        ("interval", "symbols", "capital"),
    ),
    "follow": (commands.follow, ("table", "landing", "out"), ("every",)),
    "trade": (
        commands.trade,
        ("landing", "out"),
        ("every", "capital", *_STRATEGY_OPTIONS),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in `command`."""
    parser = argparse.ArgumentParser(prog="chandlery", description=commands.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--rows", type=int, default=20, help="report rows to print (default: 20)"
    )
    parser.add_argument(
        "--period",
        choices=PERIODS,
        default="month",
        help="how a new store is partitioned",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **_OPTIONS[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected subcommand and print its report."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options.command(build_session(options.master), options).show(
        options.rows, truncate=False
    )
