"""Run the warehouse's jobs and the ready-made queries from a shell or a scheduler."""

from __future__ import annotations

import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.cli.arguments import build_parser
from lanewise.errors import LanewiseError

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and print its report. On a ``LanewiseError``, print the message and return 1."""
    args = build_parser(description=__doc__).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    try:
        report = args.command(args)
    except LanewiseError as error:
        print(f"lanewise: {error}", file=sys.stderr)
        return 1
    if isinstance(report, DataFrame):
        report.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        print(json.dumps(report, indent=2, default=str))
    return 0
