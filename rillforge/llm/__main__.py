"""CLI for corpus reports: ``python -m rillforge.llm <report> <corpus folder>``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from rillforge import cli
from rillforge.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rillforge.llm", description=queries.__doc__)
    reports = parser.add_subparsers(required=True, metavar="report")
    cli.add_commands(reports, cli.get_module_queries(queries))
    return cli.run_command(parser.parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
