"""Run the catalogue's jobs from the command line."""

from collections.abc import Sequence

from cinelake.cli.parser import build_parser
from cinelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or write its result."""
    args = build_parser().parse_args(argv)
    result = args.command(build_session(args.master, dict(args.conf)), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=60)
