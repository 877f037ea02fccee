"""Run one corpus operator on a folder of Parquet tables, and write its result."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from farelake.catalog import get_public_functions
from farelake.llm import queries
from farelake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. Exceptions propagate, so a failure exits with a non-zero status."""
    operators = get_public_functions(queries)
    parser = ArgumentParser(prog="farelake.llm", description=__doc__)
    parser.add_argument("name", choices=operators, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "data_dir", help="folder with the tables that the operator reads"
    )
    parser.add_argument("output", help="new folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    spark = build_session(f"farelake.llm {args.name}")
    operators[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
