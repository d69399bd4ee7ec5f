"""Apply a corpus operator, with its production settings, to a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from labtally.llm import queries
from labtally.queries import get_module_queries
from labtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="python -m labtally.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="Parquet folder to create")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = build_session(local_cores=args.local)
    queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
