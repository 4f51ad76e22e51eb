"""Apply one corpus operator to a folder of Parquet tables and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from tapehouse.llm import queries
from tapehouse.queries.catalog import collect_public_functions
from tapehouse.session import build_session

QUERIES = {
    name: function
    for name, function in collect_public_functions(queries).items()
    if list(inspect.signature(function).parameters) == ["spark", "folder"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m tapehouse.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name:23}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and the others",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](
        build_session(f"tapehouse {args.query}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
