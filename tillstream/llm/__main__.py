"""Run a corpus operator on a dataset folder and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillstream.llm import plans
from tillstream.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for name, plan_fn in inspect.getmembers(plans, inspect.isfunction):
        if inspect.getmodule(plan_fn) is plans and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=plan_fn.__doc__, description=plan_fn.__doc__
            )
            subparser.add_argument(
                "--data-dir", required=True, help="the folder with the corpus tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a folder that does not exist yet"
            )
            subparser.set_defaults(plan=plan_fn)
    args = parser.parse_args(argv)
    args.plan(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
