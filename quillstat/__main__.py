"""CLI entry point: ``python -m quillstat <job> --input <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from quillstat.jobs import JOBS, run
from quillstat.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quillstat", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input", required=True, help="folder of the tables or texts"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for this job's tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for param in inspect.signature(job).parameters.values():
            flag = "--" + param.name.replace("_", "-")
            if param.default is False:
                subparser.add_argument(flag, action="store_true")
            elif param.kind is param.KEYWORD_ONLY:
                arg_type = str if param.default is None else type(param.default)
                subparser.add_argument(flag, type=arg_type, default=param.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job, data_dir, output_dir, n_rows = map(
        options.pop, ("job", "input", "output", "show")
    )
    result = run(build_session(), job, data_dir, output_dir, **options)
    if n_rows:
        result.show(n_rows, truncate=40)


if __name__ == "__main__":
    main()
