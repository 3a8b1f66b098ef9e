"""Run a built-in text job: ``python -m holdfast.llm NAME --input tables/ --output out/``."""

import argparse
import inspect
from collections.abc import Sequence

from holdfast.llm import jobs
from holdfast.session import create_session
from holdfast.sources.scratch import save_table

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result as Parquet and print a preview."""
    parser = argparse.ArgumentParser(
        "holdfast.llm", description="Text preparation on Spark."
    )
    parser.add_argument("name", choices=list(JOBS))
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="folder to write into")
    args = parser.parse_args(argv)
    result = JOBS[args.name](create_session(), args.input)
    save_table(result, f"{args.output}/result").show(truncate=40)


if __name__ == "__main__":
    main()
