"""Command-line interface. See ``python -m tallywatch.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from tallywatch.llm.jobs import JOBS
from tallywatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    summaries = [
        f"{name:19} {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        "tallywatch.llm",
        description="Run one corpus job on a folder of Parquet tables.",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="everything is stored in <output>/<name>"
    )
    parser.add_argument(
        "--tokenizers", help="folder with tokenizer files, if not TOKENIZER_DIR"
    )
    options = parser.parse_args(argv)

    job = jobs[options.name]
    output_dir = f"{options.output}/{options.name}"
    optional_args = {"output_dir": output_dir, "tokenizer_dir": options.tokenizers}
    kwargs = {
        k: optional_args[k]
        for k in inspect.signature(job).parameters.keys() & optional_args
    }
    job(build_session(), options.data, **kwargs).write.parquet(f"{output_dir}/result")


if __name__ == "__main__":
    main()
