"""Run one job from the command line: ``python -m apron JOB --input-dir FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from apron.jobs import discover_jobs, get_job_description
from apron.session import build_session

# Each option is added only to jobs that have a parameter of the same name.
_JOB_OPTIONS = {
    "input_dir": {"required": True, "help": "folder of the input tables"},
    "output_dir": {
        "help": "folder for what the job stores (default: a new one in the shared folder)"
    },
    "run_date": {
        "type": date.fromisoformat,
        "help": "the date to run for, as yyyy-MM-dd",
    },
    "backfill_date": {
        "type": date.fromisoformat,
        "help": "the earlier date to build as well",
    },
    "until": {"type": date.fromisoformat, "help": "the last date to catch up on"},
    "stop_after": {"help": "the table after which to stop"},
    "on_error": {
        "choices": ["raise", "stop"],
        "help": "what an error page does to the job",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="apron", description="Airport operations analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        subparser = subparsers.add_parser(
            name, help=get_job_description(job), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in _JOB_OPTIONS:
                flag = f"--{parameter.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **_JOB_OPTIONS[parameter]
                )
        subparser.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    result_df = job(build_session(f"apron {job.__name__}"), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
