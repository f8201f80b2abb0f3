"""CLI for the corpus jobs: ``python -m cabpulse.llm list`` and ``python -m cabpulse.llm run JOB``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cabpulse import cli
from cabpulse.llm import jobs
from cabpulse.plans import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cabpulse.llm", description="Preparing text for language-model training."
    )
    runnable_jobs = {
        name: job
        for name, job in all_jobs([jobs]).items()
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }
    cli.add_job_commands(parser, runnable_jobs)
    cli.main(argv, parser)


if __name__ == "__main__":
    main()
