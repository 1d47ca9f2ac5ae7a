"""CLI entry point for the corpus jobs: ``python -m slipgauge.llm --help``."""

import sys

from slipgauge.cli import main
from slipgauge.jobs import discover_jobs
from slipgauge.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
