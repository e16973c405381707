"""Command-line entry point for corpus jobs: ``python -m rxgradient.llm JOB DATA_DIR [options]``."""

import sys

from rxgradient.cli import main
from rxgradient.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
