"""Command-line entry point for corpus jobs: ``python -m panelkit.llm JOB --source FOLDER [--out FOLDER]``."""

import sys

from panelkit.cli import main
from panelkit.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
