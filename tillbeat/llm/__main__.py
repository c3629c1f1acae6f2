"""Command-line entry point for training data preparation: ``python -m tillbeat.llm``."""

import sys

from tillbeat.cli import Program, main
from tillbeat.llm.jobs import COMMANDS, QUERIES

CORPUS_PROGRAM = Program(
    "tillbeat.llm", "Preparing a text corpus for training, on Spark.", COMMANDS, QUERIES
)

if __name__ == "__main__":
    sys.exit(main(program=CORPUS_PROGRAM))
