"""CLI entry point. Run with ``python -m tillbeat`` or pass this file to ``spark-submit``."""

import sys

from tillbeat.cli import main

if __name__ == "__main__":
    sys.exit(main())
