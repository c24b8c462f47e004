"""CLI entry point for ``python -m fitloom`` and ``spark-submit``."""

import sys

from fitloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
