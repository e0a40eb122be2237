"""CLI entry point: run ``python -m tablewright`` or pass this file to ``spark-submit``."""

import sys

from tablewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
