"""CLI entry point for ``python -m saldera`` and ``spark-submit``."""

import sys

from saldera.cli import main

if __name__ == "__main__":
    sys.exit(main())
