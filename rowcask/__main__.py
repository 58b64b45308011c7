"""CLI entry point for ``python -m rowcask`` and ``spark-submit``."""

import sys

from rowcask.cli import main

if __name__ == "__main__":
    sys.exit(main())
