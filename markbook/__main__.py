"""CLI entry point for `python -m markbook` and spark-submit."""

import sys

from markbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
