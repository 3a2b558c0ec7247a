"""CLI entry point for ``python -m lendscope`` and ``spark-submit``."""

import sys

from lendscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
