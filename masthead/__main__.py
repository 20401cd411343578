"""CLI entry point: run ``python -m masthead`` or pass this file to ``spark-submit``."""

import sys

from masthead.cli import main

if __name__ == "__main__":
    sys.exit(main())
