"""CLI entry point for `python -m lakeproducts` and spark-submit."""

import sys

from lakeproducts.cli import main

if __name__ == "__main__":
    sys.exit(main())
