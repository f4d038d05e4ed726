"""CLI entry point for ``python -m markloom`` and ``spark-submit markloom/__main__.py``."""

import sys

from markloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
