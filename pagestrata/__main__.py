"""CLI entry point: ``python -m pagestrata`` or ``spark-submit pagestrata/__main__.py``."""

import sys

from pagestrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
