"""CLI entry point for ``python -m tilewright`` and ``spark-submit tilewright/__main__.py``."""

import sys

from tilewright.cli import main

if __name__ == "__main__":
    sys.exit(main())
