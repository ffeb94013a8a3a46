"""Entry point for ``python -m sunloom`` and for spark-submit."""

import sys

from sunloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
