"""Entry point for ``python -m ledgerloom``."""

import sys

from ledgerloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
