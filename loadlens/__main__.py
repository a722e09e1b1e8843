"""Entry point for ``python -m loadlens``."""

import sys

from loadlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
