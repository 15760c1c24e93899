"""Entry point for ``python -m nearshelf`` and for spark-submit."""

import sys

from nearshelf.cli import main

if __name__ == "__main__":
    sys.exit(main())
