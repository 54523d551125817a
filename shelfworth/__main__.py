"""Entry point for ``python -m shelfworth`` and ``spark-submit``."""

import sys

from shelfworth.cli import main

if __name__ == "__main__":
    sys.exit(main())
