"""Entry point for ``python -m shoplens`` and ``spark-submit``."""

import sys

from shoplens.cli import main

if __name__ == "__main__":
    sys.exit(main())
