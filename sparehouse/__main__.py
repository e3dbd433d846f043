"""Entry point for `python -m sparehouse` and spark-submit."""

import sys

from sparehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
