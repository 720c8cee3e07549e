"""CLI entry point for `python -m daytally` and spark-submit."""

import sys

from daytally.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
