"""Entry point for running the CLI with `python -m tickmark` or `spark-submit`."""

import sys

from tickmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
