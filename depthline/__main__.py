"""CLI entry point: run `python -m depthline`, or pass this file to `spark-submit`."""

import sys

from depthline.cli import main

if __name__ == "__main__":
    sys.exit(main())
