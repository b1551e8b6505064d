"""CLI entry point. Run with ``python -m holdfast`` or pass this file to spark-submit."""

import sys

from holdfast.cli import main

if __name__ == "__main__":
    sys.exit(main())
