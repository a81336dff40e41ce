"""Entry point for running jobs with ``python -m cartlake`` or spark-submit."""

import sys

from cartlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
