"""Entry point for `python -m snapwake` and for `spark-submit`."""

import sys

from snapwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
