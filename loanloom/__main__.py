"""Entry point for `python -m loanloom` and `spark-submit`."""

import sys

from loanloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
