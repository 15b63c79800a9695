"""CLI entry point. Run `python -m chartlake`, or pass this file to `spark-submit`."""

import sys

from chartlake.cli import main

sys.exit(main())
