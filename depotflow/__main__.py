"""Entry point for ``python -m depotflow``."""

import sys

from depotflow.cli import main

sys.exit(main())
