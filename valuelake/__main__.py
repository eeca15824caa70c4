"""Run ``python -m valuelake``: see ``valuelake.cli``."""

import sys

from valuelake.cli import main

sys.exit(main())
