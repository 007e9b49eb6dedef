"""Entry point for ``python -m clickdex``."""

import sys

from clickdex.cli import main

sys.exit(main())
