"""Entry point for ``python -m tillroll``."""

import sys

from tillroll.cli import main

sys.exit(main())
