"""Entry point for ``python -m retailmart`` and ``spark-submit``."""

import sys

from retailmart.cli import main

sys.exit(main())
