"""CLI entry point for ``python -m hoopmart`` and ``spark-submit``."""

from hoopmart.cli import main

raise SystemExit(main())
