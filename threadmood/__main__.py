"""CLI entry point. Run ``python -m threadmood`` or pass this file to ``spark-submit``."""

from threadmood.cli import main

main()
