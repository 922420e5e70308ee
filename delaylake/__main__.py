"""Entry point for ``python -m delaylake`` and ``spark-submit``."""

from delaylake.cli import main

main()
