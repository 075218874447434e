"""Entry point for ``python -m pitchframe`` and ``spark-submit``."""

from pitchframe.cli import main

main()
