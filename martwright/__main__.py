"""Entry point for ``python -m martwright``."""

from martwright.cli import main

main()
