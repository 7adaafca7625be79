"""CLI entry point for ``python -m fleetpulse``."""

from fleetpulse.cli import main

main()
