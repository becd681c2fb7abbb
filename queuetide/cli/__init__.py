"""Command-line interface for running streaming jobs, batch jobs and queries."""

from queuetide.cli.commands import main

__all__ = ["main"]
