"""Entry point for ``python -m queuetide`` and ``spark-submit``."""

from queuetide.cli import main

if __name__ == "__main__":
    main()
