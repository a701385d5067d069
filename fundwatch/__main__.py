"""Entry point for ``python -m fundwatch`` and for ``spark-submit``."""

from fundwatch.cli import main

if __name__ == "__main__":
    main()
