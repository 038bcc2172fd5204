"""CLI entry point: ``python -m tabknn`` or ``spark-submit tabknn/__main__.py``."""

from tabknn.cli import main

if __name__ == "__main__":
    main()
