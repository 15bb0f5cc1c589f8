"""CLI entry point for ``python -m wickline`` and ``spark-submit``."""

from wickline.cli import main

if __name__ == "__main__":
    main()
