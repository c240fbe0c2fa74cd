"""CLI entry point for ``python -m habitline`` and ``spark-submit``."""

from habitline.cli import main

if __name__ == "__main__":
    main()
