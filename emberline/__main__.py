"""CLI entry point for ``python -m emberline`` and ``spark-submit``."""

from emberline.cli import main

if __name__ == "__main__":
    main()
