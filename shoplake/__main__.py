"""CLI entry point for ``python -m shoplake`` and ``spark-submit``."""

from shoplake.cli import main

if __name__ == "__main__":
    main()
