"""CLI entry point: run ``python -m coverlake`` or pass this file to ``spark-submit``."""

from coverlake.cli import main

if __name__ == "__main__":
    main()
