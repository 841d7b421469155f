"""CLI entry point for `python -m storytide` and `spark-submit storytide/__main__.py`."""

from storytide.cli import main

if __name__ == "__main__":
    main()
