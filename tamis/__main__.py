"""CLI entry point for ``python -m tamis`` and ``spark-submit tamis/__main__.py``."""

from tamis.cli import main

if __name__ == "__main__":
    main()
