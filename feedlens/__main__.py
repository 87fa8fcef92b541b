"""CLI entry point for ``python -m feedlens``."""

from feedlens.cli import main

if __name__ == "__main__":
    main()
