"""Command-line entry point."""

from tabfold.cli import main

if __name__ == "__main__":
    main()
