"""CLI entry point for `python -m cinderline` and spark-submit."""

from cinderline.cli import main

if __name__ == "__main__":
    main()
