"""Entry point for `python -m roadplume` and for spark-submit."""

from roadplume.cli import main

if __name__ == "__main__":
    main()
