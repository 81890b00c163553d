"""CLI entry point. Run with `python -m touchledger`, or pass this file to spark-submit."""

from touchledger.cli import main

if __name__ == "__main__":
    main()
