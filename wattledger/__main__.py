"""CLI entry point: `python -m wattledger --help`."""

from wattledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
