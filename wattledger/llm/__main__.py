import sys

from wattledger.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
