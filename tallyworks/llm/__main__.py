"""Entry point for ``python -m tallyworks.llm`` and for ``spark-submit``."""

from tallyworks.cli import main
from tallyworks.llm.cli import commands

if __name__ == "__main__":
    main(groups=[commands])
