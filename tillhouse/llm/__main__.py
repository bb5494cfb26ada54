"""Run the command line with ``python -m tillhouse.llm`` or ``spark-submit``."""

from tillhouse.llm.cli import main

if __name__ == "__main__":
    main()
