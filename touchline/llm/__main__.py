"""Run a corpus operator: ``python -m touchline.llm <command>``, or this file with ``spark-submit``."""

from touchline.llm.cli import main

if __name__ == "__main__":
    main()
