"""The entry point for ``python -m hirelake.llm`` and for ``spark-submit``."""

from hirelake.llm.cli import main

if __name__ == "__main__":
    main()
