"""Entry point for running the corpus CLI with `python -m chandlery.llm` or `spark-submit`."""

from chandlery.llm.cli import main

if __name__ == "__main__":
    main()
