"""Entry point for running the corpus CLI with ``python -m erario.llm`` or ``spark-submit``."""

from erario.llm.cli import main

if __name__ == "__main__":
    main()
