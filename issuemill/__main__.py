"""Entry point for ``python -m issuemill`` and ``spark-submit``."""

from issuemill.cli import main

if __name__ == "__main__":
    main()
