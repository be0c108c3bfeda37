"""Entry point for ``python -m platetrace`` and ``spark-submit``."""

from platetrace.cli import main

if __name__ == "__main__":
    main()
