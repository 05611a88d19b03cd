"""Entry point for ``python -m trackwatch``. This file can also be passed to ``spark-submit``."""

from trackwatch.cli import main

if __name__ == "__main__":
    main()
