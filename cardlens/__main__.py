"""Entry point for ``python -m cardlens`` and ``spark-submit``."""

from cardlens.cli import main

if __name__ == "__main__":
    main()
