"""CLI entry point for ``python -m carryrisk`` and ``spark-submit``."""

from carryrisk.cli import main

if __name__ == "__main__":
    main()
