"""Entry point for ``python -m wardmark`` and ``spark-submit``."""

from wardmark.cli import main

if __name__ == "__main__":
    main()
