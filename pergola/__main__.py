"""Entry point for ``python -m pergola`` and ``spark-submit``."""

from pergola.cli import main

if __name__ == "__main__":
    main()
