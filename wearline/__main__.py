"""Entry point for ``python -m wearline`` and ``spark-submit``."""

from wearline.cli import main

if __name__ == "__main__":
    main()
