"""Entry point for ``python -m courtlab`` and ``spark-submit courtlab/__main__.py``."""

from courtlab.cli import main

if __name__ == "__main__":
    main()
