"""Entry point for ``python -m aneroid``."""

from aneroid.cli import main

if __name__ == "__main__":
    main()
