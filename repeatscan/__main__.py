"""Entry point for ``python -m repeatscan``."""

from repeatscan.cli import main

if __name__ == "__main__":
    main()
