"""Entry point for `python -m starlens` and `spark-submit`."""

from starlens.cli import main

if __name__ == "__main__":
    main()
