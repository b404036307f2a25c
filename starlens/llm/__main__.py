"""Entry point for `python -m starlens.llm` and `spark-submit`."""

from starlens.llm.commands import main

if __name__ == "__main__":
    main()
