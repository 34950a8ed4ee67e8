"""CLI entry point for `python -m tilltune` and `spark-submit tilltune/__main__.py`."""

from tilltune.cli import main

if __name__ == "__main__":
    main()
