"""Entry point for `python -m marketvane` and `spark-submit`."""

from marketvane.cli import main

if __name__ == "__main__":
    main()
