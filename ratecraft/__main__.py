"""Entry point for `python -m ratecraft` and `spark-submit`."""

from ratecraft.cli import main

main()
