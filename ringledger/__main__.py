"""Entry point for `python -m ringledger` and for `spark-submit`."""

from ringledger.cli import main

main()
