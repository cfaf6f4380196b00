"""Job entry point: run `python -m staylens JOB ...` or pass this file to spark-submit."""

from staylens.cli import main

if __name__ == "__main__":
    main()
