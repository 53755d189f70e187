"""Run as `python -m demandlens`, or pass this file to spark-submit."""

from demandlens.cli import main

if __name__ == "__main__":
    main()
