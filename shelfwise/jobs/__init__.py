"""Command-line jobs for ``spark-submit``: each has a ``main(argv)``."""
