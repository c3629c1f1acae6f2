"""Reports implemented as DataFrame transformations.

Each module defines DataFrame-to-DataFrame transformations and, for each report, an entry point that
takes ``(spark, data_dir)`` and applies them to the input tables in that directory.
"""
