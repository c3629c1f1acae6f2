"""Batch jobs that publish tables to an output directory.

Each job is a function that takes its inputs and an output directory. A companion function with the
signature ``(spark, data_dir)`` runs the job end to end on the input tables in ``data_dir``, publishes
to a new scratch directory, and returns the result read back from there.
"""
