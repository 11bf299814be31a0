"""Entry points that run each job and report on recorded service data: ``query(spark, data_dir)``.

A recording is a directory containing the six tables listed in ``Recording``. Recorded responses replace
the live endpoints, so no requests are sent. Jobs write their tables to a new subdirectory of the
session's shared directory and return the stored results.
"""
