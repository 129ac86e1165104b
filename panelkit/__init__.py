"""Monthly visitor-arrival analytics on Spark: from landed files to features and forecasts.

``functions``  column expressions for text parsing and safe arithmetic
``sources``    readers for landed files, and versioned output tables
``operators``  DataFrame-to-DataFrame transformations with no I/O
``models``     per-series numerical routines that run inside Spark tasks
``plans``      batch jobs that read a directory of tables, apply operators and publish results
``streaming``  jobs that incrementally update a table as rows arrive
"""

__version__ = "0.1.0"
