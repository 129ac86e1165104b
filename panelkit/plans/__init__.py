"""Spark jobs: functions that take ``(spark, source)`` and return a DataFrame.

``source`` is the directory of input tables. Jobs that publish tables also take ``out``, the root
directory for their output layers. If omitted, they write to a new subdirectory of the shared directory.
"""
