"""Spark jobs that build a wage study from the quarterly person files of a labour panel.

``sources`` reads and writes tables, ``functions`` defines column expressions, ``operators``
transforms DataFrames, ``plans`` composes them into batch jobs and ``streaming`` into jobs that
process a quarter incrementally while its data is still being collected.
"""

__version__ = "0.3.0"
