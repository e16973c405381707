"""Small-area prescribing analytics on Spark.

The library combines monthly prescribing files, deprivation ranks, geography lookups and air-quality
readings into a table of prescribing rates per practice, and analyses how those rates vary with
deprivation. ``operators`` and ``model`` transform DataFrames, ``sources`` reads and writes them,
and ``plans`` and ``streaming`` compose both into jobs.
"""

__version__ = "0.1.0"
