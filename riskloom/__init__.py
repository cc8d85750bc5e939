"""riskloom: claims fraud-risk analytics on Apache Spark.

The package is a set of composable ``DataFrame -> DataFrame`` operators
(``riskloom.operators``), table readers and writers (``riskloom.sources``),
column helpers (``riskloom.functions``), end-to-end jobs that read a folder of
tables (``riskloom.plans``) and Structured Streaming jobs
(``riskloom.streaming``).
"""

__version__ = "0.1.0"
