"""seqforge: Spark jobs that turn dated station observations into sequence datasets.

Subpackages: ``sources`` (tables, shards, runs, record files), ``functions``
(column functions), ``operators`` (DataFrame operators), ``plans``
(end-to-end jobs), ``streaming`` (Structured Streaming jobs); ``jobs`` holds
one ready-made job per query.
"""

__version__ = "0.1.0"
