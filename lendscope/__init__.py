"""Credit-scoring data preparation, model evaluation and monitoring on Apache Spark.

* ``functions``: column expressions.
* ``operators``: reusable DataFrame transformations.
* ``sources``: readers, writers and persisted tables.
* ``plans``: batch jobs over a directory of tables.
* ``streaming``: resumable Structured Streaming jobs.

``schema``, ``settings`` and ``models`` define the shared table schemas, policy settings and stored models.
"""

__version__ = "0.1.0"
