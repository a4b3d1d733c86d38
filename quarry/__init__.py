"""quarry: feature engineering, text mining and model evaluation as Spark DataFrame jobs.

Subpackages:

* ``sources``   -- declared table schemas, readers and writers (CSV, Parquet feature store).
* ``functions`` -- column expressions (code parsing, bucketing, scaling, hashing, text cleaning).
* ``operators`` -- DataFrame-to-DataFrame operators (ordering, aggregates, windows, encoders,
  text features, document mining, metrics, models).
* ``plans``     -- end-to-end jobs over the incident, panel, review, search, sales, document
  and character-box tables; each takes ``(spark, root)`` where ``root`` holds the Parquet tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
