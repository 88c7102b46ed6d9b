"""tabreg: regression on large property tables, written as Spark DataFrame jobs.

Subpackages:

* ``functions`` -- column expressions (value parsing, CSV field splitting, keyed hashes,
  one-hot encodings, prediction errors).
* ``sources`` -- readers and writers: the parquet tables, raw snapshot text, headerless CSV shards,
  prediction result files.
* ``operators`` -- DataFrame-to-DataFrame building blocks: preparation, sampling, features,
  linear and neural models, ranks and quantiles, profiles, sales and snapshot maintenance.
* ``plans`` -- the end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest, scoring and metric jobs.
"""

__version__ = "0.1.0"
