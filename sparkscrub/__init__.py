"""Table cleaning and outlier detection as composable Spark DataFrame operators.

The package is organised by layer:

* ``sources``   -- typed reads with schema checks, CSV and sheet exports.
* ``functions`` -- Column-level helpers (null-safe keys, text clean-up).
* ``operators`` -- DataFrame -> DataFrame cleaning operators (imputation,
  duplicate resolution, z-score and nearest-neighbour outliers, reshaping,
  ground-truth validation, truth discovery and learned repairs).
* ``plans``     -- the end-to-end jobs over the indicator, hospital and
  validation tables, each a function of ``(spark, table_dir)``.
* ``streaming`` -- Structured Streaming versions of the jobs that must stay
  current while rows arrive.
"""

__version__ = "0.1.0"
