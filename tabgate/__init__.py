"""tabgate: the life cycle of a labelled tabular classifier as Spark jobs.

Cleans and profiles feature and label tables, gates them on data-quality
rules, fits a preprocessor and a class-balanced logistic model, scores
tables and streams against an input contract, keeps run tables, and
detects drift of production inputs against the training baseline.

Subpackages:

* ``functions`` -- column expressions (string cleaning, JSON field coercion,
  KS tail probabilities).
* ``sources`` -- readers and writers for tables, CSV files, the prediction
  log and the run registry.
* ``operators`` -- DataFrame -> DataFrame operators (profiling, quality
  rules, features, split, model, metrics, drift, request contract).
* ``plans`` -- the named jobs and reports, each a function of
  ``(spark, data_dir)`` over the census tables.
* ``streaming`` -- Structured Streaming scorers and monitors.
"""

__version__ = "0.1.0"
