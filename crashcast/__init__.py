"""crashcast: road-incident analytics on Spark.

Cleans accident tables, derives time, location, weather and road features,
trains and evaluates random-forest classifiers for incident severity and
duration class, scores new records in batch or as a stream, publishes the
predictions as JSON messages, and folds the message topic into per-location
map state and an event log.

Sub-packages:

* ``functions`` - ``Column -> Column`` building blocks (parsing, rounding,
  class decoding, message layout).
* ``operators`` - ``DataFrame -> DataFrame`` steps (cleaning, quantiles,
  vocabularies, enrichment, evaluation, map state).
* ``sources`` - declared schemas, table readers, topic readers and writers.
* ``plans`` - composed jobs: feature tables, model training and scoring,
  message decoding; each job takes ``(spark, data_dir)``.
* ``streaming`` - the same jobs as Structured Streaming queries with
  checkpoints.
"""

__version__ = "0.1.0"
