"""orderrisk: find, before delivery, the marketplace orders most likely to end in a bad review.

The package is organised as Spark DataFrame building blocks:

* ``orderrisk.sources``   – declared schemas, raw-table readers and stage/result writers.
* ``orderrisk.functions`` – column expressions and distributed rank/quantile helpers.
* ``orderrisk.operators`` – DataFrame -> DataFrame operators: audit, cohort, features,
  preparation, models, evaluation, driver analysis, segmentation, error analysis, scorecard.
* ``orderrisk.plans``     – end-to-end jobs that read the raw tables and produce one table each.
* ``orderrisk.streaming`` – incremental scoring of newly arriving orders with a saved model.
"""

__version__ = "0.2.0"
