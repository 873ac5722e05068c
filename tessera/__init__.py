"""Spark-native dataset, training and evaluation jobs for machine-learning work.

The package turns tables and annotated image, text and raster datasets into
features, labels and reproducible splits, trains MLlib models, scores in batch,
computes evaluation metrics and decides whether a model is good enough to
export.  Every operator is a function from DataFrames to DataFrames that runs on
Spark; pixel and record decoding run inside Arrow-batched tasks.

Layout:

* ``tessera.functions`` - column expressions and small per-row helpers
  (seeded hashing, running totals, PNG and record codecs, tokenising).
* ``tessera.sources`` - readers and writers: tables, shards, manifests,
  content, exports, stores.
* ``tessera.operators`` - features, splits, images, text, metrics, gates,
  scoring and training.
* ``tessera.plans`` - runnable jobs over a folder of tables, one function
  ``(spark, tables_dir) -> DataFrame`` per job.
* ``tessera.streaming`` - incremental ingestion of session shards.
"""

__version__ = "0.1.0"
