"""batchvision: micro-batch image classification on Spark DataFrames and Structured Streaming.

Sub-packages:

- ``sources``    scans, decoders and sinks: the labelled image listing, PNG codec, JSON wire batches,
                 feature cache, checkpoints.
- ``functions``  Column-level pixel functions and the transform chain.
- ``operators``  DataFrame -> DataFrame building blocks: batching, de-duplication, metrics, history.
- ``models``     boosted trees as a set of ``pyspark.ml`` models.
- ``streaming``  Structured Streaming jobs built from the same operators.
- ``plans``      ready-made jobs of ``(spark, tables_dir)`` that read the stored tables and return a result.
"""

__version__ = "0.1.0"
