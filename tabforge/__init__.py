"""tabforge: tabular-competition data work on Spark.

Profiling, task detection, feature engineering, out-of-fold encoders,
metrics, boosted-tree cross-validation and ensembling, experiment-log
analytics and streaming scoring, written with Spark DataFrames, MLlib and
Structured Streaming.

Subpackages:

* ``sources``   - readers and writers (tables, image listings, submissions, run history)
* ``functions`` - Column-level building blocks (hashes, metrics, text rules, dates)
* ``operators`` - DataFrame-to-DataFrame operators (profiles, encoders, windows, folds)
* ``ml``        - boosted-tree presets, cross-validation, fold ensembles, ridge stacking
* ``plans``     - end-to-end jobs that read a folder of tables and return a result
* ``streaming`` - Structured Streaming jobs with checkpointed, restartable sinks
"""

__version__ = "0.1.0"
