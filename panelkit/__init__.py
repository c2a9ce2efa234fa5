"""panelkit: survey-answer attribute tables and embedding classifiers on Spark.

Two batch workloads share this package:

* the answer ETL turns delivered ``(ID, "key, key, ...")`` records and an answer
  taxonomy into wide single-select, multi-select and all-attributes tables, plus
  quality reports, audience counts and current-state tables;
* the training job joins embedding vectors to a task's binary labels, splits the
  rows exactly, optionally keeps the best ANOVA features, tunes five classifier
  families by cross-validation and reports held-out metrics.

Everything is expressed with DataFrames and MLlib so that it runs on a cluster.
"""

__version__ = "0.1.0"
