"""riskspark: credit-risk analytics on Spark.

Profiles lending tables, rolls loan and payment histories up into one
feature row per applicant, makes exact stratified splits, trains and
evaluates class-weighted logistic and boosted-tree models, and scores
applicants in batches or from a stream. Everything runs as Spark
DataFrame, MLlib and Structured Streaming jobs.
"""

__version__ = "0.2.0"
