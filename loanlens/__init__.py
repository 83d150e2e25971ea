"""loanlens: credit-risk analytics on Spark DataFrames.

The package profiles applicant tables, rolls one-to-many credit histories up to
one row per applicant, cleans, encodes, imputes and scales features, trains a
class-balanced logistic regression, evaluates it with exact ranking metrics and
scores tables or streams of JSON requests into approve / review / reject
decisions.

Layout:

* ``sources``    readers and writers: Parquet tables, CSV export, JSON requests,
                 the model bundle.
* ``functions``  column expressions shared by every operator.
* ``operators``  DataFrame -> DataFrame building blocks (rollups, profiling,
                 exact order statistics, preprocessing, modelling, metrics,
                 request scoring, key checks).
* ``plans``      whole jobs over the credit tables; each ``*_job`` function takes
                 ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming``  Structured Streaming versions of request scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
