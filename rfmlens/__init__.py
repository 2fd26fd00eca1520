"""rfmlens: recency, frequency and monetary segmentation of loyalty-card receipts on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark's own
expressions, so Catalyst plans it and the work stays inside the JVM.  ``plans`` holds
the jobs that read whole tables, compose operators and publish results; ``streaming``
holds the incremental versions of the same jobs.
"""

__version__ = "0.1.0"
