"""Business analytics on Spark.

Finance, retail, customer, hospital, university and insurance-enrollment
analyses expressed as functions from DataFrames to DataFrames, built on
Spark SQL, Structured Streaming and MLlib.
"""

__version__ = "0.1.0"
