"""flowmetrics: reports, flattening and intake jobs over workflow-automation data on Spark.

Every operator is a plain function from DataFrames to a DataFrame; nothing runs until the
caller triggers an action. See README.md for the catalogue of jobs.
"""

__version__ = "0.1.0"
