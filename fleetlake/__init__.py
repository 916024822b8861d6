"""fleetlake: vehicle-hire analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame.  ``fleetlake.plans.jobs``
binds each job to the shop tables stored as Parquet under one folder.
"""

__version__ = "0.1.0"
