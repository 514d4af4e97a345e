"""Ready-made jobs.

Each ``*_job(spark, tables_dir)`` reads the workload's tables from a folder,
runs the job (writing its outputs where the job has sinks) and returns the
result as a DataFrame.  The DataFrame-level functions next to them take and
return DataFrames, for use in other pipelines.
"""
