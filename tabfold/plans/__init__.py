"""Built-in jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write output also take ``output_dir``. Rerun with the same directory and inputs to resume an interrupted
job, or omit it to write to a new directory under ``spark.checkpoint.dir``. A ``.sql`` file next to a job is an
independent reference implementation in DuckDB SQL, which the tests compare the job's output against.
"""
