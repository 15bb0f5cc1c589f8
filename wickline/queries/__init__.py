"""Built-in queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new folder under ``spark.checkpoint.dir``. To choose the output
folder, call the job in ``wickline.plans``, ``wickline.streaming`` or ``wickline.learning`` directly.
"""
