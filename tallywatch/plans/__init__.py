"""Jobs that run on a folder of input tables: ``job(spark, data_dir) -> DataFrame``.

Jobs that write output accept ``output_dir``. Rerunning with the same folder overwrites or resumes
the existing output. If it is omitted, the job starts from scratch in a temporary folder under
``spark.checkpoint.dir``, which is removed when the application ends.

Where a job's result can be expressed in plain SQL, a ``*_SQL`` constant next to the job holds an
unoptimized DuckDB reference query. The tests compare each job's output against that query.
"""
