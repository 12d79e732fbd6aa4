"""Order-to-cash jobs and queries, with one package per pipeline stage.

Each module exposes up to three layers:

* DataFrame-to-DataFrame transformations, which contain the business logic;
* jobs, ``run_*(spark, input_dir, output_dir)``, which publish tables and reports as a snapshot;
* queries, ``name(spark, data_dir)``, which return one result table. A query that depends on a job
  runs it in a scratch directory.
"""
