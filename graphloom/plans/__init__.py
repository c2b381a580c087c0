"""Named jobs: each reads the tables of a data folder, runs the operators and
returns the result DataFrame (writing files where the job's output is files).

Every job has the signature ``job(spark, data_dir, **params)``.  Where a job's
answer can be stated in SQL, a DuckDB reference query over the same tables
(registered as views under their table names) sits beside it as a
``*_SQL`` constant; the test suite compares the two.
"""
