"""Named retail jobs over a folder of tables (one Parquet per table).

Each job is a function ``job(spark, root, ...)`` that reads the tables it
needs from ``root`` and returns a DataFrame; parameters have the defaults
the business uses. Where a job's result can be stated in SQL, the module
holds that SQL as a constant named after what it computes, written for
DuckDB over views named after the tables; the tests compare the two.
"""
