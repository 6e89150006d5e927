"""Ready-to-run queries over a folder of raw register tables.

Every function here takes a SparkSession and the folder holding
`<register>.parquet` tables, and returns a DataFrame. Where a query's result can be
stated in plain SQL, the SQL sits beside it as a constant named `<QUERY>_SQL`,
written for DuckDB over the same tables; the tests compare the two.
"""
