"""The jobs, one package for each subject.

In each package, ``queries`` holds ready-made runs that take a session and a folder of Parquet inputs, and
``sql`` states the same results independently in DuckDB's SQL, for the tests to compare with. The other
modules take DataFrames and stores, and are what a scheduled job calls.
"""
