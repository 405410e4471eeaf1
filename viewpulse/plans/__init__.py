"""Jobs bound to a data folder: each takes (spark, data_dir) and returns a DataFrame.

Next to each job sits, where one exists, SQL that states the same result over the
folder's tables (registered as views under their names); tests run it in DuckDB
and compare.
"""
