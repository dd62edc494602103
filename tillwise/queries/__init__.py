"""Built-in queries that use the default settings. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the input tables. Queries that run a job write its output to a new folder under
`spark.checkpoint.dir`. Queries that can be expressed in SQL have a reference `.sql` file of the
same name in their package; see `tillwise.queries.definitions`.
"""
