"""Built-in queries. Each takes a SparkSession and the input table folder and returns a DataFrame.

Queries that publish tables write to a new folder under ``spark.checkpoint.dir``, unless given a
store or an output folder, and return the data read back from it. The ``.sql`` files next to each
module define the expected results in DuckDB SQL; the tests compare the two.
"""
