"""Predefined queries over a directory of extracts, each a function of ``(spark, data_dir)``.

Queries connect the extracts to the operators and jobs. Those that write tables use a new scratch
directory under ``spark.checkpoint.dir`` and return the data read back from it. Where possible,
``sql/<query>.sql`` provides equivalent DuckDB SQL, and the tests compare the two results.
"""
