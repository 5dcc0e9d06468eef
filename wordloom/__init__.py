"""wordloom: word counting over text tables and streams on Spark.

``functions`` holds column expressions, ``sources`` the readers, ``operators``
the DataFrame operators, ``streaming`` the streaming jobs and their sinks,
and ``plans`` the named jobs, each a function of (spark, tables_dir).
"""
