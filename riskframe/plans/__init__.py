"""Ready-made jobs over the loan tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds one
``<table>.parquet`` per source table, and returns a DataFrame. Jobs that write take an
output location as well (``*_job`` functions, and ``riskframe.plans.run`` on the command
line). Modules: ``profiling``, ``cleaning``, ``history``, ``features``, ``correlation``,
``evaluation``, ``modeling`` and ``intake``; each keeps DuckDB SQL for its exact jobs
beside them, used by the tests.
"""
