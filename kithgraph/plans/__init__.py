"""Named queries. Each takes ``(spark, data_dir)``, reads its input tables and returns a DataFrame.

Queries that write also take an ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Queries expressible in SQL have an independent reference definition in ``sql/``.
"""

from datetime import date

# Default as-of date for age calculations: the last day covered by the logs.
REPORT_DATE = date(2019, 2, 28)
