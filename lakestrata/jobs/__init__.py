"""Job entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
inputs as ``<name>.parquet``, runs one job over the whole inputs and returns its result
as a DataFrame (for jobs that store tables: the stored table, read back).

The pipelines store their tables under fixed names such as ``gold.customers`` and replace them
when they run again. Jobs that show one table operation use schemas tagged with a fresh run id.
Modules ending in ``_sql`` hold reference SQL (DuckDB dialect, inputs as views
named after the raw tables) that states what a job returns; the tests compare both.
"""

from lakestrata.names import Environment
from lakestrata.config import run_id


def fresh_environment(catalog: str | None = None) -> Environment:
    return Environment(catalog=catalog, tag=run_id())
