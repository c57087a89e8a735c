"""Stage intermediate results in the shared directory for the duration of a job.

Unlike a checkpoint, a staged result supports column pruning and has accurate size statistics. A
checkpoint inherits the optimizer's size estimate, which every join multiplies. With iterative
self-joins, the estimate soon has millions of digits, and planning takes longer than execution.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from farelake.session import settings
from farelake.sources.store import escape_glob, temporary_path

# Writes a DataFrame under a label and returns a DataFrame that reads the written files.
SaveFn = Callable[[str, DataFrame], DataFrame]


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that saves intermediate results as Parquet and cleans up their shuffle files.

    The Parquet files are deleted on exit, so materialize the final result inside the context.
    """
    step_counter = count()
    with temporary_path(spark) as work_dir:

        def save(label: str, df: DataFrame) -> DataFrame:
            path = f"{work_dir}/{next(step_counter)}-{label}"
            cleanup_conf = {
                "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
            }
            with settings(spark, cleanup_conf):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        yield save
