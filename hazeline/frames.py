"""Helpers for creating, caching and computing DataFrames."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit, struct
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small, possibly empty DataFrame from literals, without needing a Python worker."""
    row_type = StructType.fromDDL(schema)
    structs = [struct(*map(lit, row)).cast(row_type) for row in rows]
    df = spark.range(0, 1, 1, 1).select(
        inline(array(*structs, lit(None).cast(row_type)))
    )
    return df.limit(len(rows))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Set a column via a generator, so Spark does not inline its expression into every filter."""
    return df.withColumn(name, explode(array(expr)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a DataFrame. Lineage is kept, so blocks can be recomputed if lost."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Run independent jobs concurrently to use cores that would otherwise be idle.

    All jobs finish before the first failure, if any, is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            name: pool.submit(inherit_job_group(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
