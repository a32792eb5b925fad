"""Pass input columns through an operator without name collisions.

Columns the operator does not read get temporary aliases and are restored at the end, so it can use
any intermediate column names. A result column replaces an input column of the same name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


class PassthroughColumns:
    """Expose the input as `rows`, with temporary aliases for all columns not in `input_cols`."""

    def __init__(self, df: DataFrame, input_cols: Sequence[str]) -> None:
        self._names = {
            name.lower() if name.lower() in input_cols else f"_carried_{idx}": name
            for idx, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def restored(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the remaining original columns, with names and order restored, then `result_cols`."""
        original_cols = [
            col(temp_name).alias(name)
            for temp_name, name in self._names.items()
            if temp_name in df.columns and name.lower() not in result_cols
        ]
        return df.select(*original_cols, *result_cols)
