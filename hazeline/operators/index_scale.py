"""Convert concentrations of different pollutants into comparable sub-indexes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log1p,
    nvl,
    sequence,
    struct,
    when,
)

# Concentrations are binned into log-scale cells about 6% wide. The last cell holds all values of
# 8.9 million and above.
_CELLS_PER_LOG_UNIT = 16
_MAX_CELL = 256


def with_sub_index(
    df: DataFrame,
    bands: DataFrame,
    pollutant: str,
    output_col: str,
    column: str | None = None,
) -> DataFrame:
    """Add the sub-index for the concentration in `column`, which defaults to the pollutant's name.

    The index is linearly interpolated within the highest band that the concentration reaches, and
    capped at that band's upper bound. It is null for concentrations below every band. Each band is
    exploded into the cells it covers, so the lookup is an equi-join for a band table of any size.
    """
    low, high, index_low, index_high = map(
        col, ("conc_low", "conc_high", "index_low", "index_high")
    )
    next_low = lead(low).over(Window.partitionBy("pollutant").orderBy(low))
    pollutant_bands = bands.filter(col("pollutant") == pollutant).withColumn(
        "next_low", next_low
    )
    slope = ((index_high - index_low) / (high - low)).alias("slope")
    last_cell = nvl(_cell_index(col("next_low")), lit(_MAX_CELL))
    cells = pollutant_bands.select(
        explode(sequence(_cell_index(low), last_cell)).alias("_cell"),
        struct(low, high, index_low, index_high, slope, "next_low").alias("_band"),
    )

    value = col(column or pollutant)
    band = col("_band")
    in_band = (value >= band.conc_low) & (
        band.next_low.isNull() | (value < band.next_low)
    )
    interpolated = band.index_low + band.slope * (value - band.conc_low)
    index = when(value >= band.conc_high, band.index_high).otherwise(interpolated)
    joined = df.join(cells, (_cell_index(value) == col("_cell")) & in_band, "left")
    return joined.withColumn(output_col, index).drop("_cell", "_band")


def _cell_index(value: Column) -> Column:
    scaled = log1p(greatest(value, lit(0.0))) * _CELLS_PER_LOG_UNIT
    return when(value.isNotNull(), floor(least(scaled, lit(_MAX_CELL))))
