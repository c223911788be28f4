"""Join boolean flags computed on a few columns back to the full rows.

Flags are packed into bitmaps with one bit per row. Spark can broadcast the bitmaps even when the table itself is far
too large to broadcast, which avoids shuffling the full rows. Larger bitmaps fall back to a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.sources.scratch import materialize, materialize_as_parquet

ROW_ID = "_row_id"


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``ROW_ID`` column if it is missing, materializing the result to keep the ids stable."""
    return (
        df
        if ROW_ID in df.columns
        else materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))
    )


def with_flags(df: DataFrame, flags_df: DataFrame, row_id: str = ROW_ID) -> DataFrame:
    """Add the boolean columns of ``flags_df``: true if any row with the same id sets the flag, otherwise false.

    The flags are evaluated eagerly, once. The bitmaps are most compact when the ids are consecutive.
    """
    flag_names = [name for name in flags_df.columns if name != row_id]
    word_idx = F.shiftright(row_id, 6).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, INT(`{row_id}` & 63))")
    bitmaps = flags_df.groupBy(word_idx).agg(
        *[F.bit_or(F.when(F.col(name), bit_mask)).alias(name) for name in flag_names]
    )
    joined_df = df.select("*", word_idx).join(
        materialize_as_parquet(bitmaps, "marks"), "_word", "left"
    )
    flag_columns = [
        (F.col(name).bitwiseAND(bit_mask) != 0).eqNullSafe(True).alias(name)
        for name in flag_names
    ]
    return joined_df.select(*df.columns, *flag_columns)
