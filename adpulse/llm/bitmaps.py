"""Sets of numbers as bitmaps, small enough to go to every task.

Rows are then chosen where they lie, without a shuffle of their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap(numbers: DataFrame) -> DataFrame:
    """The column ``number`` (from 0 on), a bit for each, 32,768 to a row."""
    number = F.col("number") + 1
    places = numbers.select(F.bitmap_bucket_number(number).alias("__bucket"), F.bitmap_bit_position(number).alias("place"))
    return places.repartition("__bucket").groupBy("__bucket").agg(F.bitmap_construct_agg("place").alias("__bits"))


def marked(rows: DataFrame, number: Column, bits: DataFrame) -> DataFrame:
    """The ``rows`` whose ``number`` is in the bitmap."""
    place = F.bitmap_bit_position(number + 1)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    held = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(number + 1) == F.col("__bucket")) & held, "left_semi")
