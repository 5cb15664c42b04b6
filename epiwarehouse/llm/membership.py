"""A fixed-size filter that tells which rows may belong to a set of hashes.

The set is written into a bitmap whose size does not depend on the data, so it can go to every
task. Rows outside the set then skip a join, and only the rest (members and a few others) are
moved. It never loses a member; with very many hashes it merely lets more rows through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_BITS = 32768
PARTS = 2048


def possible_members(
    rows: DataFrame, hashed: Column, members: DataFrame, members_only: bool = True
) -> DataFrame:
    """The rows whose 64-bit ``hashed`` may be among the only column of ``members``.

    With ``members_only`` off: all other rows, which are certainly not. The bitmap has ``PARTS``
    parts of four kilobytes (8 MB in all).
    """
    slot = F.pmod(F.col(members.columns[0]), F.lit(PARTS * PART_BITS))
    bitmap = members.groupBy(F.floor(slot / PART_BITS).alias("_bitmap_part")).agg(
        F.bitmap_construct_agg(slot % PART_BITS).alias("_bitmap")
    )
    own = F.pmod(hashed, F.lit(PARTS * PART_BITS))
    place = own % PART_BITS
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, 1)), 16, 10)
    is_set = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    # A part without members has no bitmap, so its rows only matter when others are looked for.
    return (
        rows.withColumn("_bitmap_slot", own)
        .join(
            F.broadcast(bitmap),
            F.floor(F.col("_bitmap_slot") / PART_BITS) == F.col("_bitmap_part"),
            "inner" if members_only else "left",
        )
        .where(is_set if members_only else ~F.coalesce(is_set, F.lit(False)))
        .drop("_bitmap_slot", "_bitmap_part", "_bitmap")
    )
