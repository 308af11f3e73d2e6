"""Join long texts with a few ids, moving only the texts concerned.

A shuffle join moves every text, also where few of them have a partner.  So the ids are first
marked in a bitmap of fixed size that all tasks get.  A text whose bit is not set has no partner for
certain and stays where it is; the others, a few of them by chance, are joined exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap; texts that pass it by chance cost time only.
FILTER_BITS = 1 << 23


def split_members(table: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose `key` may be among the ids, and those whose key surely is not.

    `ids` has the key as a column of the same name and type; it is read once for the bitmap.
    """

    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    slots = ids.select(slot(F.col(key)).alias("_slot"))
    bits = slots.groupBy(F.expr("bitmap_bucket_number(_slot)").alias("_bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(_slot))").alias("_bits"))
    marked = table.withColumn("_slot", slot(F.col(key))).withColumn("_bucket", F.expr("bitmap_bucket_number(_slot)")).join(F.broadcast(bits), "_bucket", "left")
    place = F.expr("bitmap_bit_position(_slot)")
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    member = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return marked.filter(member).select(table.columns), marked.filter(~member).select(table.columns)


def drop_members(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose `key` is not among the ids.  A null key is never among them."""
    some, others = split_members(table, key, ids)
    return others.unionAll(some.join(ids, key, "left_anti").select(table.columns))
