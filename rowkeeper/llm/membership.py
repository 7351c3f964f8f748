"""A table of bits that tells which rows of a large table can't have a partner in another one.

Rows without a partner then need no shuffle to find that out. The table has a fixed size: with
very many ids it says "perhaps" more often, and a join still settles those rows exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table, 16 MB.
BITS = 1 << 27


def left_join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """rows.join(few, key, "left") where most keys of rows aren't in few. few is read twice."""
    bit = F.pmod(F.xxhash64(key), F.lit(BITS))
    word = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int")))
    found = few.groupBy(F.floor(bit / 64).cast("int").alias("at")).agg(word.alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()

    @F.arrow_udf("boolean")
    def perhaps(place: pa.Array) -> pa.Array:
        place = place.to_numpy()
        return pa.array((table[place // 64] >> (place % 64)) & 1 == 1)

    met = rows.filter(perhaps(bit)).join(few, key, "left")
    rest = rows.filter(~perhaps(bit)).select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema if f.name != key])
    return met.select(*rest.columns).union(rest)
