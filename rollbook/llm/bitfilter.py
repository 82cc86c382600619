"""A bit table of bounded size that lets through all rows of a set and few others.

It only spares later joins some rows; they decide exactly. By default it has
2 MB; :func:`bits_for` sizes it by the set, up to 16 MB, so it can be sent to every
task. A set too large for that lets more rows through and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
MOST_BITS = 1 << 27
BLOCK_BITS = 1 << 19
PROBE = 5


def bits_for(count: int) -> int:
    """Bits of a table that lets through less than one in a hundred of the other rows."""
    return min(max(1 << (16 * count).bit_length(), BLOCK_BITS), MOST_BITS)


def bit_filter(codes: DataFrame, size: int = BITS) -> np.ndarray:
    """Table of ``size`` bits for the 64-bit values in the only column of ``codes``.

    Tasks pack the bits in blocks; the driver only lines the blocks up.
    """
    code = F.col(codes.columns[0]).cast("long")
    # Each code sets two bits; others rarely meet both.
    both = F.array(F.pmod(code, F.lit(size)), F.pmod(F.shiftright(code, PROBE), F.lit(size)))
    bits = codes.select(F.explode(both).alias("bit")).distinct()

    def pack(rows: pa.Table) -> pa.Table:
        block = np.zeros(BLOCK_BITS, dtype=bool)
        block[rows.column("bit").to_numpy() % BLOCK_BITS] = True
        packed = np.packbits(block, bitorder="little").tobytes()
        return pa.table({"block": rows.column("block")[:1], "bits": pa.array([packed], pa.binary())})

    blocks = bits.withColumn("block", F.floor(F.col("bit") / BLOCK_BITS)).groupBy("block").applyInArrow(pack, "block long, bits binary").toArrow()
    table = np.zeros(size >> 3, dtype=np.uint8)
    for block, packed in zip(blocks.column("block").to_pylist(), blocks.column("bits")):
        start = block * BLOCK_BITS >> 3
        table[start : start + (BLOCK_BITS >> 3)] = np.frombuffer(packed.as_buffer(), dtype=np.uint8)
    return table


def rows_among(column: str, codes: DataFrame):
    """A step that keeps the rows of Arrow batches whose ``column`` is in the only column of ``codes``, and few others.

    It spares a large table the shuffle of a join with a small one.
    """
    table = codes.sparkSession.sparkContext.broadcast(bit_filter(codes, bits_for(codes.count())))

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(table.value, batch.column(column).to_numpy())))

    return keep


def may_hold(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """True for every code of the set, and for some others."""
    found = np.ones(len(codes), dtype=bool)
    for bits in (codes.astype(np.int64), codes.astype(np.int64) >> PROBE):
        bits %= len(table) << 3
        found &= (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
    return found
