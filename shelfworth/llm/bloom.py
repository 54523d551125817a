"""A Bloom filter over 64-bit hashes, built with Spark and queried from Python tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    explode,
    expr,
    shiftright,
    shiftrightunsigned,
)

# 32 MB, enough for four million hashes. Adding more only raises the false positive rate.
MAX_BITS = 1 << 28
_BITS_PER_HASH = 64
# Each probe reads the hash at a different bit offset.
_SHIFTS = (0, 12, 24, 36)


@dataclass(frozen=True)
class BloomFilter:
    cells: Broadcast

    @classmethod
    def of(cls, hashes: DataFrame) -> BloomFilter:
        """Build a filter from a materialized single-column DataFrame. The filter size is capped at ``MAX_BITS``."""
        n_bits = min(MAX_BITS, _BITS_PER_HASH << max(hashes.count(), 1024).bit_length())
        probes = [
            shiftrightunsigned(hashes[0], shift).bitwiseAND(n_bits - 1)
            for shift in _SHIFTS
        ]
        nonzero_cells = (
            hashes.select(explode(array(*probes)).alias("bit"))
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(hashes.sparkSession.sparkContext.broadcast(bitset.view(np.uint8)))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that pass the filter, with rare false positives and no false negatives."""
        bitset = self.cells.value
        indices = np.arange(len(hashes))
        for shift in _SHIFTS:
            bit = (hashes >> np.uint64(shift)).view(np.int64) & (8 * len(bitset) - 1)
            hits = np.flatnonzero(bitset[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            indices, hashes = indices[hits], hashes[hits]
        return indices
