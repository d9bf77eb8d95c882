"""A Bloom filter of bounded size, to keep rows that cannot join out of a shuffle.

Every member passes. With very many members more strangers pass too, which costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PROBES = 4
# The filter has 2^n words of 8 bytes: from 512 kB to 64 MB.
_ADDRESS_BITS = range(16, 24)


class BloomFilter:
    """Of one stored column of 64-bit hashes. The high bits of a hash choose a word, and its low bits places in it."""

    def __init__(self, members: DataFrame):
        members, count = members.toDF("hash"), members.count()
        address_bits = next(
            (bits for bits in _ADDRESS_BITS if 1 << bits >= 4 * count),
            _ADDRESS_BITS[-1],
        )
        self._shift = 64 - address_bits
        places = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {6 * probe}) & 63))"
            for probe in range(_PROBES)
        )
        address = F.shiftrightunsigned("hash", self._shift).alias("address")
        filled = (
            members.groupBy(address)
            .agg(F.bit_or(F.expr(places)).alias("word"))
            .toArrow()
        )
        words = np.zeros(1 << address_bits, np.int64)
        words[filled["address"].to_numpy()] = filled["word"].to_numpy()
        self._words = members.sparkSession.sparkContext.broadcast(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Inside a task: the indexes of the hashes that may be members."""
        words = self._words.value[
            (hashes.view(np.uint64) >> np.uint64(self._shift)).view(np.int64)
        ]
        passing = np.flatnonzero(words)
        for probe in range(_PROBES):
            place = hashes.view(np.int64)[passing] >> 6 * probe & 63
            passing = passing[words[passing] >> place & 1 == 1]
        return passing

    def may_contain(self, hashed: Column) -> Column:
        @F.arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            passed = np.zeros(len(hashes), bool)
            passed[self.passing(hashes.to_numpy())] = True
            return pa.array(passed)

        return probe(hashed)
