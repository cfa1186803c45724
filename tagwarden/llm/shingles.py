"""Word shingles as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shingle_hashes(words: Column, size: int) -> Column:
    """Hash of the ``size`` words from each place on; null where fewer are left.

    ``words`` should be a plain column: an expression would be worked out once for every word.
    """
    missing = F.lit(None).cast("string")
    shifted = [
        F.concat(F.slice(words, 1 + k, F.greatest(F.size(words) - k, F.lit(0))), F.array_repeat(missing, k)).alias(f"w{k}")
        for k in range(size)
    ]
    return F.transform(
        F.arrays_zip(*shifted),
        lambda s: F.when(s[f"w{size - 1}"].isNotNull(), F.xxhash64(F.lit(size), *[s[f"w{k}"] for k in range(size)])),
    )
