"""Deterministic, hash-based random sampling.

Each value is derived from a hash of a namespace, a seed and the row's keys. Unlike `rand`, it is
unaffected by row order, partitioning, cluster size and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from clickrank.functions.numeric import as_column

_HEX_DIGITS = 12
_POISSON_BITS = 40
_POISSON_TERMS = 14


def _hash_keys(namespace: str, seed: int, keys: tuple[Column | str, ...]) -> Column:
    """Return the leading 48 bits of md5('namespace|seed|key|...').

    Keys are cast to strings, so 5, 5L and '5' hash to the same value, and a serving system can
    reproduce the hash without Spark.
    """
    key_strings = [coalesce(as_column(key).cast("string"), lit("\0")) for key in keys]
    digest = md5(concat_ws("|", lit(f"{namespace}|{seed}"), *key_strings))
    return conv(substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")


def keyed_uniform(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Sample uniformly from [0, 1), independently across namespaces and seeds."""
    return _hash_keys(namespace, seed, keys) / float(16**_HEX_DIGITS)


def keyed_bucket(
    namespace: str, seed: int, num_buckets: int, *keys: Column | str
) -> Column:
    """Hash the keys uniformly into a bucket from 0 to `num_buckets` - 1."""
    return (_hash_keys(namespace, seed, keys) % num_buckets).cast("int")


def keyed_poisson(seed: int, *keys: Column | str) -> Column:
    """Sample a Poisson(1) bootstrap weight: the number of times a unit occurs in a resample.

    Uses the much faster xxhash64 because each search needs hundreds of samples and none has to be
    reproduced outside Spark.
    """
    hash_value = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _POISSON_BITS)
    pmf = (math.exp(-1) / math.factorial(count) for count in range(_POISSON_TERMS))
    thresholds = [
        int(cumulative_prob * 2**_POISSON_BITS) for cumulative_prob in accumulate(pmf)
    ]
    sample = when(hash_value < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        sample = sample.when(hash_value < threshold, count)
    return sample.otherwise(_POISSON_TERMS)
