"""Deterministic random numbers generated by hashing a seed and a row key.

Unlike ``rand``, they do not depend on row order or partitioning, so results for a given seed are reproducible across
task retries and clusters.
"""

import hashlib
import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def derive_seed(*parts: int | str) -> int:
    """Derive a non-negative 63-bit seed; different ``parts`` give independent random streams."""
    digest = hashlib.blake2b("/".join(map(str, parts)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") >> 1


def random_bits(seed: int, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits per key as a signed long."""
    return xxhash64(lit(seed).cast("long"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Draw one uniform sample per key from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(seed, *keys), 12) + 0.5) / 2.0**52


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Draw one standard normal sample per key using the Box-Muller transform."""
    radius = sqrt(-2.0 * log(uniform(derive_seed(seed, "radius"), *keys)))
    return radius * cos(2.0 * math.pi * uniform(derive_seed(seed, "angle"), *keys))
