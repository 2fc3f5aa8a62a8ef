"""Deterministic hashing for experiment assignment and repeatable resampling.

Random draws are hashes of their coordinates (seed, replicate, stratum, unit), so they
do not depend on partitioning, task order or retries, and a lost executor recomputes
exactly the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemetrics.functions.columns import col

_TWO_32 = 1 << 32


def md5_mod(text: str | Column, n: int | Column) -> Column:
    """The MD5 digest of ``text`` read as an unsigned 128-bit big-endian integer, modulo ``n``.

    The digest is folded in four 32-bit chunks, ``acc = (acc * 2^32 + chunk) % n``, which
    stays inside a signed 64-bit long for any ``n < 2^31`` and equals the modulo of the
    whole 128-bit number.
    """
    digest = F.md5(col(text))
    n = F.lit(n).cast("long") if isinstance(n, int) else col(n).cast("long")
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(_TWO_32) + chunk, n)
    return acc


def assign_group(unit_id: str | Column, salt: str | Column, n_groups: int | Column) -> Column:
    """Experiment group of a unit: ``md5('<id>-<salt>')`` modulo ``n_groups``."""
    salt = F.lit(salt) if isinstance(salt, str) else salt
    text = F.concat(col(unit_id).cast("string"), F.lit("-"), salt)
    return md5_mod(text, n_groups).cast("int")


def uniform32(*coords: str | Column | int) -> Column:
    """An unsigned 32-bit uniform draw (as a long) keyed by the given coordinates."""
    parts = [F.lit(c) if isinstance(c, int) else col(c) for c in coords]
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 32)


def uniform_index(n: str | Column, *coords: str | Column | int) -> Column:
    """A uniform draw from ``0 .. n-1`` keyed by the given coordinates."""
    parts = [F.lit(c) if isinstance(c, int) else col(c) for c in coords]
    return F.pmod(F.xxhash64(*parts), col(n).cast("long"))


def poisson1_thresholds(levels: int = 12) -> list[int]:
    """Cumulative Poisson(1) probabilities P(K <= k), k = 0 .. levels-1, scaled to 2^32."""
    total, term, out = 0.0, math.exp(-1.0), []
    for k in range(levels):
        if k:
            term /= k
        total += term
        out.append(min(round(total * _TWO_32), _TWO_32 - 1))
    return out


def poisson1_weight(*coords: str | Column | int) -> Column:
    """A Poisson(1) draw keyed by the coordinates: how many CDF thresholds a 32-bit hash reaches."""
    u = uniform32(*coords)
    weight = F.lit(0)
    for t in poisson1_thresholds():
        weight = weight + (u >= F.lit(t)).cast("int")
    return weight
