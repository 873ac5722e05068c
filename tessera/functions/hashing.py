"""Seeded, partition-independent pseudo-random numbers from a key hash.

``u = int(first 8 hex digits of md5(text), 16) / 2**32`` lies in [0, 1) and
depends only on the text, so splits, shuffles and coin flips built on it give
the same answer however the data is partitioned or ordered.  Each use salts
the text differently (``seed:key`` for splits, ``seed:epoch:key`` for
shuffles and flips).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(text: Column) -> Column:
    """Number in [0, 1) from the first 32 bits of the md5 digest of ``text``."""
    head = F.substring(F.md5(text.cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def seeded_unit(seed, *parts) -> Column:
    """``unit_hash`` of ``seed:part1:part2...``; parts are columns or literals."""
    pieces = [F.lit(str(seed))]
    for part in parts:
        col = part if isinstance(part, Column) else F.lit(str(part))
        pieces += [F.lit(":"), col.cast("string")]
    return unit_hash(F.concat(*pieces))


def fraction_label(u: Column, fractions=(0.8, 0.1, 0.1),
                   names=("training", "validation", "test")) -> Column:
    """Split name from ``u`` against the cumulative fractions."""
    bounds = []
    total = 0.0
    for f in fractions[:-1]:
        total += f
        bounds.append(total)
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    return expr.otherwise(F.lit(names[len(bounds)]))
