"""Global row positions without funnelling rows through one task.

A global ``row_number()`` needs a window with no partitioning, which moves every row into a
single task. Instead rows are range-partitioned on the ordering, sorted inside each
partition and tagged with ``monotonically_increasing_id`` (partition number in the upper
bits, position inside the partition in the lower 33 bits). The tagged rows are checkpointed
so that the sampled range bounds and the tags are fixed, then each partition's start offset
is the running total of the sizes of the partitions before it, computed from one count per
partition. The only per-row work is an add.

`first_rows` takes the first rows of a table in some order without sorting the table.
"""

from __future__ import annotations

from collections.abc import Sequence

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.sources.storage import checkpoint_root

_LOCAL_BITS = 33

# Ordering keys sampled to find where the first rows of a table end.
_SAMPLED_KEYS = 10_000


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    start: int = 0,
    partitions: int | None = None,
    max_position: int | None = None,
) -> DataFrame:
    """Add `position_col` = start, start+1, ... following `order` (ties in arbitrary order).
    Raises when a position would exceed `max_position`.

    The per-partition sizes (one number per partition) are the only values brought to the
    driver; each row's position is its partition's offset plus its place in the partition.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright("_tag", _LOCAL_BITS)
    local = F.col("_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = dict(tagged.groupBy(part.alias("p")).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    if max_position is not None and running - 1 > max_position:
        raise ValueError(f"{running - start} rows do not fit positions up to {max_position}")
    # One row per partition.
    table = df.sparkSession.createDataFrame(list(enumerate(offsets)), "_part long, _offset long")
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(table), "_part")
        .withColumn(position_col, F.col("_offset") + local)
        .drop("_tag", "_part", "_offset")
    )


def first_rows(df: DataFrame, n: int, columns: Sequence[str]) -> DataFrame:
    """The first `n` rows of `df` by `columns` ascending, NULLs first (rows equal in all of
    them are interchangeable).

    A sample of the keys gives a cut below which about n rows lie; it moves up until there
    are at least n. Only the rows up to the cut are sorted and written, not the table.
    """
    order = [F.col(c).asc_nulls_first() for c in columns]
    below, total = df, df.count()
    if n < total:
        keys = df.select(*columns).sample(min(1.0, _SAMPLED_KEYS / total), seed=1).orderBy(*order).collect()
        expected = len(keys) * n / total
        place = math.ceil(expected + 3 * math.sqrt(expected) + 1)
        while place < len(keys):
            cut = F.struct(*[F.lit(keys[place][c]).cast(df.schema[c].dataType).alias(c) for c in columns])
            below = df.where(F.struct(*columns) <= cut)
            if below.count() >= n:
                break
            below, place = df, 2 * place
    return with_global_position(below, order, "_position").where(F.col("_position") < n).drop("_position")
