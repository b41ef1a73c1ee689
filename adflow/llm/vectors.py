"""What the jobs on embedding vectors share: exact integer vectors and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries beyond this many units count as unusable, so that sums of units stay exact.
MAX_UNITS = 1 << 31


def usable(vector: Column, scale: int) -> Column:
    """Whether a vector is there and all its entries are finite numbers of a usable size."""
    entries = F.coalesce(vector.cast("array<double>"), F.array(F.lit(None).cast("double")))
    # NaN compares as greater than any number.
    return F.forall(entries, lambda c: F.coalesce(F.abs(c) * scale < MAX_UNITS, F.lit(False)))


def units(vector: Column, scale: int) -> Column:
    """Entries as whole numbers of ``1 / scale``, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of equally long vectors as one array with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def summed(
    rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: type = np.int64
) -> np.ndarray:
    """The sum of ``part(batch)`` over all batches of a table.

    Each task adds up its own batches and Spark adds up the tasks, so that only
    one array of the given shape reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            if batch.num_rows:
                total += part(batch)
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    value_type = "bigint" if kind is np.int64 else "double"
    parts = rows.mapInArrow(run, f"place bigint, value {value_type}").groupBy("place").agg(F.sum("value"))
    result = np.zeros(int(np.prod(shape)), kind)
    for place, value in parts.collect():
        result[place] = value
    return result.reshape(shape)
