"""Ridge regression whose normal equations are summed by partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FIT_PARTITIONS = 16


def fit_ridge(
    rows: DataFrame, design: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], penalty: float
) -> np.ndarray | None:
    """Coefficients (features x targets), or None when ``rows`` is empty.

    ``design`` turns a batch into its feature matrix and target matrix.  Each
    of ``FIT_PARTITIONS`` partitions sends one sum of products, whose size
    depends on the number of features alone.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, width = None, 0
        for batch in batches:
            if batch.num_rows:
                x, y = design(batch)
                width = x.shape[1]
                part = x.T.astype(np.float64) @ np.hstack([x, y]).astype(np.float64)
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([width]), pa.array([total.tobytes()], pa.binary())], ["width", "sums"])

    parts = rows.repartition(FIT_PARTITIONS).mapInArrow(sums, "width long, sums binary").collect()
    if not parts:
        return None
    width = parts[0].width
    total = sum(np.frombuffer(p.sums).reshape(width, -1) for p in parts)
    gram, moments = total[:, :width], total[:, width:]
    return np.linalg.solve(gram + penalty * np.eye(width), moments)
