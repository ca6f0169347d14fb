"""A bounded sample of labelled documents, to fit a classifier on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_examples(documents: DataFrame, labels: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled documents: those whose ids have the smallest hashes.

    ``labels`` holds the rows to choose from; labels without a document are lost.
    """
    chosen = labels.where(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).limit(limit)
    return documents.join(F.broadcast(chosen), id_col)


def array_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The rows of a column of number arrays, as views of one buffer."""
    rows = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    ends = rows.offsets.to_numpy()
    values = rows.values.to_numpy(zero_copy_only=False)
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
