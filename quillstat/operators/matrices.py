"""Linear algebra on tall-and-skinny matrices stored as an array column, one array per row."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf


def compute_gram_matrix(df: DataFrame, vector_col: str, dim: int) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X``, which is ``dim`` x ``dim`` regardless of row count."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            matrix = batch[vector_col].flatten().to_numpy().reshape(-1, dim)
            total += matrix.T @ matrix
        yield pa.record_batch(
            {"place": np.flatnonzero(total), "value": total[total != 0]}
        )

    partial_sums = df.select(vector_col).mapInArrow(
        compute_partial_gram, "place long, value double"
    )
    indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    gram = np.zeros(dim * dim)
    gram[indices.to_numpy()] = values.to_numpy()
    return gram.reshape(dim, dim)


def multiply_vector_matrix(vector: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row vector by a small matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        products = vectors.flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        return pa.array(list(products), pa.list_(pa.float64()))

    return multiply(vector)
