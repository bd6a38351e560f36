"""Helpers for applying vectorized Arrow functions to DataFrame text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gapwatch.llm.arrays import bounded_slices
from gapwatch.llm.columns import alias_columns
from gapwatch.session import add_package_to_worker_path

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

Batches = Iterable[pa.RecordBatch]


def slice_text_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `slice_bytes` bytes of `text`."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` with this package importable on workers, casting the output to `schema`."""
    add_package_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(spark_schema))
    return df.mapInArrow(
        lambda batches: (b.cast(arrow_schema) for b in func(batches)), spark_schema
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.StructArray],
    schema: str,
    slice_bytes: int | None = SLICE_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to `inputs`, one result per row.

    Only `inputs` are serialized to the Python workers. `func` receives slices with about
    `slice_bytes` bytes of the `text` input, or Spark's original batches if `slice_bytes` is None.
    """
    add_package_to_worker_path(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_schema)

    def compute(input_structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = map(pa.RecordBatch.from_struct_array, input_structs)
        for batch in (
            slice_text_batches(batches, slice_bytes) if slice_bytes else batches
        ):
            yield func(batch).cast(arrow_type)

    result = F.arrow_udf(compute, spark_schema)(F.struct(*alias_columns(**inputs)))
    return df.withColumns({name: result[name] for name in spark_schema.names})
