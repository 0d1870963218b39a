"""Apply vectorised kernels to a DataFrame in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lapsewatch.llm.arrays import lengths_to_offsets
from lapsewatch.schemas import Columns, to_ddl

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18

Batches = Iterator[pa.RecordBatch]
TextKernel = Callable[..., Sequence[pa.Array | np.ndarray | Sequence]]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


class _PickledByValue:
    """Serializes an object with the package code it needs, and unpickles as that object."""

    def __init__(self, value):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def slice_batches(
    batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of at most `max_bytes` of text. A larger row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[text]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            end = max(int(max_end), start + 1)
            yield batch.slice(start, end - start)
            start = end


def with_computed(
    df: DataFrame,
    text: str,
    kernel: TextKernel,
    outputs: Columns,
    max_bytes: int = SLICE_BYTES,
    more_inputs: Sequence[str] = (),
) -> DataFrame:
    """Append the `outputs` that `kernel` computes from slices of a text column and `more_inputs`.

    Existing columns pass through unless replaced by an output with the same name.
    """
    output_names = {name.lower() for name in outputs}
    aliases = [f"column_{index}" for index in range(len(df.columns))]
    passthrough_cols = {
        alias: name
        for alias, name in zip(aliases, df.columns, strict=True)
        if name.lower() not in output_names
    }
    text_col, *extra_cols = (
        aliases[df.columns.index(name)] for name in [text, *more_inputs]
    )
    aliased_df = df.toDF(*aliases).withColumn(text_col, col(text_col).cast("string"))
    computed_schema = StructType.fromDDL(to_ddl(outputs))
    schema = StructType(
        [aliased_df.schema[alias] for alias in passthrough_cols]
        + computed_schema.fields
    )
    arrow_types = {
        field.name: to_arrow_type(field.dataType) for field in computed_schema
    }

    def apply_kernel(batches: Batches) -> Batches:
        for batch in slice_batches(batches, text_col, max_bytes):
            inputs = batch.select([text_col, *extra_cols]).columns
            results = zip(arrow_types.items(), kernel(*inputs), strict=True)
            yield pa.record_batch(
                {alias: batch[alias] for alias in passthrough_cols}
                | {
                    name: pa.array(values, data_type)
                    for (name, data_type), values in results
                }
            )

    return aliased_df.mapInArrow(apply_kernel, schema).toDF(
        *passthrough_cols.values(), *outputs
    )
