"""Columnar shuffle for wide rows of small values, which compress several times better by column than by row."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

# Maximum number of Arrow batches that a task buffers at a time.
_BATCHES_PER_CHUNK = 10
_PAYLOAD_SCHEMA = pa.schema(
    {"_task": pa.int32(), "size": pa.int64(), "parcel": pa.binary()}
)
_DICTIONARY_ENCODED_TYPES = (pa.string(), pa.large_string(), pa.float64())


def repartition_compressed(
    rows: DataFrame, partition_id: Column, n_partitions: int
) -> DataFrame:
    """Repartition like ``rows.repartitionById(n_partitions, partition_id)``, but shuffle compressed Arrow tables."""
    payloads = rows.withColumn("_task", partition_id.cast("int")).mapInArrow(
        _serialize_batches, "_task int, size long, parcel binary"
    )
    return payloads.repartitionById(n_partitions, "_task").mapInArrow(
        _deserialize_batches, rows.schema.toNullable()
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        rows = pa.Table.from_batches(chunk).sort_by("_task")
        for partition_id, offset, n_rows in zip(
            *np.unique(rows["_task"].to_numpy(), return_index=True, return_counts=True)
        ):
            encoded_table = _dictionary_encode(
                rows.slice(offset, n_rows).drop_columns("_task")
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, encoded_table.schema) as writer:
                writer.write_table(encoded_table)
            # Compress the IPC headers too, since more partitions mean smaller payloads and more header overhead.
            uncompressed = sink.getvalue()
            yield pa.record_batch(
                [
                    [partition_id],
                    [uncompressed.size],
                    [pa.compress(uncompressed, "zstd", asbytes=True)],
                ],
                schema=_PAYLOAD_SCHEMA,
            )


def _deserialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, payload in zip(batch["size"], batch["parcel"]):
            yield from map(
                _dictionary_decode,
                pa.ipc.open_stream(
                    pa.decompress(payload.as_buffer(), size.as_py(), "zstd")
                ),
            )


def _dictionary_encode(rows: pa.Table) -> pa.Table:
    """Dictionary-encode string and double columns, since names and ratios have many repeated values."""

    def encode_column(column: pa.ChunkedArray) -> pa.DictionaryArray:
        encoded = column.combine_chunks().dictionary_encode()
        return encoded.cast(
            pa.dictionary(
                pa.from_numpy_dtype(np.min_scalar_type(len(encoded.dictionary))),
                column.type,
            )
        )

    columns = [
        encode_column(column) if column.type in _DICTIONARY_ENCODED_TYPES else column
        for column in rows.columns
    ]
    return pa.table(columns, rows.column_names)


def _dictionary_decode(rows: pa.RecordBatch) -> pa.RecordBatch:
    columns = [
        column.dictionary_decode() if pa.types.is_dictionary(column.type) else column
        for column in rows.columns
    ]
    return pa.record_batch(columns, rows.column_names)
