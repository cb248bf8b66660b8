"""Avro decoding for Spark installations without the spark-avro package.

Decoding is vectorized: each field is read for the whole batch using an array of per-record offsets.
Only the types the feed uses are supported: records, enums, nullable unions and primitives.
"""

from __future__ import annotations

import sys
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def from_avro(data: Column, schema: dict) -> Column:
    """Decode a binary column using an Avro record schema. Truncated or malformed records become null."""

    def decode(values: pa.Array) -> pa.Array:
        cursor = _Cursor(values)
        decoded = cursor.read(schema, np.ones(len(values), dtype=bool))
        return pa.StructArray.from_arrays(
            decoded.flatten(), fields=list(decoded.type), mask=pa.array(~cursor.ok)
        )

    result_type = from_arrow_type(decode(pa.array([], pa.binary())).type)
    return arrow_udf(decode, result_type)(data)


class _Cursor:
    """Read offsets for a batch of records. Each read consumes one value per record selected by the `active` mask."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        # Pad the buffer so that vectorized reads stay in bounds for fully consumed records.
        self.bytes = np.concatenate(
            [np.frombuffer(data_buffer or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = np.ones(len(values), dtype=bool)

    def read(self, schema: Any, active: np.ndarray) -> pa.Array:
        if isinstance(schema, list):
            (value_type,) = (branch for branch in schema if branch != "null")
            branch_index = self._index(active, len(schema))
            return self.read(
                value_type, active & (branch_index == schema.index(value_type))
            )
        avro_type = schema if isinstance(schema, str) else schema["type"]
        if avro_type == "record":
            names = [field["name"] for field in schema["fields"]]
            columns = [self.read(field["type"], active) for field in schema["fields"]]
            return pa.StructArray.from_arrays(columns, names, mask=pa.array(~active))
        if avro_type == "enum":
            return pa.array(schema["symbols"]).take(
                pa.array(self._index(active, len(schema["symbols"])), mask=~active)
            )
        if avro_type == "long":
            return pa.array(self._long(active), mask=~active)
        if avro_type == "int":
            value = self._long(active)
            self._require(active, value == value.astype(np.int32))
            return pa.array(value.astype(np.int32), mask=~active)
        if avro_type == "double":
            raw_bytes = self.bytes[self._advance(active, 8)[:, None] + np.arange(8)]
            return pa.array(raw_bytes.view("<f8").ravel(), mask=~active)
        if avro_type == "boolean":
            return pa.array(self.bytes[self._advance(active, 1)] != 0, mask=~active)
        if avro_type == "bytes":
            return self._binary(active)
        if avro_type == "string":
            return _as_text(self._binary(active))
        raise ValueError(f"Unsupported Avro type: {avro_type}")

    def _require(self, active: np.ndarray, condition: np.ndarray) -> None:
        self.ok &= condition | ~active

    def _advance(self, active: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Advance the active records by `size` bytes and return the previous offsets."""
        start = self.at
        self._require(active, (size >= 0) & (size <= self.end - start))
        self.at = start + np.where(active & self.ok, size, 0)
        return start

    def _long(self, active: np.ndarray) -> np.ndarray:
        """Read a zigzag-encoded varint of up to ten bytes."""
        value = np.zeros(len(active), np.uint64)
        for shift in range(0, 70, 7):
            byte = self.bytes[self._advance(active, 1)]
            active = active & self.ok
            value |= np.where(active, byte & 0x7F, 0).astype(np.uint64) << np.uint64(
                shift
            )
            active = active & (byte >= 0x80)
            if not active.any():
                break
        self.ok &= ~active
        return (value >> np.uint64(1)).astype(np.int64) ^ -(
            value & np.uint64(1)
        ).astype(np.int64)

    def _index(self, active: np.ndarray, num_choices: int) -> np.ndarray:
        index = self._long(active)
        self._require(active, (index >= 0) & (index < num_choices))
        return np.where(self.ok, index, 0)

    def _binary(self, active: np.ndarray) -> pa.Array:
        start = self._advance(active, self._long(active))
        # Split the buffer at each value's start and end offsets; the even-indexed slices are the values.
        offsets = np.append(np.column_stack([start, self.at]).ravel(), len(self.bytes))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.bytes)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return slices.take(pa.array(np.arange(len(active)) * 2, mask=~active)).cast(
            pa.binary()
        )


def _as_text(values: pa.Array) -> pa.Array:
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        decoded = [
            None if value is None else value.decode(errors="replace")
            for value in values.to_pylist()
        ]
        return pa.array(decoded, pa.string())
