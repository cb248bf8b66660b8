"""A simple record-by-record Avro encoder and decoder, with a random test data generator."""

from __future__ import annotations

import struct
from io import BytesIO
from random import Random

WIRE_FORMAT_HEADER = b"\0\0\0\0\7"


def encode(schema, value) -> bytes:
    avro_type = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(avro_type, list):
        return b"\0" if value is None else b"\2" + encode(avro_type[1], value)
    if avro_type == "record":
        return b"".join(
            encode(field["type"], value[field["name"]]) for field in schema["fields"]
        )
    if avro_type == "enum":
        return encode("int", schema["symbols"].index(value))
    if avro_type in ("string", "bytes"):
        content = value.encode() if avro_type == "string" else value
        return encode("long", len(content)) + content
    if avro_type in ("double", "boolean"):
        return struct.pack("<d" if avro_type == "double" else "?", value)
    zigzag = (value << 1) ^ (value >> 63)
    varint_bytes = []
    while zigzag > 0x7F:
        zigzag, low_bits = divmod(zigzag, 0x80)
        varint_bytes.append(low_bits | 0x80)
    return bytes([*varint_bytes, zigzag])


def decode(schema, stream: BytesIO):
    """Decode one value. Raises LookupError if the input is truncated or malformed."""

    def read_bytes(size: int) -> bytes:
        if size < 0 or size > len(stream.getbuffer()) - stream.tell():
            raise LookupError(size)
        return stream.read(size)

    avro_type = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(avro_type, list):
        return decode(dict(enumerate(avro_type))[decode("int", stream)], stream)
    if avro_type == "record":
        return {
            field["name"]: decode(field["type"], stream) for field in schema["fields"]
        }
    if avro_type == "enum":
        return dict(enumerate(schema["symbols"]))[decode("int", stream)]
    if avro_type in ("string", "bytes"):
        content = read_bytes(decode("long", stream))
        return content.decode(errors="replace") if avro_type == "string" else content
    if avro_type in ("double", "boolean"):
        return (
            struct.unpack("<d", read_bytes(8))[0]
            if avro_type == "double"
            else read_bytes(1) != b"\0"
        )
    if avro_type == "null":
        return None
    varint_bytes = read_bytes(1)
    while varint_bytes[-1] & 0x80:
        varint_bytes += read_bytes(1)
    zigzag = sum((byte & 0x7F) << (7 * i) for i, byte in enumerate(varint_bytes))
    if avro_type == "int" and zigzag >= 2**32:
        raise LookupError(zigzag)
    return (zigzag >> 1) ^ -(zigzag & 1)


def try_decode(schema, content: bytes) -> dict | None:
    try:
        return decode(schema, BytesIO(content))
    except LookupError:
        return None


def generate_random_value(schema, rng: Random):
    avro_type = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(avro_type, list):
        return rng.choice([None, generate_random_value(avro_type[1], rng)])
    if avro_type == "record":
        return {
            field["name"]: generate_random_value(field["type"], rng)
            for field in schema["fields"]
        }
    samples_by_type = {
        "string": ["", "plain", "é هدف 🟥", "long" * 100],
        "bytes": [b"", b"\0\xff"],
        "int": [0, -1, 64, 2**31 - 1, -(2**31)],
        "long": [0, 1_736_000_000_123, 2**63 - 1, -(2**63)],
        "double": [0.0, -1.5, 1e300],
        "boolean": [True, False],
    }
    return rng.choice(
        schema["symbols"] if avro_type == "enum" else samples_by_type[avro_type]
    )
