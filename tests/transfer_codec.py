"""A plain-Python codec for the binary transfer record, used to check the
Spark expressions byte for byte."""

from __future__ import annotations

import struct


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = raw = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("truncated varint")
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        if not b & 0x80:
            return (raw >> 1) ^ -(raw & 1), pos
        shift += 7


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _read_varint(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise ValueError("bad length")
    return buf[pos : pos + n].decode("utf-8"), pos + n


def decode_transfer(buf):
    if buf is None:
        return None
    try:
        src, pos = _read_string(buf, 0)
        dst, pos = _read_string(buf, pos)
        if len(buf) - pos != 8:
            return None
        return src, dst, struct.unpack_from("<d", buf, pos)[0]
    except (ValueError, UnicodeDecodeError):
        return None


def _varint(n: int) -> bytes:
    raw = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b, raw = raw & 0x7F, raw >> 7
        out.append(b | 0x80 if raw else b)
        if not raw:
            return bytes(out)


def encode_transfer(src: str, dst: str, amount: float) -> bytes:
    parts = [_varint(len(s.encode())) + s.encode() for s in (src, dst)]
    return b"".join(parts) + struct.pack("<d", amount)
