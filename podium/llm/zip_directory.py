"""Locate the members of a ZIP file using range reads, following the ZIP APPNOTE specification."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

from podium.errors import DataError

STORED, DEFLATED = 0, 8


class _ZipStruct(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise DataError("its ZIP directory is damaged")
        return struct.unpack_from(self.layout, data, offset)


# The signatures and layouts of the ZIP structures; "x" skips the fields that are not needed.
_EOCD = _ZipStruct(b"PK\x05\x06", "<10xHIIH")
_ZIP64_LOCATOR = _ZipStruct(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipStruct(b"PK\x06\x06", "<32xQQQ")
_CENTRAL_ENTRY = _ZipStruct(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _ZipStruct(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA = 1
_IN_ZIP64_EXTRA = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member with its data `offset`, compressed `length` and uncompressed `size`."""

    name: str
    method: int
    offset: int
    length: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raise `DataError` if it is corrupt."""
    count, length, offset = _find_central_directory(file)
    directory = _read_range(file, offset, length)
    pos = 0
    for _ in range(count):
        flags, method, compressed_size, size, *lengths, header_pos = (
            _CENTRAL_ENTRY.unpack(directory, pos)
        )
        name_pos = pos + _CENTRAL_ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise DataError(f"the member {name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        size, compressed_size, header_pos = _resolve_zip64_values(
            [size, compressed_size, header_pos], extra
        )
        # The local header repeats the name, and its extra fields may differ in length.
        local_header = _read_range(file, header_pos, _LOCAL_HEADER.size)
        data_pos = (
            header_pos + len(local_header) + sum(_LOCAL_HEADER.unpack(local_header))
        )
        yield Member(name, method, data_pos, compressed_size, size)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, length and offset of the central directory."""
    length = min(file.size(), _ZIP64_LOCATOR.size + _EOCD.size + _LONGEST_COMMENT)
    tail = _read_range(file, file.size() - length, length)
    pos = length - _EOCD.size + 1
    # A comment may contain the signature; the real EOCD record's comment ends exactly at EOF.
    while (
        pos > 0
        and (pos := tail.rfind(_EOCD.signature, 0, pos + len(_EOCD.signature) - 1)) >= 0
    ):
        *directory_info, comment_length = _EOCD.unpack(tail, pos)
        if pos + _EOCD.size + comment_length != length:
            continue
        locator_pos = pos - _ZIP64_LOCATOR.size
        if locator_pos < 0 or not tail.startswith(
            _ZIP64_LOCATOR.signature, locator_pos
        ):
            return tuple(directory_info)
        (offset,) = _ZIP64_LOCATOR.unpack(tail, locator_pos)
        return _ZIP64_EOCD.unpack(_read_range(file, offset, _ZIP64_EOCD.size))
    raise DataError("it has no ZIP end record")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Read the values that overflowed 32 bits from the ZIP64 extra field, in order."""
    num_zip64, pos = values.count(_IN_ZIP64_EXTRA), 0
    while num_zip64 and pos + 4 + 8 * num_zip64 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{num_zip64}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        pos += 4 + length
    return values


def _read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset + length > file.size():
        raise DataError("its ZIP directory points past the end")
    return file.read_at(length, offset)
