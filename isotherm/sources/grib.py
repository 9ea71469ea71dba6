"""GRIB file decoder. Requires the optional `eccodes` package on the executors."""

from collections.abc import Iterator
from typing import Any, BinaryIO

# Grid message columns mapped to their GRIB keys.
SCALAR_KEYS = {
    "short_name": "shortName",
    "level": "level",
    "data_date": "dataDate",
    "data_time": "dataTime",
    "step_range": "stepRange",
}
ARRAY_KEYS = {
    "latitudes": "latitudes",
    "longitudes": "longitudes",
    "grid_values": "values",
}

# The start and end markers of a GRIB message, and the header bytes that hold its total length,
# keyed by GRIB edition.
_OPENING, _CLOSING = b"GRIB", b"7777"
_LENGTH_BYTES = {1: slice(4, 7), 2: slice(8, 16)}

_SEARCH_BYTES = 2**16


def decode_grib(file: BinaryIO, start: int, end: int) -> Iterator[dict[str, Any]]:
    """Decode the messages that start in a byte range, for `grid_files.read_grid_messages`."""
    import eccodes

    for raw_message in iter_raw_messages(file, start, end):
        handle = eccodes.codes_new_from_message(raw_message)
        try:
            header = {
                column: eccodes.codes_get(handle, key)
                for column, key in SCALAR_KEYS.items()
                if eccodes.codes_is_defined(handle, key)
            }
            arrays = {
                column: eccodes.codes_get_array(handle, key)
                for column, key in ARRAY_KEYS.items()
            }
        finally:
            eccodes.codes_release(handle)
        yield header | arrays


def iter_raw_messages(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """Yield the raw messages that start in a byte range. Raise ValueError on a corrupt message.

    A range may begin mid-message, where the start marker can occur by chance, so invalid markers
    are skipped until a complete message is found. To compensate, each range also validates the
    first message after its end, which the next range would silently skip if it were corrupt.
    """
    offset, is_synced = start, start == 0
    while (offset := _find_next_start_marker(file, offset)) is not None:
        length = _read_validated_length(file, offset)
        if length is None and is_synced:
            raise ValueError(f"Broken GRIB message at byte {offset}")
        if offset >= end:
            return
        if length is not None:
            file.seek(offset)
            yield file.read(length)
            is_synced = True
        offset += length or 1


def _find_next_start_marker(file: BinaryIO, offset: int) -> int | None:
    while True:
        file.seek(offset)
        chunk = file.read(_SEARCH_BYTES + len(_OPENING))
        if _OPENING in chunk:
            return offset + chunk.index(_OPENING)
        if len(chunk) <= _SEARCH_BYTES:
            return None
        offset += _SEARCH_BYTES


def _read_validated_length(file: BinaryIO, offset: int) -> int | None:
    """Return the declared length of the message at `offset` if its end marker confirms it."""
    file_size = file.seek(0, 2)
    file.seek(offset)
    header = file.read(16)
    if len(header) < 16 or header[7] not in _LENGTH_BYTES:
        return None
    length = int.from_bytes(header[_LENGTH_BYTES[header[7]]], "big")
    if not len(header) <= length <= file_size - offset:
        return None
    file.seek(offset + length - len(_CLOSING))
    return length if file.read(len(_CLOSING)) == _CLOSING else None
