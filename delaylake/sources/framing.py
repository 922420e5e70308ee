"""Record boundary detection for landing files. The same rules apply regardless of file size.

A file is read in *splits*, each by one task. Every record belongs to exactly one split, so the way a
file is split does not affect its records.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

WHOLE_FILE = "whole file"
LINES = "lines"
VALUES = "values"

_JSON_NON_WHITESPACE = re.compile(r"[^ \t\r\n]")
_READ_BYTES = 2**20

# A number that ends this close to the end of the buffer may be truncated, as in '1e+'.
_LOOKAHEAD = 3


class FileSplit(NamedTuple):
    """A byte range covering a whole file, the lines that start in the range, or consecutive JSON values."""

    layout: str
    start: int
    end: int


def compute_file_splits(
    stream: BinaryIO, size: int, is_json: bool, piece_bytes: int
) -> list[FileSplit]:
    """Divide a file into splits of about ``piece_bytes``.

    Only a file holding a single JSON value needs a full scan, to find its element boundaries. A
    JSON Lines file is detected after its first value.
    """
    if is_json:
        with suppress(ValueError):
            splits: list[FileSplit] = []
            for start, end in _iter_record_spans(stream):
                if splits and end - splits[-1].start <= piece_bytes:
                    start = splits.pop().start
                splits.append(FileSplit(VALUES, start, end))
            return splits
    return [
        FileSplit(LINES, start, min(start + piece_bytes, size))
        for start in range(0, size, piece_bytes)
    ]


def read_records(stream: BinaryIO, split: FileSplit, is_json: bool) -> list[bytes]:
    """Return the raw bytes of each record in a split.

    A JSON file holding a single value is one document; otherwise each non-blank line is a document.
    Array documents produce one record per element. CSV records are the non-blank lines after the header.
    """
    if split.layout == VALUES:
        stream.seek(split.start)
        return _split_json_records(b"[%b]" % stream.read(split.end - split.start))

    data = _read_split_lines(stream, split)
    if is_json and split.layout == WHOLE_FILE:
        with suppress(ValueError):
            return _split_json_records(data)
    lines = data.replace(b"\r\n", b"\n").split(b"\n")
    if not is_json:
        return [line for line in lines[split.start == 0 :] if line.strip()]
    return [
        record for line in lines if line.strip() for record in _split_line_records(line)
    ]


def _read_split_lines(stream: BinaryIO, split: FileSplit) -> bytes:
    offset = max(split.start - 1, 0)
    stream.seek(offset)
    data = stream.read(split.end - offset)
    if split.start:
        data = data.partition(b"\n")[2]
    return data + stream.readline() if data and not data.endswith(b"\n") else data


def _split_line_records(line: bytes) -> list[bytes]:
    if line.lstrip().startswith(b"["):
        with suppress(ValueError):
            return _split_json_records(line)
    return [line]


def _split_json_records(document: bytes) -> list[bytes]:
    """Split a JSON document into records, wrapping nested arrays so they are not mistaken for documents."""
    records = (
        document[start:end] for start, end in _iter_record_spans(io.BytesIO(document))
    )
    return [
        b"[%b]" % record if record.startswith(b"[") else record for record in records
    ]


def _iter_record_spans(stream: BinaryIO) -> Iterator[tuple[int, int]]:
    """Yield each record's byte range. Raise ValueError as soon as the input is not a single strict JSON value."""
    cursor = _JsonCursor(stream)
    if not cursor.take("["):
        yield cursor.value()
    elif not cursor.take("]"):
        yield cursor.value()
        while cursor.take(","):
            yield cursor.value()
        if not cursor.take("]"):
            raise ValueError("the array is not closed")
    if cursor.peek():
        raise ValueError("more follows the first value")


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> None:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")


def _reject_non_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class _JsonCursor:
    """Scans the JSON values in a stream, buffering little more than one value at a time."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decoder = json.JSONDecoder(
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_reject_non_json_constant,
        )
        self._text, self._passed, self._at = "", 0, 0

    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or an empty string at EOF."""
        while not (match := _JSON_NON_WHITESPACE.search(self._text, self._at)):
            self._at = len(self._text)
            if not self._read_more():
                return ""
        self._at = match.start()
        return match[0]

    def take(self, character: str) -> bool:
        is_next = self.peek() == character
        self._at += is_next
        return is_next

    def value(self) -> tuple[int, int]:
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                # Tokens never span lines, so more input can only fix an error on the last buffered line.
                if "\n" in self._text[error.pos :] or not self._read_more():
                    raise
            except RecursionError as error:
                raise ValueError("too deeply nested") from error
            else:
                if end + _LOOKAHEAD <= len(self._text) or not self._read_more():
                    start, self._at = self._at, end
                    return self._passed + start, self._passed + end

    def _read_more(self) -> bool:
        if chunk := self._stream.read(max(_READ_BYTES, len(self._text) - self._at)):
            # JSON syntax is ASCII, and Latin-1 keeps character offsets equal to byte offsets.
            self._text = self._text[self._at :] + chunk.decode("latin-1")
            self._passed, self._at = self._passed + self._at, 0
        return bool(chunk)
