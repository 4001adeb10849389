"""Arrow batches in portions of bounded text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def text_parts(batch: pa.RecordBatch, column: str = "text", most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of about ``most`` bytes of text. A longer text is a part of its own."""
    begin, size = 0, 0
    for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
        if size and size + (length or 0) > most:
            yield batch.slice(begin, row - begin)
            begin, size = row, 0
        size += length or 0
    if begin < batch.num_rows:
        yield batch.slice(begin)
