"""Reading texts inside Spark tasks in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

BLOCK_CHARS = 1 << 20


def text_blocks(batches: Iterator[pa.RecordBatch], chars: int = BLOCK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and whole texts (null: empty) of (id, text) batches, about ``chars`` characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(key)
            texts.append(text.as_py() or "")
            size += len(texts[-1]) + 50
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts
