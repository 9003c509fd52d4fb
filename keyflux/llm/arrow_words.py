"""Words of Arrow text columns as integer codes, for steps that run inside Spark's Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def worker_cache(name: str) -> dict:
    """A dict that lives as long as this Python worker, so that later tasks find what earlier ones stored."""
    return sys.__dict__.setdefault("_keyflux_llm", {}).setdefault(name, {})


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``max_bytes``; a longer text comes alone.

    Null texts become empty ones. The column's place in the batch stays the same.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        texts = batch.column(at).fill_null("")
        batch = batch.set_column(at, column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_codes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """The words ``[^\\x20\\x09-\\x0D]+`` of each text, A-Z lower-cased if ``lower``.

    Returns the number of words per text, one code per word, and the distinct words that the codes index.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    if "" in words:  # white space at either end of a text leaves an empty string
        real = codes != words.index("")
        ends = np.cumsum(counts)
        kept = np.concatenate(([0], np.cumsum(real)))
        counts, codes = kept[ends] - kept[ends - counts], codes[real]
    return counts, codes, words


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every (start, length) pair, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
