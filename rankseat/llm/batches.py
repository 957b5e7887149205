"""Rebatch a task's Arrow data so that memory use depends on a byte budget, not the input size."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankseat.llm.ragged import lengths_to_offsets, run_offsets

_WORD_START = re.compile(rb" [a-z]")


def estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's ``text`` size in bytes, plus a fixed overhead so empty texts count too."""
    return pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``budget`` bytes of ``text``, exceeding the budget by at most one row.

    Batch boundaries depend only on the rows, not on how the input was batched.
    """
    pending, remaining_bytes = [], budget
    for batch in batches:
        offsets = lengths_to_offsets(estimate_row_bytes(batch))
        start = 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, remaining_bytes, start = [], budget, stop
        if start < len(batch):
            pending.append(pa.concat_batches([batch[start:]]))
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def apply_in_slices(
    func: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    texts: pa.Array,
    budget: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``func`` to ``texts`` in slices of about ``budget`` bytes and return one ragged array.

    Long texts are split into parts. Every part after the first starts with a space and a letter.
    """
    data, offsets = strings_to_bytes(texts)
    if len(data) <= 2 * budget:
        return func(texts)
    matches = (
        _WORD_START.search(data, i, i + budget)
        for i in range(budget, len(data), budget)
    )
    split_points = np.array([match.start() for match in matches if match], np.int64)
    parts = bytes_to_strings(data, np.sort(np.append(offsets, split_points)))
    slices = rebatch_by_text_bytes([pa.record_batch({"text": parts})], budget)
    values, part_offsets = zip(*(func(batch["text"]) for batch in slices))
    part_offsets = lengths_to_offsets(np.concatenate(list(map(np.diff, part_offsets))))
    first_part_indices = np.arange(len(offsets)) + np.searchsorted(
        split_points, offsets
    )
    return np.concatenate(values, axis=-1), part_offsets[first_part_indices]


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield an iterator of batches for each run of consecutive rows with equal, non-null ``keys``.

    ``applyInArrow`` would do the same, but it makes one call from the JVM per group, and that
    overhead dominates the runtime for small groups.
    """

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            for start, stop in pairwise(run_offsets(*key_columns)):
                yield tuple(column[start] for column in key_columns), batch[start:stop]

    for _, group in groupby(iter_runs(), itemgetter(0)):
        yield map(itemgetter(1), group)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of ``strings_to_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def strings_to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null strings and their offsets."""
    concatenated = str(strings_to_bytes(strings)[0].data, "utf-8")
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow array with one binary value per sequence."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
