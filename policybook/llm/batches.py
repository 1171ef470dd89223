"""Small helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def rows(batch: pa.RecordBatch, most_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into slices of about ``most_bytes``, a row at least.

    An Arrow batch is bounded by rows, so long texts make it large. Slices
    bound what an operator holds as Python objects at one time; no row is cut.
    """
    step = max(1, min(batch.num_rows, batch.num_rows * most_bytes // max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that follow each other with equal values in the first column, as one table each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip(np.r_[0, cuts], np.r_[cuts, len(keys)]):
            if end > start:
                if held and held[-1].column(0)[0].as_py() != keys[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
