"""Slices of bounded size for array steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of the array code takes at once; a longer text is a step of its own.
SLICE_BYTES = 1 << 20

#: The characters that separate words, for Java's regular expressions.
SPACE = r"\x20\x09-\x0D"


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of consecutive texts of about ``SLICE_BYTES``, each with the index of its first text."""
    if len(texts) == 0:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()))
    part = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    firsts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])).tolist()
    for first, end in zip(firsts, [*firsts[1:], len(texts)], strict=True):
        yield first, texts.slice(first, end - first)
