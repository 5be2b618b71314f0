"""Rearrange texts for fill-in-the-middle training, and put them back together.

A text is cut at two line borders into prefix, middle and suffix.  The cuts come from a hash of the document's
id, so that they never change.  Sentinels are inserted before the parts in one buffer, and the parts change places within it
by *block rotation*: reversing two neighbouring blocks one by one and then both together exchanges them.  The same
rotation exchanges them again, which restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.common import whole_texts

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_PARTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def exchange(data: bytearray, first: int, second: int, end: int) -> None:
    """Exchange the blocks ``first:second`` and ``second:end`` by three reversals."""
    for start, stop in ((first, second), (second, end), (first, end)):
        data[start:stop] = data[start:stop][::-1]


def line_ends(data: bytes) -> np.ndarray:
    """Where the units of a text end: lines with their line feeds, and what follows the last of them."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return ends if not data or data.endswith(b"\n") else np.append(ends, len(data))


def rearrange(text: str, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple:
    """Number of units, form, characters of prefix and middle, and the new text."""
    data = text.encode()
    ends = np.append(0, line_ends(data))
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    draws = [int(hashlib.sha256(name.encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    if not data or draws[2] % 100 >= percent or any(s in data for s in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends) - 1, "plain", None, None, text
    start, stop = sorted(int(ends[d % len(ends)]) for d in draws[:2])
    sizes = len(data[:start].decode()), len(data[start:stop].decode())
    buffer = bytearray(data)
    for place, sentinel in ((stop, SUFFIX), (start, MIDDLE), (0, PREFIX)):
        buffer[place:place] = sentinel
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    exchange(buffer, 0 if form == "spm" else start + len(PREFIX), stop + len(PREFIX) + len(MIDDLE), len(buffer))
    return len(ends) - 1, form, *sizes, buffer.decode()


def restore(output: str, form: str) -> str:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    buffer = bytearray(output.encode())
    if form == "spm":
        exchange(buffer, 0, buffer.find(PREFIX), len(buffer))
    else:
        exchange(buffer, buffer.find(SUFFIX), buffer.find(MIDDLE), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        place = buffer.find(sentinel)
        del buffer[place:place + len(sentinel)]
    return buffer.decode()


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``.  Texts stay plain when they
    are null (read as empty), empty or hold a sentinel themselves, and so do all but ``percent`` of the others.  Rows without
    ``doc_id`` share one draw, repeated rows give equal results.  Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                made = [rearrange(text.as_py(), doc_id.as_py(), seed, percent, spm_percent)
                        for doc_id, text in zip(rows.column("doc_id"), rows.column("text"))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *[pa.array(c, t) for c, t in zip(zip(*made), types)]],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return whole_texts(docs).mapInArrow(run, _PARTS)


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Add ``restored``, rebuilt from ``output`` and ``form`` alone, to the result of :func:`fill_in_middle`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = [restore(output.as_py(), form.as_py()) for output, form in zip(rows.column("output"), rows.column("form"))]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "restored"])

    return rearranged.mapInArrow(run, _PARTS + ", restored string")
