"""Token files: ids stored in the fewest bits that hold the vocabulary, with random access.

A token file is a Parquet table of blocks.  A block holds the ids of consecutive documents, each
packed into ``bits`` bits of little-endian 64-bit words, with the documents' ids and where each of
them ends.  ``part`` and ``block`` give the order of the blocks; ``first`` counts the ids before a
block in its part.  :func:`pack_ids` and :func:`unpack_ids` work on whole blocks with numpy, and
:func:`unpack_ids` also reads any stretch of a block without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import range_bounds, range_number, shuffle_partitions, whole_texts
from tessera.llm.word_encoder import word_encoder

_BLOCKS = "part int, block int, first long, n_ids long, bits int, doc_ids array<long>, ends array<long>, ids binary"
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
BLOCK_IDS = 1 << 20


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits (1 to 32)."""
    # 64 ids fill exactly `bits` words; each of the 64 places in that pattern is one vector step.
    groups = -(-len(ids) // 64)
    lanes = np.zeros((groups * 64), dtype=np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(groups, 64)
    words = np.zeros((groups, bits + 1), dtype=np.uint64)
    for place in range(64):
        word, shift = divmod(place * bits, 64)
        words[:, word] |= lanes[:, place] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, place] >> np.uint64(64 - shift)
    return words[:, :bits].astype("<u8").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` up to ``stop`` of a packed block."""
    first, last = start // 64, -(-stop // 64)
    words = np.frombuffer(packed, dtype="<u8", count=(last - first) * bits, offset=first * bits * 8)
    words = words.reshape(-1, bits)
    lanes = np.empty((len(words), 64), dtype=np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for place in range(64):
        word, shift = divmod(place * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        lanes[:, place] = value & mask
    return lanes.reshape(-1)[start - first * 64:stop - first * 64]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, vocabulary: int, end_id: int = 1) -> None:
    """Encode ``docs`` and write token files in ascending ``doc_id`` order.

    Every document ends with ``end_id``, so a null or empty text is that id alone.  A null ``doc_id``
    comes first; rows with equal ``doc_id`` are ordered by their text.
    """
    bits = max(1, int(vocabulary - 1).bit_length())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        held: list[tuple[int | None, bytes]] = []
        size, number, first, part = 0, 0, 0, None

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), dtype="<u4")
            ends = np.cumsum([len(x) // 4 for _, x in held])
            values = (part, number, first, len(ids), bits, [d for d, _ in held], ends.tolist(), pack_ids(ids, bits))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(),
                     pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              ["part", "block", "first", "n_ids", "bits", "doc_ids", "ends", "ids"])

        for batch in batches:
            parts, doc_ids = batch.column("part").to_pylist(), batch.column("doc_id").to_pylist()
            for own, doc_id, text in zip(parts, doc_ids, batch.column("text")):
                if held and (own != part or size >= BLOCK_IDS):
                    yield block()
                    number, first, held, size = number + 1, first + size, [], 0
                if own != part:
                    part, number, first = own, 0, 0
                held.append((doc_id, encoder.encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
        if held:
            yield block()

    texts = whole_texts(docs)
    partitions = shuffle_partitions(docs.sparkSession)
    bounds = range_bounds(texts, "doc_id", partitions)
    (texts.withColumn("part", range_number("doc_id", bounds))
     .repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "doc_id", "text")
     .mapInArrow(blocks, _BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: where its ids start in the whole corpus, their number and CRC-32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n_ids, bits, doc_ids, ends, packed = (batch.column(c)[row] for c in (
                    "start", "n_ids", "bits", "doc_ids", "ends", "ids"))
                ids = unpack_ids(packed.as_buffer(), bits.as_py(), 0, n_ids.as_py()).astype("<u4", copy=False)
                stops = ends.values.to_numpy()
                starts = np.concatenate([[0], stops[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(starts + start.as_py()), pa.array(stops - starts),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    stored_blocks = spark.read.schema(_BLOCKS).parquet(path)
    # One row per part: the window and the join stay as small as the number of partitions.
    parts = stored_blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (stored_blocks.join(F.broadcast(before), "part")
            .select((F.col("first") + F.col("before")).alias("start"), "n_ids", "bits", "doc_ids", "ends", "ids")
            .mapInArrow(documents, _DOCUMENTS))
