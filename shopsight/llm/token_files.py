"""Token ids of a corpus as Parquet files for selective reading.

Every file holds one range of ``doc_id`` in ascending order, and files follow each
other in that order.  A row has the document's ids as a list column beside small
metadata columns.  The list is dictionary-encoded: a vocabulary of 50,000 ids needs
two bytes an id.  Row groups are small and pages carry indexes, so a reader that
asks for metadata, or for a few documents, skips the ids of all others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.arrow import slices
from shopsight.llm.words import IDS, encoder, tokenizer_text

#: Bytes of text encoded at once; encoding takes many times that in memory.
SLICE = 1 << 20
SCHEMA = "doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, tokens array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2,
                      row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode ``text`` of every document, append ``end_id`` and write the ids under ``path``.

    A null text is an empty one, which leaves the end id alone.  Rows with equal
    ``doc_id`` are ordered by text, those without one come first.  Columns other than
    ``doc_id`` and ``text`` are not stored.  ``path`` must not exist.
    """
    tokenizer = tokenizer_text(tokenizer_file)
    end = np.array([end_id], IDS).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for part in slices(batches, "text", SLICE):
            ids = [x + end for x in encoder(tokenizer).encode(part.column("text").to_pylist())]
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(lengths)
            tokens = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(ids), shard, np.int32)), pa.array(start + ends - lengths), pa.array(lengths), tokens],
                ["doc_id", "shard", "start_in_shard", "n_tokens", "tokens"])
            start += int(ends[-1])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, SCHEMA)
     .write.option("compression", "zstd").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``, the number of ids of all documents before each.

    ``start`` comes from the metadata columns alone, so leaving ``tokens`` out of a
    selection leaves the ids unread.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("ids")).select("shard", before.alias("before"))
    return rows.join(F.broadcast(shards), "shard").select(  # one row a file
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "tokens")


def checksums(rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("tokens")
            raw = memoryview(ids.values.to_numpy().astype(IDS, copy=False)).cast("B")
            cuts = (4 * ids.offsets.to_numpy().astype(np.int64)).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
