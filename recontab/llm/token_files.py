"""Token ids of a corpus in compact binary files.

Ids are replaced by their frequency rank, so that common tokens take one byte.
A file holds, after a short header, the documents' ids and token counts, then
control bytes, then data bytes.  Each control byte gives the widths of four
ranks (two bits each, 1 to 4 bytes), and the data bytes hold the ranks without
gaps.  Decoding looks up each control byte in a table of byte masks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recontab.llm.files import write_file
from recontab.llm.storage import stored, table
from recontab.llm.tokens import default_tokenizer, map_token_ids
from recontab.plans.store import new_store_root

HEADER = struct.Struct("<4sIQQ")  # magic, documents, ids, data bytes
MAGIC = b"RTOK"
FILE_IDS = 4_000_000  # a file is closed once it has this many ids
RANKS = "ranks"

_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
MASKS = np.arange(4) < _WIDTHS[:, :, None]  # control byte -> rank -> which of its four bytes are stored


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit ranks."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    padded[:len(ranks)] = ranks
    widths = (padded >= 1 << 8).view(np.uint8) + (padded >= 1 << 16) + (padded >= 1 << 24)
    control = (widths.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    kept = MASKS[control].reshape(-1, 4)[:len(ranks)]
    return control.tobytes(), padded[:len(ranks)].view(np.uint8).reshape(-1, 4)[kept].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ranks that ``encode_ranks`` wrote."""
    out = np.zeros((n, 4), np.uint8)
    out[MASKS[np.frombuffer(control, np.uint8)].reshape(-1, 4)[:n]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def pack_file(doc_ids: list[int | None], counts: list[int], ranks: np.ndarray) -> bytes:
    control, data = encode_ranks(ranks)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    ids = np.array([d or 0 for d in doc_ids], "<i8")
    return b"".join((HEADER.pack(MAGIC, len(ids), len(ranks), len(data)), known.tobytes(), ids.tobytes(),
                     np.array(counts, "<u8").tobytes(), control, data))


def unpack_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Document ids, token counts and ranks of a whole file."""
    magic, documents, n, size = HEADER.unpack_from(content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    view, at = memoryview(content), HEADER.size
    parts = []
    for length in (documents, 8 * documents, 8 * documents, -(-n // 4), size):
        parts.append(view[at:at + length])
        at += length
    ids = np.frombuffer(parts[1], "<i8").tolist()
    doc_ids = [d if known else None for d, known in zip(ids, bytes(parts[0]))]
    return doc_ids, np.frombuffer(parts[2], "<u8").astype(np.int64), decode_ranks(parts[3], parts[4], n)


def tokenize(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids) of (doc_id, text), with ids as unsigned 16-bit integers
    where all fit, else 32-bit ones after an odd byte."""

    def narrow(ids: bytes) -> bytes:
        wide = np.frombuffer(ids, "<u4")
        return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\0" + ids

    def make(rows):
        rows = [(d, narrow(ids)) for d, ids in rows]
        return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                pa.array([r[1] for r in rows], pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        map_token_ids(tokenizer or default_tokenizer(), make), "doc_id long, ids binary")


def _ids(stored_ids: bytes) -> np.ndarray:
    return np.frombuffer(stored_ids, "<u4", offset=1) if len(stored_ids) % 2 else np.frombuffer(stored_ids, "<u2")


def ids_by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids that occur, most frequent first.  Its size is bounded by the
    vocabulary.  Each task counts its own ids before the shuffle."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(_ids(ids.as_py()), minlength=len(total))
                found[:len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    counts = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = sorted((-r["n"], r["id"]) for r in counts.collect())
    return np.array([i for _, i in rows], "<u4")


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` (doc_id, text) to ``folder`` in
    ascending order of doc_id and return one row per file: file, part, k and n_ids.

    A null text has the end id alone; null doc_ids come first; equal doc_ids are
    ordered by their ids.  Other columns are not read.  An empty table gives no file but
    the rank table."""
    tokens = stored(tokenize(documents, tokenizer), "token-ids")
    by_rank = ids_by_frequency(tokens)
    write_file(f"{folder}/data", "_begun", b"")  # makes the folder, also for an empty table
    write_file(f"{folder}/{RANKS}", RANKS, by_rank.tobytes())
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, "<u4")
    rank_of[by_rank] = np.arange(len(by_rank))

    def write(batches):
        part, rows, held = TaskContext.get().partitionId(), [], []

        def close():
            name = f"part-{part:06d}-{len(rows):06d}.tokens"
            counts = [len(ids) for _, ids in held]
            ranks = rank_of[np.concatenate([ids for _, ids in held])]
            write_file(f"{folder}/data", name, pack_file([d for d, _ in held], counts, ranks))
            rows.append((name, part, len(rows), len(ranks)))
            held.clear()

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((doc_id, _ids(ids.as_py())))
                size += len(held[-1][1])
                if size >= FILE_IDS:
                    close()
                    size = 0
        if held:
            close()
        columns = list(zip(*rows)) or [()] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int32(), pa.int32(), pa.int64()))], ["file", "part", "k", "n_ids"])

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return stored(ordered.mapInArrow(write, "file string, part int, k int, n_ids long"), "token-file-list")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: file, doc_id, at (ids before it in
    the file) and ids as little-endian unsigned 32-bit integers."""
    ranks = spark.read.format("binaryFile").load(f"{folder}/{RANKS}").first()  # an empty file is no row
    by_rank = np.frombuffer(ranks["content"] if ranks else b"", "<u4")

    def read(batches):
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids, counts, ranks = unpack_file(content.as_py())
                ids = by_rank[ranks]
                ends = np.cumsum(counts)
                for k in range(0, len(doc_ids), 1000):
                    spans = list(zip(ends[k:k + 1000] - counts[k:k + 1000], ends[k:k + 1000]))
                    yield pa.record_batch([
                        pa.array([file] * len(spans), pa.string()), pa.array(doc_ids[k:k + 1000], pa.int64()),
                        pa.array([a for a, _ in spans], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in spans], pa.binary())],
                        ["file", "doc_id", "at", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(f"{folder}/data")
    return files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        read, "file string, doc_id long, at long, ids binary")


def document_positions(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token files, read them back, and give each
    document's position, length and checksum in the whole stream of ids."""
    folder = new_store_root(spark, "token-files")
    files = write_token_files(table(spark, base, "documents", "doc_id", "text"), folder)
    before = files.select(
        "file", (F.sum("n_ids").over(Window.orderBy("part", "k")) - F.col("n_ids")).alias("before"))
    spans = read_token_files(spark, folder).select(
        "file", "doc_id", "at", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return spans.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), F.col("n_tokens").cast("long"), "ids_crc32")
