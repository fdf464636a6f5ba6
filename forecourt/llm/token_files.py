"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their frequency rank in the corpus, so the 256 most common take one byte.
The output folder contains:

``ranks.u32``
    The mapping from rank to token id.
``tokens/*.svb``
    Blocks of whole documents. File names, blocks and documents are all ordered by ``doc_id``.
``index/``
    One Parquet row per block: ``file``, ``offset``, ``size``, ``n_tokens`` and ``start``, the
    block's global token offset. The index is written last and references only files from
    successful tasks, so orphan files left by a lost executor are never read.

Blocks are little-endian. The header holds the magic bytes ``SVB1``, the CRC-32 of the body (4
bytes) and the document count (8 bytes). The body holds the document ids (8 bytes each), token
counts (4 bytes each) and null flags (1 byte each), followed by the ``stream_vbyte`` control bytes
and data bytes of the ranks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import arrays, stream_vbyte
from forecourt.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    document_key,
    sanitized_text,
)
from forecourt.llm.runtime import map_batches, stored, make_text_udf, text_slices
from forecourt.llm.tokens import Vocabulary
from forecourt.operators.running import running_sum, with_running_totals
from forecourt.sources.files import HadoopFileSystem, escape_glob

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sIQ")
_BLOCK_INDEX_SCHEMA = (
    "position long, file string, offset long, size long, n_tokens long"
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to a new folder.

    Executors access the folder through PyArrow, so it may be on a shared mount, HDFS or an object
    store. Every row is written, including duplicates. A null or empty text is written as just
    ``end_id``, and a very long text gets its own block. Null document ids sort last, and ties are
    broken by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, folder)
    folder = fs.qualify(folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    vocabulary = Vocabulary.load(spark, tokenizer_path, end_id)
    encode_udf = make_text_udf(spark, vocabulary.encode, "binary")
    encoded_docs = stored(
        docs.select(document_id(), *document_key(), sanitized_text().alias("text"))
        .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
        .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
        .select("doc_id", encode_udf("text").alias("ids"))
        .withColumn("position", F.monotonically_increasing_id())
    )
    rank_to_id = np.argsort(
        -vocabulary.count(encoded_docs, lambda ids, _: ids), kind="stable"
    )
    fs.create(f"{folder}/ranks.u32", rank_to_id.astype("<u4").tobytes())

    blocks = stored(
        map_batches(
            encoded_docs, partial(_write_files, folder, vocabulary), _BLOCK_INDEX_SCHEMA
        )
    )
    index, _ = with_running_totals(blocks, ["position"], start=running_sum("n_tokens"))
    index.drop("position").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` is a binary column of little-endian
    unsigned 32-bit integers. A corrupt block raises an error.
    """
    folder = HadoopFileSystem(spark, folder).qualify(folder)
    index = spark.read.parquet(escape_glob(f"{folder}/index"))
    total_bytes = index.agg(F.sum("size")).first()[0] or 0
    n_partitions = max(spark.sparkContext.defaultParallelism, total_bytes // 2**27)
    return map_batches(
        index.repartitionByRange(n_partitions, "start"),
        partial(_read_blocks, folder),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        lengths.astype("<u4"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        *stream_vbyte.encode(ranks),
    )
    body = b"".join(section.tobytes() for section in sections)
    return _HEADER.pack(_MAGIC, zlib.crc32(body), len(doc_ids)) + body


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode a block into document ids, per-document token counts and token ranks."""
    magic, checksum, n_docs = _HEADER.unpack_from(block)
    body = np.frombuffer(block, np.uint8, offset=_HEADER.size)
    if magic != _MAGIC or checksum != zlib.crc32(body):
        raise ValueError("a block of tokens is damaged")
    doc_ids, lengths, is_null, encoded_ranks = np.split(
        body, [8 * n_docs, 12 * n_docs, 13 * n_docs]
    )
    lengths = lengths.view("<u4").astype(np.int64)
    n_tokens = int(lengths.sum())
    ranks = stream_vbyte.decode(
        *np.split(encoded_ranks, [stream_vbyte.control_size(n_tokens)]), n_tokens
    )
    return pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)), lengths, ranks


def _open_token_folder(folder: str) -> tuple[FileSystem, str, np.ndarray]:
    """Return the folder's filesystem, its path on that filesystem and the rank-to-id mapping."""
    fs, path = FileSystem.from_uri(quote(folder, safe=":/@"))
    with fs.open_input_stream(f"{path}/ranks.u32") as ranks_file:
        return fs, path, np.frombuffer(ranks_file.read(), "<u4")


def _iter_document_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield document blocks, each keyed by the start of its run of consecutive positions."""
    run_position = next_position = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        run_starts = np.flatnonzero(
            arrays.run_start_mask(positions - np.arange(len(batch)))
        )
        for start, end in zip(run_starts, [*run_starts[1:], len(batch)]):
            run_position = (
                run_position
                if positions[start] == next_position
                else int(positions[start])
            )
            next_position = positions[end - 1] + 1
            run = batch[start:end]
            yield from (
                (run_position, run[row_slice]) for row_slice in text_slices(run["ids"])
            )


def _write_files(
    folder: str, vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path, rank_to_id = _open_token_folder(folder)
    id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
    fs.create_dir(f"{path}/tokens")
    for run_position, blocks in groupby(_iter_document_blocks(batches), itemgetter(0)):
        file_name = f"tokens/{run_position:016x}-{uuid4().hex[:12]}.svb"
        index_entries = []
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            for _, docs in blocks:
                ids, offsets = vocabulary.unpack(docs["ids"])
                block = pack_block(
                    docs["doc_id"], np.diff(offsets), id_to_rank.take(ids)
                )
                location = {
                    "position": docs["position"][0].as_py(),
                    "file": file_name,
                    "offset": file.tell(),
                }
                index_entries.append(
                    location | {"size": file.write(block), "n_tokens": len(ids)}
                )
        yield pa.RecordBatch.from_pylist(index_entries)


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path, rank_to_id = _open_token_folder(folder)
    for batch in batches:
        for entry in batch.to_pylist():
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                doc_ids, lengths, ranks = unpack_block(
                    file.read_at(entry["size"], entry["offset"])
                )
            offsets = arrays.lengths_to_offsets(lengths)
            ids = arrays.binary_column(rank_to_id.take(ranks), offsets)
            columns = [doc_ids, entry["start"] + offsets[:-1], lengths, ids]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
