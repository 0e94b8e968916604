"""Write flat token files and count tokens per document by scanning for the separator.

A token file contains only little-endian token ids, with an end-of-document id after each document. It
has no index. Tasks read it in blocks of any size and find each block's separators with one vectorized
comparison. A prefix scan over the block summaries then gives each block the number of preceding documents
and the end offset of the last one, which resolves documents that span block boundaries.

Tasks open the files through `pyarrow.fs`, so the files must be on a shared file system that it supports.
"""

import base64
import os
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.llm.arrays import iter_block_slices
from tillhouse.llm.corpus import select_exact_columns, materialize_and_cleanup

SCAN_BLOCK_BYTES = 16 * 2**20
FILE_BYTES = 2**30

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN overflows the regex engine's stack at about a million spaces, so runs over this limit are split.
_MAX_WHITESPACE_RUN = 100_000


class Vocabulary(NamedTuple):
    """Byte-level BPE ranks. The document separator is the id after the highest rank, so no text encodes to it."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @property
    def separator(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def token_bytes(self) -> int:
        return 2 if self.separator < 2**16 else 4


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a `.tiktoken` rank file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    token_bytes: int = 2,
    block_bytes: int = SCAN_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document in the folder's files: `file`, `ordinal`, `start`, `n_tokens` and `terminated`.

    `ordinal` is the document index and `start` the token offset, both zero-based per file; `n_tokens` excludes
    the separator. Consecutive separators produce an empty document. Tokens after a file's last separator form
    an unterminated document. A trailing partial token is ignored, as are empty and hidden files.
    """
    block_tokens = max(block_bytes // token_bytes, 1)
    listing = (
        spark.read.format("binaryFile")
        .load(folder)
        .filter(F.col("length") >= token_bytes)
    )
    files = listing.select(
        F.col("path").alias("file"), F.expr(f"length DIV {token_bytes}").alias("length")
    )
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_tokens))
    )
    # Block metadata rows are tiny, so Spark can't infer the scan's parallelism from their size.
    num_partitions = spark.sparkContext.defaultParallelism + Folder(
        spark, folder
    ).size() // (8 * SCAN_BLOCK_BYTES)
    scan = partial(
        _scan_blocks,
        separator=separator,
        token_bytes=token_bytes,
        block_tokens=block_tokens,
    )
    scanned_blocks = materialize_and_cleanup(
        files.withColumn("first", block_starts)
        .repartition(num_partitions)
        .mapInArrow(scan, "file string, length long, first long, ends array<long>")
        .withColumns({"documents": F.size("ends"), "last_end": F.array_max("ends")})
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = scanned_blocks.select(
        "file",
        "first",
        F.zeroifnull(F.sum("documents").over(preceding_window)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.col("documents")
    )
    bounds = F.posexplode(
        F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("own"))
    )
    return (
        scanned_blocks.join(block_offsets, ["file", "first"])
        .select("file", "length", "documents_before", bounds.alias("nth", "end"))
        .select(
            "file",
            (F.col("documents_before") + F.col("nth")).alias("ordinal"),
            (F.col("end.previous") + 1).alias("start"),
            (F.col("end.own") - F.col("end.previous") - 1).alias("n_tokens"),
            (F.col("end.own") < F.col("length")).alias("terminated"),
        )
    )


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Tokenize all rows into flat files in a new or empty folder. Return each row's `doc_id`, `file` and `ordinal`.

    Null text becomes an empty document; ids are only passed through. Tasks write hidden temporary files, and
    only those from attempts that Spark accepted are renamed, so failed or retried tasks create no duplicates.
    """
    target = Folder(docs.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = _resolve_filesystem(target.uri)
    file_system.create_dir(path)
    write = partial(
        _write_partition,
        folder=target.uri,
        vocabulary=vocabulary,
        file_bytes=file_bytes,
    )
    rows = select_exact_columns(docs, "doc_id", "text").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    manifest = materialize_and_cleanup(
        rows.mapInArrow(write, "doc_id long, file string, ordinal long, draft string")
    )
    manifest.select("draft", "file").distinct().foreach(lambda uris: _publish(*uris))
    return manifest.drop("draft")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _scan_blocks(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    token_bytes: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Add an `ends` column with the token offsets at which documents end in each block."""
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            start = block["first"]
            end = min(block["first"] + block_tokens, block["length"])
            file_system, path = _resolve_filesystem(block["file"])
            with file_system.open_input_file(path) as file:
                data = file.read_at((end - start) * token_bytes, start * token_bytes)
            tokens = np.frombuffer(data, f"<u{token_bytes}")
            ends = start + np.flatnonzero(tokens == separator)
            if end == block["length"] and tokens[-1] != separator:
                ends = np.append(ends, end)
            yield batch.slice(row_index, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoded_blocks = _encode_batches(batches, vocabulary)
    for file_index, first_block in enumerate(encoded_blocks):
        final_uri = (
            f"{folder}/tokens-{TaskContext.get().partitionId():06}-{file_index:04}.bin"
        )
        temp_uri = f"{folder}/_draft-{uuid4().hex}"
        doc_count = 0
        file_system, path = _resolve_filesystem(temp_uri)
        with file_system.open_output_stream(path) as file:
            for doc_ids, tokens in chain([first_block], encoded_blocks):
                file.write(tokens)
                num_rows = len(doc_ids)
                columns = [
                    doc_ids,
                    pa.repeat(final_uri, num_rows),
                    doc_count + np.arange(num_rows),
                    pa.repeat(temp_uri, num_rows),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "file", "ordinal", "draft"]
                )
                doc_count += num_rows
                if file.tell() >= file_bytes:
                    break


def _publish(temp_uri: str, final_uri: str) -> None:
    file_system, path = _resolve_filesystem(final_uri)
    if not file_system.get_file_info(path).is_file:
        file_system.move(_resolve_filesystem(temp_uri)[1], path)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[pa.Array, bytes]]:
    """Yield the document ids and serialized tokens for each block of documents."""
    ranks, pattern = vocabulary
    encoding = tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    separator = vocabulary.separator
    token_dtype = f"<u{vocabulary.token_bytes}"
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            tokens = []
            for text in batch["text"][block].to_pylist():
                for chunk in _split_text(text or ""):
                    tokens += encoding.encode_ordinary(chunk)
                tokens.append(separator)
            yield batch["doc_id"][block], np.array(tokens, token_dtype).tobytes()


def _split_text(text: str) -> list[str]:
    whitespace_runs = (
        re.finditer(r"\s+", text) if len(text) > _MAX_WHITESPACE_RUN else ()
    )
    split_points = [
        pos
        for run in whitespace_runs
        for pos in range(
            run.start() + _MAX_WHITESPACE_RUN, run.end(), _MAX_WHITESPACE_RUN
        )
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]
