"""Tokenise a corpus into files of directly addressable ids, in document order, and read them back."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.direct_codes import CodeFile, write_codes
from tallyhouse.llm.text_arrays import gather_lists, slices, split_words
from tallyhouse.llm.vocabulary import shipped, word_cache

IDS_PER_FILE = 16 << 20


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", ids_per_file: int = IDS_PER_FILE) -> None:
    """Write every whole text's ids and `end_id` after them, documents in ascending `doc_id`.

    Null and empty texts give just the end id; rows without an id come first; repeated rows are
    written each, next to each other; an empty table gives no file. Only `doc_id` and `text` are read. Tasks write files of
    their own names, and the table of files in `folder`/files is written last: what a lost or
    repeated task has left is in no table and is never read.
    """
    data = shipped(docs.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(data.value)
        store, path = _store(folder)
        names, sizes, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            found = pa.chunked_array(names, pa.int64())
            numbers = pc.fill_null(found, 0).to_numpy()
            file = f"{uuid.uuid4().hex}.dac"
            starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            with store.open_output_stream(f"{path}/{file}") as out:
                write_codes(out, numbers, starts, np.concatenate(ids))
            return pa.record_batch({"file": pa.array([file]), "first_doc": found[:1].combine_chunks(), "last_doc": found[-1:].combine_chunks(),
                                    "unnamed": pa.array([found.null_count], pa.int64()), "ids": pa.array([held], pa.int64())})

        for part in slices(batches, "text"):
            words, starts = split_words(part.column("text"))
            coded = words.dictionary_encode()
            table, begin = cache.ids(coded.dictionary)
            # The end id is one more list, picked after the words of each document.
            begin, table = np.append(begin, len(table) + 1), np.append(table, np.uint32(end_id))
            picks = np.insert(coded.indices.to_numpy().astype(np.int64), starts[1:], len(begin) - 2)
            made, ends = gather_lists(table, begin, picks)
            names.append(part.column("doc_id"))
            sizes.append(np.diff(ends[starts + np.arange(len(starts))]))
            ids.append(made.astype(np.uint32))
            held += len(made)
            if held >= ids_per_file:
                yield flush()
                names, sizes, ids, held = [], [], [], 0
        if names:
            yield flush()

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    ordered = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(write, "file string, first_doc long, last_doc long, unnamed long, ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, start (ids of all documents before), token_ids.

    `token_ids` holds little-endian uint32 values, the end id among them.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("first_doc", "last_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    spread = placed.select("file", "unnamed", "before").repartition(max(1, files.count()), "file")  # files are large, their rows small

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as source:
                    codes = CodeFile(io.BufferedReader(source))
                    names, starts = codes.doc_ids(), codes.starts()
                    at = 0
                    while at < len(names):
                        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20), side="right")) - 1)
                        ids = codes.read(int(starts[at]), int(starts[stop])).astype("<u4")
                        offsets = pa.py_buffer((4 * (starts[at:stop + 1] - starts[at])).astype(np.int32))
                        yield pa.record_batch({
                            "doc_id": pa.array(names[at:stop], pa.int64(), mask=np.arange(at, stop) < row["unnamed"]),
                            "start": pa.array(row["before"] + starts[at:stop], pa.int64()),
                            "token_ids": pa.Array.from_buffers(pa.binary(), stop - at, [None, offsets, pa.py_buffer(ids)])})
                        at = stop

    return spread.mapInArrow(read, "doc_id long, start long, token_ids binary")


def token_file_digests(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write the token files of `docs` to `folder` and describe each document as read from them."""
    write_token_files(docs, folder, tokenizer_path, end_id)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"))
