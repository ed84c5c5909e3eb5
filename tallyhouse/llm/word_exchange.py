"""Give every distinct word of a corpus one answer, and bring the answers back to the texts.

Texts are cut into blocks of bounded size. Each block asks about its distinct words only:
the requests are dealt over tasks by a hash of the word, so one task sees all requests for a
word, works its answer out once and replies to every block that asked. A block then meets its
answers again. A word that makes up a third of all text is one request per block, and no task
holds more than its share of words or one block of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.text_arrays import pack, slices, split_words, text_bytes, unpack

BLOCK_BYTES = 32 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], text: str, block_bytes: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices with their block number; it depends on the order of rows, not on batch sizes."""
    first, read = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        before = read + np.concatenate([[0], np.cumsum(text_bytes(batch.column(text)))])
        read = int(before[-1])
        numbers = before[:-1] // block_bytes
        for number in np.unique(numbers):
            lo, hi = np.searchsorted(numbers, [number, number + 1])
            for part in slices([batch.slice(int(lo), int(hi - lo))], text):
                yield first + int(number), part


def word_requests(docs: DataFrame, text: str, parts: int, counted: str | None = None,
                  prepare: Callable[[pa.Array], pa.Array] | None = None,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Distinct words of each block: rows (part, block, words), `words` a packed (word, n) table.

    `n` counts the word's occurrences in rows where the boolean column `counted` is true
    (without one: in all rows). `prepare` may change the texts before they are split.
    """
    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, []

        def flush() -> pa.RecordBatch:
            found = pa.concat_tables(seen).group_by("word").aggregate([("n", "sum")])
            words = found.column("word").combine_chunks()
            part = np.fromiter((crc32(w) % parts for w in words.cast(pa.binary()).to_pylist()), np.int64, len(words))
            order = np.argsort(part, kind="stable")
            found = pa.table({"word": words, "n": found.column("n_sum")}).take(pa.array(order))
            present, starts = np.unique(part[order], return_index=True)
            ends = [*starts[1:], len(order)]
            return pa.record_batch({
                "part": pa.array(present, pa.int32()), "block": pa.array([current] * len(present), pa.int64()),
                "words": pa.array([pack(found.slice(a, b - a).combine_chunks()) for a, b in zip(starts, ends)],
                                  pa.binary())})

        for block, rows in text_blocks(batches, text, block_bytes):
            if block != current and seen:
                yield flush()
                seen = []
            current = block
            texts = rows.column(text)
            words, starts = split_words(prepare(texts) if prepare else texts)
            coded = words.dictionary_encode()
            if len(words):
                use = None
                if counted:
                    keep = pc.fill_null(rows.column(counted), False).to_numpy(zero_copy_only=False)
                    use = np.repeat(keep, np.diff(starts)).astype(np.int64)
                n = np.bincount(coded.indices.to_numpy(), weights=use, minlength=len(coded.dictionary))
                seen.append(pa.table({"word": coded.dictionary, "n": pa.array(n.astype(np.int64))}))
        if seen:
            yield flush()

    columns = [text] + ([counted] if counted else [])
    return docs.select(*columns).mapInArrow(requests, "part int, block long, words binary")


def join_answers(docs: DataFrame, text: str, answers: DataFrame, finish: Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]],
                 schema: StructType, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Bring `answers` (block, answers: packed tables) to the rows of their block.

    `finish(answers, slices of rows)` yields the result rows. `docs` must give its rows in the
    same partitions and order as when the requests were made, as a scan of files does.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in text_blocks(batches, text, block_bytes):
            yield pa.record_batch({"block": pa.array([block], pa.int64()), "rows": pa.array([pack(rows)], pa.binary())})

    def meet(rows: pa.Table, replies: pa.Table) -> pa.Table:
        known = [unpack(x) for x in replies.column("answers").to_pylist()]
        texts = (unpack(x.as_py()) for x in rows.column("rows"))
        made = list(finish(pa.concat_tables(known).combine_chunks() if known else None, texts))
        return pa.concat_tables(made) if made else empty

    empty = to_arrow_schema(schema).empty_table()
    return (docs.mapInArrow(packed, "block long, rows binary").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(meet, schema))
