"""Encode and decode whole corpora with a word-splitting BPE vocabulary.

The vocabulary drops white space, so a text's ids are the ids of its words in turn. Words are
far fewer than their occurrences: Spark gathers the distinct words, each is encoded once, and
the ids are joined back by position.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tallyhouse.llm.text_arrays import gather_lists, pack, slices, split_words, unpack
from tallyhouse.llm.vocabulary import encode_words, shipped, tokenizer_of
from tallyhouse.llm.word_exchange import text_blocks

BLOCK_BYTES = 10 << 20  # of text that one task holds at a time
IDS = "token_ids"
DECODED = "decoded"


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value per row: its ids as little-endian unsigned 32-bit integers."""
    data = pa.py_buffer(np.ascontiguousarray(values, "<u4"))
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer((starts * 4).astype(np.int32)), data])


def _list_of(values: np.ndarray) -> pa.ListArray:
    """One list with all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A number below 2^31 for every word, from its bytes alone."""
    size = pc.binary_length(words).to_numpy().astype(np.int64)
    starts = np.cumsum(size) - size
    data = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(data)) - np.repeat(starts, size)
    powers = np.cumprod(np.full(int(size.max(initial=0)) + 1, 0x9E3779B97F4A7C15, np.uint64))
    total = np.add.reduceat(data * powers[place], starts) if len(words) else np.zeros(0, np.uint64)
    return (((total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(33)).astype(np.int64)


def in_turn(words: pa.Array, parts: int) -> tuple[pa.Array, np.ndarray]:
    """Distinct words by hash, and where each part's words start.

    Word and part order follow from the words alone, so whoever has a block's texts finds the same order.
    """
    hashes = word_hashes(words)
    order = np.argsort(hashes, kind="stable")
    return words.take(pa.array(order)), np.searchsorted(hashes[order] * parts >> 31, np.arange(parts + 1))


def _mark(words: pa.Array) -> int:
    """A number that differs between different lists of words."""
    return crc32(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\n")[0].as_buffer())


class _Growing:
    """Numbers that are added in turn and read as one array; room doubles, so adding stays cheap."""

    def __init__(self, kind: type) -> None:
        self.room, self.size = np.zeros(1 << 16, kind), 0

    def add(self, more: np.ndarray) -> None:
        if self.size + len(more) > len(self.room):
            self.room = np.concatenate([self.room, np.zeros(len(self.room) + len(more), self.room.dtype)])
        self.room[self.size:self.size + len(more)] = more
        self.size += len(more)

    def all(self) -> np.ndarray:
        return self.room[:self.size]


def encode(docs: DataFrame, tokenizer_path: str, text: str = "text", keep_text: bool = True) -> DataFrame:
    """`docs` with `token_ids`: the ids of each whole text, packed as little-endian uint32.

    The ids equal those of the tokenizer on the whole text without special tokens added. Null
    and empty texts give no ids; repeated rows are encoded each; an empty table gives an empty
    table. A column named `token_ids` is replaced, every other column is kept; the text itself
    only if `keep_text`.

    Texts travel in blocks. A block asks for its distinct words in a fixed order and gets their
    ids in the same order, so words are never sent back. There are as many groups of words as
    parts of the input, so a group does not outgrow its task.
    """
    docs = docs.drop(IDS)
    spark = docs.sparkSession
    data = shipped(spark, tokenizer_path)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    fields = [field for field in docs.schema.fields if keep_text or field.name != text]
    schema = StructType([*fields, StructField(IDS, BinaryType())])
    empty = to_arrow_schema(schema).empty_table()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(text_blocks(batches, text, BLOCK_BYTES), key=itemgetter(0)):
            seen = [split_words(part.column(text))[0].unique() for _, part in rows]
            words, starts = in_turn(pa.concat_arrays(seen).unique(), parts)
            for part in np.flatnonzero(np.diff(starts)):
                some = words.slice(starts[part], starts[part + 1] - starts[part])
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int64()),
                                       "words": pa.array([pack(pa.table({"word": pa.concat_arrays([some])}))], pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = tokenizer_of(data.value), {}
        coded, begins = _Growing(np.uint32), _Growing(np.int64)
        begins.add(np.zeros(1, np.int64))
        for batch in batches:
            for part, block, packed in zip(batch.column("part"), batch.column("block"), batch.column("words")):
                words = unpack(packed.as_py()).column("word").combine_chunks()
                asked = words.to_pylist()
                new = [word for word in asked if word not in known]
                ids, begin = encode_words(tokenizer, new)
                known.update(zip(new, range(len(known), len(known) + len(new))))
                begins.add(coded.size + begin[1:])
                coded.add(ids)
                own, ends = gather_lists(coded.all(), begins.all(), np.fromiter(map(known.__getitem__, asked), np.int64, len(asked)))
                reply = pa.table({"n": _list_of(np.diff(ends).astype(np.int32)), "ids": _list_of(own), "mark": pa.array([_mark(words)], pa.int64())})
                yield pa.record_batch({"part": pa.array([part.as_py()], pa.int32()), "block": pa.array([block.as_py()], pa.int64()),
                                       "answers": pa.array([pack(reply)], pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in text_blocks(batches, text, BLOCK_BYTES):
            yield pa.record_batch({"block": pa.array([block], pa.int64()), "rows": pa.array([pack(rows)], pa.binary())})

    def meet(rows: pa.Table, replies: pa.Table) -> pa.Table:
        texts, made = [unpack(some.as_py()) for some in rows.column("rows")], []
        if not texts:
            return empty
        found = [split_words(part.column(text).combine_chunks()) for part in texts]
        coded = [words.dictionary_encode() for words, _ in found]
        words, starts = in_turn(pa.concat_arrays([some.dictionary for some in coded]).unique(), parts)
        replied = {part.as_py(): answers for part, answers in zip(replies.column("part"), replies.column("answers"))}
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for part in np.flatnonzero(np.diff(starts)):
            some = words.slice(starts[part], starts[part + 1] - starts[part])
            reply = unpack(replied[part].as_py()) if part in replied else None
            if reply and reply.column("mark")[0].as_py() == _mark(some):
                ids.append(reply.column("ids").combine_chunks().flatten().to_numpy())
                sizes.append(reply.column("n").combine_chunks().flatten().to_numpy())
            else:  # a lost task ran again and dealt its rows to blocks otherwise
                late, begin = encode_words(tokenizer_of(data.value), some.to_pylist())
                ids.append(late)
                sizes.append(np.diff(begin))
        flat, begin = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
        for part, some, (_, at) in zip(texts, coded, found):
            place = pc.index_in(some.dictionary, value_set=words).to_numpy()[some.indices.to_numpy()]
            own, ends = gather_lists(flat, begin, place)
            made.append(part.select([field.name for field in fields]).append_column(IDS, _binary(own, ends[at])))
        del texts, found, coded, words
        pa.default_memory_pool().release_unused()  # workers live on and serve other tasks
        return pa.concat_tables(made)

    answers = (docs.select(text).mapInArrow(ask, "part int, block long, words binary").repartition(parts, "part")
               .mapInArrow(answer, "part int, block long, answers binary"))
    return (docs.mapInArrow(send, "block long, rows binary").groupBy("block")
            .cogroup(answers.groupBy("block")).applyInArrow(meet, schema))


def pieces(tokenizer_path: str) -> list[str]:
    """The text of every id, by id. Only vocabularies whose decoding joins pieces by a space."""
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    if json.loads(content).get("decoder"):
        raise ValueError("this vocabulary has a decoder of its own; pieces joined by a space are not its text")
    vocabulary = tokenizer_of(content.encode()).get_vocab(with_added_tokens=True)
    table = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        table[number] = piece
    return table


def decode(encoded: DataFrame, tokenizer_path: str, ids: str = IDS) -> DataFrame:
    """`encoded` with `decoded`: the pieces of its ids, joined by spaces, special tokens included.

    Ids meet their pieces in an id-to-piece table as long as the vocabulary, which every task
    holds. No ids, or null, give an empty text. A column named `decoded` is replaced.
    """
    encoded = encoded.drop(DECODED)
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer_path))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pa.array(table.value, pa.string())
        for part in slices(batches, ids):
            column = pc.fill_null(part.column(ids), b"")
            numbers = np.frombuffer(b"".join(column.to_pylist()), "<u4")
            starts = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy()) // 4]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(starts), piece.take(pa.array(numbers)))
            yield part.append_column(DECODED, pc.binary_join(lists, " "))

    return encoded.mapInArrow(join, StructType([*encoded.schema.fields, StructField(DECODED, StringType())]))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), tokenizer_path, keep_text=False), tokenizer_path)
    return coded.select(
        "doc_id", (F.octet_length(IDS) / 4).cast("long").alias("n_tokens"), F.sha2(F.col(IDS), 256).alias("ids_sha256"),
        F.sha2(F.col(DECODED).cast("binary"), 256).alias("decoded_sha256"))
