"""Vocabulary files of public tokenizers: read once by the driver, shipped to the tasks."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.text_arrays import gather_lists

WORDS_AT_ONCE = 1000


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str):
    """Broadcast of a vocabulary file's bytes: a fixed file of a few megabytes, whatever the corpus."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=4)
def tokenizer_of(data: bytes) -> Tokenizer:
    """The tokenizer of a file's bytes, without truncation or padding, one thread a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that stand alone, joined, and where each word's ids start."""
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), WORDS_AT_ONCE):
        some = words[at:at + WORDS_AT_ONCE]
        made = tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
        ids.append(np.array(made.ids, np.uint32))
        sizes.append(np.bincount(np.array(made.word_ids, np.int64), minlength=len(some)))
    return np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)


class WordCache:
    """Ids of words seen by this Python worker, so that a word is encoded once per worker.

    Case is dropped by the vocabulary, and a full stop or comma after letters is a token of its
    own, so words are kept in lower case without them. At `limit` words the cache starts afresh.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 1_000_000) -> None:
        self.tokenizer, self.limit = tokenizer, limit
        self._clear()

    def _clear(self) -> None:
        self.known = {"": 0, ".": 1, ",": 2}
        self.flat, self.starts = encode_words(self.tokenizer, list(self.known))

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Joined ids of distinct words, and where each word's ids start."""
        if len(self.known) > self.limit:
            self._clear()
        lower = pc.ascii_lower(words)
        stem = pc.utf8_slice_codeunits(lower, 0, -1)
        stop, comma = pc.ends_with(lower, "."), pc.ends_with(lower, ",")
        split = pc.and_(pc.utf8_is_alpha(stem), pc.or_(stop, comma))
        stems = pc.if_else(split, stem, lower).to_pylist()
        new = list(dict.fromkeys(w for w in stems if w not in self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        flat, starts = encode_words(self.tokenizer, new)
        self.starts = np.concatenate([self.starts, len(self.flat) + starts[1:]])
        self.flat = np.concatenate([self.flat, flat])
        picks = np.zeros((len(words), 2), np.int64)
        picks[:, 0] = np.fromiter(map(self.known.__getitem__, stems), np.int64, len(stems))
        split = split.to_numpy(zero_copy_only=False)
        picks[split, 1] = np.where(stop.to_numpy(zero_copy_only=False), 1, 2)[split]
        ids, ends = gather_lists(self.flat, self.starts, picks.ravel())
        return ids, ends[::2]


@lru_cache(maxsize=2)
def word_cache(data: bytes) -> WordCache:
    """This worker's cache for a tokenizer file."""
    return WordCache(tokenizer_of(data))
