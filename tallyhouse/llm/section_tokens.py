"""Token counts per section of a document, from one encoding of the whole text.

Sections are not encoded alone, which would change tokens at their edges. The document is encoded
once, every token's span is laid against the sections' spans, and a token that crosses an edge
is counted where the chosen rule says.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.text_arrays import slices
from tallyhouse.llm.vocabulary import shipped

# How a byte-level vocabulary of this family splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern looks back over white space one character at a time, which its engine does not do for a million of them.
LONG_SPACE = regex.compile(r"\p{White_Space}{100000,}")


@lru_cache(maxsize=2)
def byte_level(ranks_file: bytes) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """Encoder for a file of base64 pieces and ranks, and the byte length of every id."""
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks_file.splitlines())}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(piece) for piece in ranks]
    text_encoding = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    space_encoding = tiktoken.Encoding("space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            # No token crosses the start of white space, nor the start of its last character if text follows.
            stop = run.end() - (run.end() < len(text))
            parts += [text_encoding.encode_to_numpy(text[at:run.start()], disallowed_special=()),
                      space_encoding.encode_to_numpy(text[run.start():stop], disallowed_special=())]
            at = stop
        return np.concatenate([*parts, text_encoding.encode_to_numpy(text[at:], disallowed_special=())])

    return encode, sizes


def line_starts(data: np.ndarray) -> np.ndarray:
    """Byte positions where lines start; a line holds the line feed that ends it."""
    starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(data) else starts


def place_tokens(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Section of every token, from the tokens' end positions and the sections' start positions."""
    begins = np.concatenate([[0], ends])[:-1].astype(np.int64)
    first = np.searchsorted(starts, begins, side="right") - 1
    if rule == "first":
        return first
    last = np.searchsorted(starts, ends - 1, side="right") - 1
    if rule == "last":
        return last
    best = first.copy()
    edges = np.append(starts, ends[-1] if len(ends) else 0)
    for token in np.flatnonzero(first != last):
        held = np.arange(first[token], last[token] + 1)
        share = np.minimum(edges[held + 1], ends[token]) - np.maximum(edges[held], begins[token])
        best[token] = held[np.argmax(share)]
    return best


def section_token_counts(docs: DataFrame, ranks_path: str, doc_id: str = "doc_id", text: str = "text", rule: str = "first",
                         sections: Callable[[np.ndarray], np.ndarray] = line_starts) -> DataFrame:
    """One row per section: doc_id, section (from 1), start_char, end_char, n_tokens.

    `sections` gives the start positions of a text's sections in its UTF-8 bytes, 0 first and at
    character borders; by default every line is one. `rule` places tokens that cross an edge:
    `first` and `last` by the token's first or last byte, `most` where most of its bytes lie, the
    earlier section on a tie. A document's counts add up to its token count. A null or empty text
    is one empty section without tokens; repeated rows are counted each; other columns are not read.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule {rule!r}")
    ranks = shipped(docs.sparkSession, ranks_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = byte_level(ranks.value)
        for part in slices(batches, "text"):
            rows, numbers, froms, tos, counts = [], [], [], [], []
            for row, content in enumerate(part.column("text").to_pylist()):
                data = np.frombuffer((content or "").encode(), np.uint8)
                starts = sections(data)
                ids = encode(content or "")
                place = place_tokens(np.cumsum(sizes[ids]), starts, rule)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                edges = chars[np.append(starts, len(data))]
                rows.append(np.full(len(starts), row))
                numbers.append(np.arange(1, len(starts) + 1))
                froms.append(edges[:-1])
                tos.append(edges[1:])
                counts.append(np.bincount(place, minlength=len(starts)))
            if rows:
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(np.concatenate(rows))),
                    "section": pa.array(np.concatenate(numbers), pa.int32()),
                    "start_char": pa.array(np.concatenate(froms), pa.int64()),
                    "end_char": pa.array(np.concatenate(tos), pa.int64()),
                    "n_tokens": pa.array(np.concatenate(counts), pa.int64())})

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(count, f"doc_id {kind}, section int, start_char long, end_char long, n_tokens long")
