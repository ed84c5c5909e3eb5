"""Language-model scores over all ways to spell a text with a subword vocabulary.

A word can be cut into known pieces in many ways. Its probability is the sum over all of them, each
the product of its pieces' probabilities, found by a forward recursion over the word's characters
in logarithms. The vocabulary's own scores give the first piece probabilities; one pass over the
training words, which shares every word's count among its segmentations, gives the final ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from tallyhouse.llm.text_arrays import pack, split_words, sums_by_row, unpack
from tallyhouse.llm.vocabulary import shipped
from tallyhouse.llm.word_exchange import join_answers, word_requests

START = "▁"  # the mark that begins a word in the vocabulary
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_ONCE = 1 << 15
STRIP = 1024


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary as sorted hashes of its pieces, with their log probabilities."""

    keys: np.ndarray  # hash of every piece, ascending
    logs: np.ndarray  # natural log probability of every piece
    longest: int
    spelled: float  # log probability of one byte of a character that no piece holds


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of a string with one more character."""
    mixed = (hashes ^ codes) * FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def _hash(text: str) -> int:
    value = np.zeros(1, np.uint64)
    for code in text:
        value = _extend(value, np.array([ord(code)], np.uint64))
    return int(value[0])


def read_pieces(model: bytes) -> Pieces:
    """Pieces of a sentencepiece model file.

    Scores that are log probabilities are taken as they are. A merge vocabulary scores a piece by
    minus its rank; pieces then weigh one over their rank, as word frequencies fall with rank.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    found: dict[int, float] = {}
    scores = []
    for number in range(processor.get_piece_size()):
        if not (processor.is_control(number) or processor.is_unknown(number) or processor.is_byte(number) or processor.is_unused(number)):
            found[_hash(processor.id_to_piece(number))] = len(scores)
            scores.append(processor.get_score(number))
    keys = np.array(sorted(found), np.uint64)
    score = np.array(scores)[[found[int(key)] for key in keys]]
    weights = 1 / (1 - score) if score.min() < -1000 else np.exp(score)
    longest = max(len(processor.id_to_piece(n)) for n in range(processor.get_piece_size()))
    # One part in a thousand is left for the 256 bytes that spell unknown characters.
    return Pieces(keys, np.log(0.999 * weights / weights.sum()), longest, float(np.log(0.001 / 256)))


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of like length, with the start mark before them, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    table = np.zeros((len(words), int(lengths.max())), np.uint64)
    codes = np.frombuffer("".join(START + word for word in words).encode("utf-32-le"), np.uint32)
    rows = np.repeat(np.arange(len(words)), lengths)
    table[rows, np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = codes
    return table, lengths


def _edges(table: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces found in the words: start, end, rows, piece numbers; number -1 spells one character."""
    width = table.shape[1]
    for start in range(width):
        hashes = np.zeros(len(table), np.uint64)
        for end in range(start + 1, min(width, start + pieces.longest) + 1):
            hashes = _extend(hashes, table[:, end - 1])
            at = np.minimum(np.searchsorted(pieces.keys, hashes), len(pieces.keys) - 1)
            hit = (pieces.keys[at] == hashes) & (table[:, end - 1] > 0)
            rows = np.flatnonzero(hit)
            if len(rows):
                yield start, end, rows, at[rows]
            if end == start + 1:
                rows = np.flatnonzero(~hit & (table[:, start] > 0))
                if len(rows):
                    yield start, end, rows, np.full(len(rows), -1)


def _log_of(pieces: Pieces, table: np.ndarray, start: int, rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Log probabilities of edges; an unknown character costs each of its UTF-8 bytes."""
    if len(numbers) and numbers[0] < 0:
        codes = table[rows, start]
        return pieces.spelled * (1 + (codes > 0x7F).astype(int) + (codes > 0x7FF) + (codes > 0xFFFF))
    return pieces.logs[numbers]


def _forward(table: np.ndarray, edges: list, pieces: Pieces) -> np.ndarray:
    reached = np.full((len(table), table.shape[1] + 1), -np.inf)
    reached[:, 0] = 0
    for start, end, rows, numbers in edges:  # in order of start, so every way to `start` is summed
        reached[rows, end] = np.logaddexp(reached[rows, end], reached[rows, start] + _log_of(pieces, table, start, rows, numbers))
    return reached


def _groups(words: list[str]) -> Iterator[np.ndarray]:
    """Word numbers in groups of like length whose tables stay small."""
    order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable")
    at = 0
    while at < len(order):
        size = max(1, min(WORDS_AT_ONCE, (1 << 20) // (len(words[order[at]]) + 8)))
        group = order[at:at + size]
        limit = 2 * len(words[group[0]]) + 8
        group = group[:max(1, int(np.searchsorted([len(words[i]) for i in group], limit, side="right")))]
        yield group
        at += len(group)


def log_probabilities(words: list[str], pieces: Pieces) -> np.ndarray:
    """Natural log probability of every word, summed over all its segmentations."""
    out = np.zeros(len(words))
    for group in _groups(words):
        table, lengths = _matrix([words[i] for i in group])
        out[group] = _forward(table, list(_edges(table, pieces)), pieces)[np.arange(len(group)), lengths]
    return out


def expected_pieces(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """How often each piece is used in `counts` copies of the words, over all segmentations."""
    used = np.zeros(len(pieces.keys))
    for group in _groups(words):
        table, lengths = _matrix([words[i] for i in group])
        edges = list(_edges(table, pieces))
        ahead = _forward(table, edges, pieces)
        whole = ahead[np.arange(len(group)), lengths]
        behind = np.full(ahead.shape, -np.inf)
        behind[np.arange(len(group)), lengths] = 0
        for start, end, rows, numbers in reversed(edges):
            through = behind[rows, end] + _log_of(pieces, table, start, rows, numbers)
            if numbers[0] >= 0:
                used += np.bincount(numbers, counts[group][rows] * np.exp(ahead[rows, start] + through - whole[rows]), len(used))
            behind[rows, start] = np.logaddexp(behind[rows, start], through)
    return used


def _lower(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(texts, ""))


def _totals(requests: pa.Table) -> tuple[list[pa.Table], pa.Table]:
    """What each block asked, and every word's count over all blocks."""
    asked = [unpack(data) for data in requests.column("words").to_pylist()]
    return asked, pa.concat_tables(asked).group_by("word").aggregate([("n", "sum")])


def score_texts(docs: DataFrame, model_path: str, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, training, n_tokens, n_known, train_tokens, base_score, score.

    Texts are lower-cased from A to Z; tokens are words and one end per text. The model learns from
    rows where the SQL condition `training` holds. `base_score` is the log10 probability under word
    counts with one added, `score` under the subword model. Null and empty texts hold just an end;
    repeated rows count each; an empty table gives an empty result. `docs` must give its rows alike
    each time it is read, as stored tables do.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.expr(training), F.lit(False)).alias("training"))
    requests = word_requests(rows, "text", parts, counted="training", prepare=_lower).repartition(parts, "part").checkpoint()
    ends = rows.where("training").count()
    first = spark.sparkContext.broadcast(read_pieces(shipped(spark, model_path).value))

    def learn(asked: pa.Table) -> pa.Table:
        total = _totals(asked)[1].filter(pc.field("n_sum") > 0)
        counts = total.column("n_sum").to_numpy()
        used = expected_pieces(total.column("word").to_pylist(), counts, first.value)
        # Two more numbers are those of words and of different words.
        used = np.append(used, [counts.sum(), len(counts)])
        strips = [used[at:at + STRIP].tobytes() for at in range(0, len(used), STRIP)]
        turn = asked.column("part")[0].as_py() % 64
        return pa.table({"strip": pa.array(range(len(strips)), pa.int32()), "turn": pa.array([turn] * len(strips), pa.int32()),
                         "used": pa.array(strips, pa.binary())})

    def add(some: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(data) for data in some.column("used").to_pylist())
        return some.slice(0, 1).set_column(2, "used", pa.array([total.tobytes()], pa.binary()))

    # Expected uses travel as strips of numbers, added up in two steps; the sum is as long as the vocabulary.
    kind = "strip int, turn int, used binary"
    strips = (requests.groupBy("part").applyInArrow(learn, kind).groupBy("strip", "turn").applyInArrow(add, kind)
              .groupBy("strip").applyInArrow(add, kind).collect())
    used = np.concatenate([np.frombuffer(row.used) for row in sorted(strips, key=lambda row: row.strip)] or [np.zeros(len(first.value.keys) + 2)])
    words, different = int(used[-2]), int(used[-1])
    weights = 0.1 + used[:-2]
    total = weights.sum() + ends + 1
    final = spark.sparkContext.broadcast(Pieces(first.value.keys, np.log(0.999 * weights / total), first.value.longest, first.value.spelled))
    end_log10 = float(np.log10(0.999 * (ends + 1) / total))
    train_tokens, vocabulary = words + ends, different + (ends > 0)
    shares = float(np.log10(train_tokens + vocabulary + 1))

    def answer(asked: pa.Table) -> pa.Table:
        each, total = _totals(asked)
        every = total.column("word").combine_chunks()
        logs = log_probabilities(every.to_pylist(), final.value) / np.log(10)
        replies = []
        for one in each:
            at = pc.index_in(one.column("word"), value_set=every)
            replies.append(pack(pa.table({"word": one.column("word"), "n": total.column("n_sum").take(at),
                                          "log": pa.array(logs[at.to_numpy()], pa.float64())}).combine_chunks()))
        return pa.table({"block": asked.column("block"), "answers": pa.array(replies, pa.binary())})

    def finish(answers: pa.Table | None, slices: Iterator[pa.Table]) -> Iterator[pa.Table]:
        if answers is None:
            answers = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64()), "log": pa.array([], pa.float64())})
        counts, logs = answers.column("n").to_numpy(), answers.column("log").to_numpy()
        for part in slices:
            found, starts = split_words(_lower(part.column("text").combine_chunks()))
            at = pc.index_in(found, value_set=answers.column("word"))
            if at.null_count:
                raise RuntimeError("the rows came in another order when read again; store the table first")
            at = at.to_numpy().astype(np.int64)
            known = sums_by_row((counts > 0).astype(np.int64)[at], starts) + (ends > 0)
            tokens = np.diff(starts) + 1
            base = sums_by_row(np.log10(counts + 1.0)[at], starts) + np.log10(ends + 1) - tokens * shares
            yield pa.table({"doc_id": part.column("doc_id"), "training": part.column("training"), "n_tokens": pa.array(tokens, pa.int64()),
                            "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([train_tokens] * len(part), pa.int64()),
                            "base_score": pa.array(base), "score": pa.array(sums_by_row(logs[at], starts) + end_log10)})

    answers = requests.groupBy("part").applyInArrow(answer, "block long, answers binary")
    schema = StructType([rows.schema["doc_id"], StructField("training", BooleanType()), StructField("n_tokens", LongType()),
                         StructField("n_known", LongType()), StructField("train_tokens", LongType()),
                         StructField("base_score", DoubleType()), StructField("score", DoubleType())])
    return join_answers(rows, "text", answers, finish, schema)


TRAINING = "crc32(cast(cast(doc_id AS string) AS binary)) % 7 <> 2"


def document_likelihoods(docs: DataFrame, model_path: str) -> DataFrame:
    """Log10 probabilities of every document, learnt from those that are not held out."""
    scored = score_texts(docs, model_path, TRAINING)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
