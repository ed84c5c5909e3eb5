"""Find stretches of a text in which the same words repeat over and over, and collapse them.

Each text's words get a suffix array with its ranks and common-prefix lengths. A square (a block of
words twice in a row) whose next word breaks the repetition shows up between two neighbouring parts
of an interval of common prefixes: a suffix of the smaller part, moved by the interval's depth, lands
in the larger one. All other squares are rotations of these, so turning each one to the left as far as
it goes gives the whole run. Work is done for many texts at once on arrays; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tallyhouse.llm.text_arrays import row_of_each, slices, split_words

RUN = StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("period", LongType())])
COLUMNS = (StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType()))
SLICE_BYTES = 2 << 20


def prefix_ranks(words: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, within their row, until all differ.

    Suffixes have equal ranks if these words are equal; the last array is the inverse suffix array.
    Every array has one more entry, -1, for the end of the data.
    """
    n = len(words)
    key = rows * (int(words.max(initial=0)) + 1) + words
    slots = np.argsort(key, kind="stable")
    active, order, levels, size = np.arange(n), slots, [], 1
    composite = key[slots]
    rank = np.full(n + 1, -1, np.int32 if n < 2**31 else np.int64)
    while True:
        new = np.ones(len(order), bool)
        new[1:] = composite[1:] != composite[:-1]
        group = np.maximum.accumulate(np.where(new, active, 0))
        rank = rank.copy()
        rank[order] = group
        levels.append(rank)
        single = new & np.append(new[1:], True)
        active, order = active[~single], order[~single]
        if not len(order):
            return levels
        ahead = np.minimum(order + size, n)
        behind = np.where(rows[np.minimum(ahead, n - 1)] == rows[order], rank[ahead], -1)
        composite = rank[order].astype(np.int64) * (n + 1) + behind + 1
        turned = np.argsort(composite, kind="stable")
        order, composite, size = order[turned], composite[turned], 2 * size


def common_before(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many words before positions `a` and `b` (a < b) are equal, not going below `first`."""
    found = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        at = a - found - (1 << level)
        same = (at >= first) & (levels[level][np.maximum(at, 0)] == levels[level][np.maximum(at, 0) + b - a])
        found += same << level
    return found


def common_after(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from positions `a` and `b` on are equal."""
    found, end = np.zeros(len(a), np.int64), len(levels[0]) - 1
    for level in range(len(levels) - 1, -1, -1):
        x, y = np.minimum(a + found, end), np.minimum(b + found, end)
        found += (levels[level][x] == levels[level][y]) << level
    return found


def _reach(lows: list[np.ndarray], at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
    """From `at`, how many consecutive entries in direction `step` are `least` or more; `lows` as in `squares`."""
    found, n = np.zeros(len(at), np.int64), len(lows[0])
    for level in range(len(lows) - 1, -1, -1):
        low = at + found if step > 0 else at - found - (1 << level) + 1
        inside = (low >= 0) & (low + (1 << level) <= n)
        found += (inside & (lows[level][np.where(inside, low, 0)] >= least)) << level
    return found


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Position and period of every square whose next word breaks the repetition."""
    rank = levels[-1][:-1]
    suffixes = np.empty(len(rank), np.int64)
    suffixes[rank] = np.arange(len(rank))
    depth = np.zeros(len(rank), np.int64)
    near = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) + 1
    depth[near] = common_after(levels, suffixes[near - 1], suffixes[near])

    edges = np.flatnonzero(np.diff(np.concatenate([[0], depth > 0, [0]]).astype(np.int8)))
    longest = int((edges[1::2] - edges[::2]).max(initial=1))
    lows = [depth]  # lows[j][x]: the smallest of the 2^j depths from x on
    while 2 << (len(lows) - 1) <= longest:
        last, half = lows[-1], 1 << (len(lows) - 1)
        lows.append(np.minimum(last, np.concatenate([last[half:], np.zeros(half, np.int64)])))
    left = _reach(lows, near - 1, depth[near], -1) + 1  # suffixes from the last shallower place up to this one
    right = _reach(lows, near + 1, depth[near] + 1, 1) + 1

    from_left = left <= right
    size = np.minimum(left, right)
    ends = np.cumsum(size)
    offset = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size, size)
    of = np.repeat(np.arange(len(near)), size)
    suffix = suffixes[np.where(from_left, near - left, near)[of] + offset]
    low = np.where(from_left, near, near - left)[of]  # the other part
    high = np.where(from_left, near + right, near)[of]
    found = []
    for moved in (depth[near][of], -depth[near][of]):
        to = suffix + moved
        inside = (to >= 0) & (to < len(rank))
        where = rank[np.where(inside, to, 0)]
        hit = inside & (where >= low) & (where < high)
        found.append((np.minimum(suffix, to)[hit], np.abs(moved)[hit]))
    return tuple(np.concatenate(both) for both in zip(*found))


def find_runs(words: np.ndarray, starts: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Runs in texts given as word numbers: rows (row, start, length, period) by row, start and period.

    Equal words of a text have equal numbers. A run is a stretch of at least `min_length` words and
    `min_repeats` (2 or more) of its smallest period that no neighbouring word continues.
    """
    if not len(words):
        return np.zeros((0, 4), np.int64)
    rows = row_of_each(starts)
    levels = prefix_ranks(words, rows)
    at, period = squares(levels)
    start = at - common_before(levels, at, at + period, starts[rows[at]])
    length = at + 2 * period - start
    long = length >= np.maximum(min_length, min_repeats * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    smallest = np.ones(len(start), bool)  # a period's multiples give the same stretch again
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return np.column_stack([rows[start], start - starts[rows[start]], length, period])


def collapse_repeats(docs: DataFrame, text: str = "text", min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """`docs` with `n_words`, `runs` and `collapsed`: the text without the repeats, joined by single spaces.

    `runs` lists every run (start, length, period; in words, numbered from 0) by start and period. Of a run
    its first period stays; a word in several runs goes if any of them drops it. Null and empty texts have no
    runs and an empty `collapsed`. Columns of these names are replaced, all others and all rows are kept.
    """
    docs = docs.drop(*[field.name for field in COLUMNS])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, SLICE_BYTES):
            words, starts = split_words(part.column(text))
            runs = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), starts, min_length, min_repeats)
            first = starts[runs[:, 0]] + runs[:, 1]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, first + runs[:, 3], 1)
            np.add.at(change, first + runs[:, 2], -1)
            kept = np.cumsum(change)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[starts]
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept))), " ")
            listed = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(runs[:, n]) for n in (1, 2, 3)], names=RUN.names))
            yield (part.append_column("n_words", pa.array(np.diff(starts))).append_column("runs", listed)
                   .append_column("collapsed", collapsed))

    return docs.mapInArrow(work, StructType([*docs.schema.fields, *COLUMNS]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_repeats(docs.select("doc_id", "text")).drop("text")
    longest = F.array_min(F.transform("runs", lambda run: F.struct(-run["length"], run["start"], run["period"])))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    found = found.withColumn("_longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"), (-F.col("_longest.col1")).alias("length"),
        F.col("_longest.period").alias("period"), F.expr("(-1000 * _longest.col1) div _longest.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") == 0, "").otherwise(F.concat(F.array_join(lines, "\n"), F.lit("\n"))).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
