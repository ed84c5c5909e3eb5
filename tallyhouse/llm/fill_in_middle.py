"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix between units (code points or lines). The middle goes
last, behind markers, with the prefix or the suffix first. What a text becomes follows from its key
alone, so reruns and other cluster sizes give the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyhouse.llm.text_arrays import slices

MARKERS = ("<P>", "<S>", "<M>")  # prefix, suffix, middle
COLUMNS = (StructField("n_units", LongType()), StructField("form", StringType()), StructField("prefix_units", LongType()),
           StructField("middle_units", LongType()), StructField("output", StringType()))


def draws(key: Column, seed: int, count: int = 4) -> Column:
    """`count` numbers below 2^32 drawn by a text's key: the first 8-digit groups of a hexadecimal digest."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(count)])


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Every text as the list of its units: `character` (one code point) or `line` (with its line feed)."""
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(size)])
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    if unit == "character":
        first = (data & 0xC0) != 0x80
    elif unit == "line":
        first = np.concatenate([[True], data[:-1] == 10])[:len(data)]
    else:
        raise ValueError(f"no such unit: {unit}")
    first[edges[:-1][size > 0]] = True
    starts = np.flatnonzero(first)
    offsets = np.append(starts, len(data)).astype(np.int32)
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, edges).astype(np.int32)), units)


def _joined(units: pa.ListArray, parents: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """Per text, its chosen units joined."""
    count = np.bincount(parents[chosen], minlength=len(units))
    offsets = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(pc.list_flatten(units), pa.array(chosen))), "")


def rearrange(texts: pa.Array, drawn: np.ndarray, unit: str, plain_percent: int, suffix_first_percent: int) -> pa.Table:
    """The columns that `fill_in_middle` adds, for a batch of texts and their four draws each."""
    texts = pc.fill_null(texts, "")
    units = split_units(texts, unit)
    n = pc.list_value_length(units).to_numpy().astype(np.int64)
    parents = pc.list_parent_indices(units).to_numpy()
    ordinals = np.arange(len(parents)) - np.concatenate([[0], np.cumsum(n)])[parents]
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    role = (ordinals >= cuts[parents, 0]).astype(np.int8) + (ordinals >= cuts[parents, 1])
    prefix, middle, suffix = (_joined(units, parents, role == kind) for kind in range(3))

    marked = np.zeros(len(texts), bool)
    for marker in MARKERS:
        marked |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (drawn[:, 2] % 100 >= 100 - plain_percent)
    spm = drawn[:, 3] % 100 < suffix_first_percent
    p, s, m = MARKERS
    output = pc.if_else(pa.array(plain), texts, pc.if_else(
        pa.array(spm), pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, ""),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")))
    return pa.table({
        "n_units": n, "form": pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string()),
        "prefix_units": pa.array(cuts[:, 0], mask=plain), "middle_units": pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), "output": output})


def restore(output: pa.Array, form: pa.Array) -> pa.Array:
    """The texts that `rearrange` was given, from what it made of them."""
    def cut(texts: pa.Array, marker: str) -> tuple[pa.Array, pa.Array]:
        parts = pc.split_pattern(texts, marker, max_splits=1)
        return pc.list_element(parts, 0), pc.list_element(parts, 1)

    texts = pc.fill_null(output, "").to_numpy(zero_copy_only=False)
    forms = pc.fill_null(form, "plain").to_numpy(zero_copy_only=False)
    for name, second in (("psm", MARKERS[1]), ("spm", MARKERS[0])):
        at = np.flatnonzero(forms == name)
        if len(at):
            first, rest = cut(pc.list_element(pc.split_pattern(pa.array(texts[at], pa.string()), MARKERS[name == "spm"], max_splits=1), 1), second)
            other, middle = cut(rest, MARKERS[2])
            prefix, suffix = (first, other) if name == "psm" else (other, first)
            texts[at] = pc.binary_join_element_wise(prefix, middle, suffix, "").to_numpy(zero_copy_only=False)
    return pa.array(texts, pa.string())


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", unit: str = "character", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """`docs` with each text's number of units, form, cuts and `output`, the rearranged text.

    `form` is `psm` (prefix first), `spm` (suffix first) or `plain` (unchanged, without cuts). Texts that
    are null, empty or hold a marker stay plain, and so do `plain_percent` of the others. Of the rest,
    `suffix_first_percent` start with the suffix. Rows with equal keys get equal draws, a missing key
    counts as an empty one. Columns of the added names are replaced, all others and all rows are kept.
    """
    added = [field.name for field in COLUMNS]
    docs = docs.drop(*added)
    own = StructType([*docs.schema.fields, *COLUMNS])
    packed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"), F.col(f"`{text}`").alias("text"),
                         draws(F.col(f"`{key}`"), seed).alias("draws"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            drawn = part.column("draws").flatten().to_numpy().reshape(len(part), -1)
            made = rearrange(part.column("text"), drawn, unit, plain_percent, suffix_first_percent).combine_chunks()
            columns = [*part.column("row").flatten(), *[made.column(name).combine_chunks() for name in added]]
            for batch in pa.Table.from_arrays(columns, names=own.names).to_batches():
                yield batch

    return packed.mapInArrow(work, own)


def restored(made: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """`made` with `restored`: the exact text before it was rearranged. A null output counts as empty."""
    made = made.drop("restored")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, output):
            yield part.append_column("restored", restore(part.column(output), part.column(form)))

    return made.mapInArrow(work, StructType([*made.schema.fields, StructField("restored", StringType())]))


def rearranged_digests(docs: DataFrame) -> DataFrame:
    """Per document: its form and cuts in code points, and digests of its output and of the text restored from it."""
    made = restored(fill_in_middle(docs.select("doc_id", "text")).drop("text"))
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256")
    return made.select("doc_id", F.col("n_units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), digest("output"), digest("restored"))
