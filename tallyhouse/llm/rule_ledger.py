"""Quality rules whose outcomes are stored once and judged by any number of policies.

Every rule is evaluated once per document; a failed rule sets its bit in `failed`. A policy is a
set of rules, so a verdict is one bitwise test, a new policy needs no new look at the texts, and
what each rule costs a policy is counted over the ledger alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.llm.text_arrays import row_of_each, slices, split_words, sums_by_row

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_plain_words",
            "n_letters", "n_capitals", "n_bangs")
SYMBOLS = "[#*$%&|<>]"

# Name and failing condition of each rule; its place in this list is its bit.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "2 * n_dup_lines > n_lines"),
    ("few_plain_words", "10 * n_plain_words < 8 * n_words"),
    ("shouting", "2 * n_capitals > n_letters"),
    ("exclamations", "10 * n_bangs > 3 * n_words"),
)

# Versioned policies. A version is never changed: a new one is added.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_phrases"),
    "v1": tuple(name for name, _ in RULES),
}


def _codes(values: np.ndarray) -> np.ndarray:
    """Small numbers for equal values."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per text, how many words lie in a three-word window that occurs twice or more in it.

    `words` are word numbers; windows are compared exactly, by numbering pairs, then triples.
    """
    covered = np.zeros(len(words), np.int64)
    if len(words) > 2:
        rows, span = row_of_each(starts), int(words.max()) + 1
        inside = rows[:-2] == rows[2:]
        pairs = _codes(words[:-1] * span + words[1:])
        windows = _codes(pairs[:-1] * span + words[2:])[inside]
        own = _codes(windows * len(starts) + rows[:-2][inside])
        at = np.flatnonzero(inside)[np.bincount(own)[own] > 1]
        for step in range(3):
            covered[at + step] = 1
    return sums_by_row(covered, starts)


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and those of them equal to an earlier one."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat, starts = lines.flatten(), lines.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    filled = pc.not_equal(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    own = (codes * len(starts) + row_of_each(starts))[filled]
    first = np.zeros(len(flat), np.int64)
    first[np.flatnonzero(filled)[np.unique(own, return_index=True)[1]]] = 1
    total = sums_by_row(filled.astype(np.int64), starts)
    return total, total - sums_by_row(first, starts)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` without its text, with the measures of the whole text as long columns.

    Null and empty texts measure 0 throughout; repeated rows are measured each; columns named
    like a measure are replaced, all others are kept.
    """
    kept = [field for field in docs.schema.fields if field.name != text and field.name not in MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = part.column(text)
            words, starts = split_words(texts)
            coded = words.dictionary_encode()
            each, number = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
            letters = pc.count_substring_regex(each, r"\p{L}").to_numpy()
            by_word = {
                "word_chars": pc.utf8_length(each).to_numpy(), "n_letters": letters, "n_plain_words": letters > 0,
                "n_symbols": pc.count_substring_regex(each, SYMBOLS).to_numpy(),
                "n_capitals": pc.count_substring_regex(each, r"\p{Lu}").to_numpy(),
                "n_bangs": pc.count_substring(each, "!").to_numpy()}
            found = {name: sums_by_row(values.astype(np.int64)[number], starts) for name, values in by_word.items()}
            found["n_words"] = np.diff(starts)
            found["n_repeat_words"] = repeated_words(number, starts)
            found["n_lines"], found["n_dup_lines"] = _repeated_lines(texts)
            columns = [part.column(field.name) for field in kept] + [pa.array(found[m], pa.int64()) for m in MEASURES]
            yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in kept] + list(MEASURES))

    schema = StructType(kept + [StructField(name, LongType()) for name in MEASURES])
    return docs.select(text, *[field.name for field in kept]).mapInArrow(run, schema)


def ledger(measured: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """`measured` with `failed`: a bit for every failed rule."""
    bits = [F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, (_, fails) in enumerate(rules)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def mask(policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> int:
    """The bits of a policy's rules."""
    names = [name for name, _ in rules]
    return sum(1 << names.index(name) for name in set(policy))


def passes(policy: Sequence[str], rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """True where no rule of the policy has failed."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def ablations(judged: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES,
              rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """For each policy and rule in it: documents, rejected, failed_rule, and only_by_rule.

    `only_by_rule` documents would be kept if the policy went without the rule. The ledger is
    first counted per value of `failed`, so the work past that does not grow with documents.
    """
    counts = judged.groupBy("failed").agg(F.count(F.lit(1)).alias("n"))
    tests = F.array(*[
        F.struct(F.lit(version).alias("policy"), F.lit(name).alias("rule"), F.lit(mask(policy, rules)).cast("long").alias("mask"),
                 F.lit(mask([name], rules)).cast("long").alias("bit"))
        for version, policy in policies.items() for name in policy])
    rows = counts.select("failed", "n", F.explode(tests).alias("t")).select("failed", "n", "t.*")
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return rows.groupBy("policy", "rule").agg(
        F.sum("n").alias("documents"), total(hit != 0).alias("rejected"),
        total(hit.bitwiseAND(F.col("bit")) != 0).alias("failed_rule"), total(hit == F.col("bit")).alias("only_by_rule"))


def document_verdicts(docs: DataFrame) -> DataFrame:
    """Measures, rule bits and verdicts of every document under the base and the current policy."""
    judged = ledger(measure(docs.select("doc_id", "text")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(POLICIES["base"])).alias("base_failed"), passes(POLICIES["v1"]).alias("kept"), "failed")
