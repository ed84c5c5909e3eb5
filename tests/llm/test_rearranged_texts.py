"""Fill-in-middle texts against plain Python, runs of repeated words against a search of all stretches."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fill_in_middle, periodic_runs

# Made-up texts: empty, with markers, with parts of markers, in several scripts.
TEXTS = [None, "", "a", "ab<P>c", "x <S", "S>y<<M", "日本語 é\U0001f389\n\nz", "one\ntwo\n\nthree", "word " * 2000 + "é" * 3000]


def plain_form(doc_id, text, unit):
    """Units, form, cuts and output by the rule, one text at a time."""
    text = text or ""
    units = list(text) if unit == "character" else text.splitlines(keepends=True)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at:at + 8], 16) for at in range(0, 32, 8)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["character", "line"])
def test_rearranged_texts_equal_plain_python_and_come_back(spark, odd_dir, unit):
    own = [(None if n == 5 else 10 * n + turn, text, "x") for turn in range(10) for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(own, "doc_id long, text string, form string").drop("form").withColumn("draws", F.lit(1))
    stored = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", F.lit(2).alias("draws"))
    rows = fill_in_middle.restored(fill_in_middle.fill_in_middle(docs.union(stored), unit=unit)).collect()
    assert len(rows) == len(own) + stored.count() and {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        if unit == "line" and row.text and len(row.text.splitlines()) != row.text.rstrip("\n").count("\n") + 1:
            continue  # Python also splits at other characters
        assert (row.n_units, row.form, row.prefix_units, row.middle_units, row.output) == plain_form(row.doc_id, row.text, unit)
        assert row.restored == (row.text or "")


def test_rearranging_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "ab", "x")], "doc_id long, text string, output string")
    made = fill_in_middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_units", "middle_units", "output"]
    assert fill_in_middle.rearranged_digests(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.split_units(made.select("text").toArrow().column(0).combine_chunks(), "page")


def every_run(words, min_length, min_repeats):
    """All runs (start, length, period), by extending every period from every place."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_length, min_repeats * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_all_stretches(spark):
    # Made-up texts over few words, some of them periodic.
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a a", "a b " * 40, "a a b " * 9 + "a a", "x " + "a b a b a b a b c " * 5]
    for _ in range(400):
        words = [rng.choice("abcd"[:rng.choice([1, 2, 4])]) for _ in range(rng.randrange(1, 40))]
        unit = words[:rng.randrange(1, 6)]
        texts.append(" ".join(words + unit * rng.randrange(0, 9) + words[::-1]))
    docs = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "doc_id long, text string, runs int")
    for least, repeats in ((6, 4), (2, 2)):
        rows = periodic_runs.collapse_repeats(docs, min_length=least, min_repeats=repeats).collect()
        assert len(rows) == len(texts)
        for row in rows:
            words = (row.text or "").split()
            runs = every_run(words, least, repeats)
            dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
            assert [tuple(run) for run in row.runs] == runs and row.n_words == len(words)
            assert row.collapsed == " ".join(word for at, word in enumerate(words) if at not in dropped)


def test_run_digests_name_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c " * 10 + "d"), (2, "a b")], "doc_id long, text string")
    long, none = periodic_runs.run_digests(docs).orderBy("doc_id").collect()
    assert tuple(long)[1:6] == (2, 0, 10, 2, 5000) and tuple(none)[1:6] == (0, None, None, None, None)
    assert long.runs_sha256 == hashlib.sha256(b"0,10,2\n10,10,1\n").hexdigest() and none.runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert long.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
