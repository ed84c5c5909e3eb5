"""Exact and near copies, recurring lines, source mixing and the pipeline on small rows."""

import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sql_compare import assert_same_rows
from tallyhouse.llm import exact_copies, line_templates, near_copies, source_mixing
from tallyhouse.llm.components import components


def test_exact_copies_equal_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        assert_same_rows(exact_copies.exact_copies(docs), exact_copies.EXACT_COPIES_SQL, folder)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def _groups(links, nodes):
    root = {node: node for node in nodes}
    def find(node):
        while root[node] != node:
            node = root[node]
        return node
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def test_components_of_chains_stars_and_rings(spark):
    links = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {row.node: row.root for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _groups(links, found)
    assert len(set(zip(found.values(), expected.values()))) == len(set(found.values())) == 3


def test_near_copies_equal_brute_force(spark):
    # Made-up words; copies with up to three words replaced.
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([8, 25, 60, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 3])):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(3000)}"
            texts.append(" ".join(copy))
    texts += ["", "", None, "a b", "A  b", "a c"]

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))}

    sets = [shingles(text) for text in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)], "doc_id long, text string, node string")
    rows = near_copies.near_copies(docs).collect()
    assert {row.doc_id: row.group_id for row in rows} == _groups(links, range(len(texts)))
    assert all(row.kept == (row.doc_id == row.group_id) for row in rows)
    pairwise = near_copies.near_copies(docs, rounds=0).collect()
    assert {row.doc_id: row.group_id for row in pairwise} == _groups(links, range(len(texts)))


def test_copies_edited_independently_join_their_original(spark):
    # Made-up words; each copy is like the original, but not like the other copies.
    rng = random.Random(5)
    base = [f"w{n}" for n in range(200)]
    texts = [" ".join(base)]
    for n in range(1000):
        copy = list(base)
        for part in range(3):
            copy[rng.randrange(66 * part + 5, 66 * part + 60)] = f"x{n}y{part}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for rounds in (2, 0):
        assert {row.group_size for row in near_copies.near_copies(docs, rounds=rounds).collect()} == {1001}


def test_recurring_templates_go_and_copied_documents_stay(spark):
    # Made-up lines.
    own = lambda n: "\n".join(f"line {'abcdefgh'[n % 8] * 3} {'pqrs'[k]} of document {'klmnopqr'[n % 8]}" for k in range(4))
    rows = [(n, own(n) + f"\nPage {n} of {7 * n} today\n\nshort") for n in range(8)]
    rows += [(20 + n, "copy one alpha here\ncopy two beta here") for n in range(5)]
    rows += [(90, None), (91, ""), (92, "page 5 of  9 today"), (93, "z" * 300_000 + "\n" + "@" * 1000 + "a" * 100_000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, _hash int")
    found = {row.doc_id: row for row in line_templates.drop_recurring_lines(docs).collect()}
    assert len(found) == len(rows) and found[0]._hash == 1
    for doc_id, text in rows:
        expected = own(doc_id) + "\n\nshort" if doc_id < 8 else "" if doc_id == 92 else text
        assert found[doc_id].text == expected
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_pages_with_many_shared_lines_are_different_documents(spark):
    # Made-up pages: 40 short lines that all have, and one long line of their own.
    menu = "\n".join(f"go to {a}{b} section" for a in "abcdefgh" for b in "pqrst")
    own = ["own " + " ".join(random.Random(n).choices(["red", "green", "blue", "white"], k=300)) for n in range(20)]
    docs = spark.createDataFrame([(n, f"{menu}\n{text}") for n, text in enumerate(own)], "doc_id long, text string")
    assert {row.doc_id: row.text for row in line_templates.drop_recurring_lines(docs).collect()} == dict(enumerate(own))


def test_lines_recur_with_other_words_in_their_fields(spark):
    # Made-up names and lines.
    names = ["Anna", "Peter", "Olaf", "Mina", "Jo", "Kim"]
    parts = ["Sports", "News", "Travel", "Food", "Music", "Books"]
    prose = ["it was late when they came home", "it was a cold and windy morning", "it was never his plan to stay",
             "it was her brother who had called", "it was not far from the river", "it was all they could carry away"]
    prose = [f"{text}\nThe | {text.replace(' ', 'x')} | {text[7:10]}{n} | y{n * 'z'}" for n, text in enumerate(prose)]
    docs = spark.createDataFrame([(n, f"Welcome back, {names[n]}\nPosted by {names[n]} in {parts[n]}\n{prose[n]}") for n in range(6)],
                                 "doc_id long, text string")
    assert {row.doc_id: row.text for row in line_templates.drop_recurring_lines(docs).collect()} == dict(enumerate(prose))


def test_targets_are_reshared_below_their_limit():
    assert source_mixing.fill_targets([10, 100, 1000], [1, 2, 3], 3) == [30, 300, 780]
    assert source_mixing.fill_targets([], [], 3) == []


def test_shards_deal_every_block_once():
    quotas = np.array([50, 7, 1000, 0])
    ends = np.zeros(4, int)
    for shard in range(13):
        first, held = source_mixing.shard_blocks(quotas, 13, shard, seed=5)
        assert (first == ends).all()
        ends = first + held
    assert (ends == quotas).all()


def test_mix_comes_near_its_targets_and_reruns_agree(spark, small_dir, odd_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    shares = source_mixing.document_shares(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by_source = shares.groupby("source").agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_source["size"] == by_source["source_size"]).all() and (shares["taken"] <= 3 * shares["size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 0.05 * by_source["target"]).all()
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet")
    runs = [sorted(map(tuple, source_mixing.document_shares(some).collect())) for some in (odd, odd.repartition(5))]
    assert runs[0] == runs[1] and len(runs[0]) == odd.count()
    assert source_mixing.document_shares(odd.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_id_share_what_is_taken(spark):
    # Made-up rows: sources `a` and `b` have the same words; `b` weighs twice as much.
    rows = [(1, "a", "one two three four")] * 3 + [(None, "a", "five six")] * 2 + [(1, "b", "seven")] + [(n, "b", "w " * 5) for n in range(2, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = source_mixing.document_shares(docs).collect()
    assert len(found) == len(rows) and all(row.taken % row.size == 0 and row.taken <= 3 * row.size for row in found)
    mixed, _ = source_mixing.mix(docs, lambda names: [1, 2])
    assert sum(row.taken for row in found) == mixed.agg(F.sum(source_mixing.word_count(F.col("text")))).first()[0] > 0


def test_pipeline_runs_over_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns, name
    result = corpus_pipeline.run(spark, odd_dir)
    assert 0 < result.select("doc_id").distinct().count() < docs.count() and "token_ids" in result.columns
