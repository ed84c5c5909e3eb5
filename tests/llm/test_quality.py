"""Rule ledger against plain Python, compression scores on held-out labels, lattice likelihoods."""

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import compression_quality, lattice_lm, rule_ledger
from tallyhouse.llm.vocabulary import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {at + step for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for step in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark, odd_dir):
    # Made-up texts beside the stored ones.
    own = spark.createDataFrame([(-1, None, 1), (-2, "", 1), (-3, "a b a b a b\n\na b a b a b\n \n", 1), (-3, "x # <y>|", 2)],
                                "doc_id long, text string, n_words int")
    docs = own.select("doc_id", "text").union(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text"))
    found = Counter(tuple(row)[:7] for row in rule_ledger.document_verdicts(docs).collect())
    expected = Counter()
    for row in docs.collect():
        measures = plain_measures(row.text or "")
        expected[(row.doc_id, *measures, measures[0] < 50 or 100 * measures[4] > 50 * measures[0])] += 1
    assert found == expected
    assert "n_words" in rule_ledger.measure(own).columns and rule_ledger.document_verdicts(docs.limit(0)).count() == 0


def test_ablations_count_what_each_rule_costs(spark):
    rules = (("short", "n < 2"), ("odd", "n % 2 = 1"))
    judged = rule_ledger.ledger(spark.createDataFrame([(1,), (3,), (4,), (0,)], "n long"), rules)
    rows = {row.rule: row for row in rule_ledger.ablations(judged, {"v": ("short", "odd")}, rules).collect()}
    assert (rows["short"].documents, rows["short"].rejected, rows["short"].failed_rule, rows["short"].only_by_rule) == (4, 3, 2, 1)
    assert (rows["odd"].failed_rule, rows["odd"].only_by_rule) == (2, 1)


def test_held_out_labels_are_predicted(spark, small_dir, odd_dir):
    docs, labels = (spark.read.parquet(f"{small_dir.replace('sf0.01', 'sf0.1')}/{name}.parquet") for name in ("documents", "labels"))
    scored = compression_quality.document_quality(docs, labels)
    held = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    good, bad = ([row.predicted for row in held if row.quality == kind] for kind in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.15
    odd = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("x"))
    none = compression_quality.fit(odd, labels.limit(0), "quality")
    assert {row.score for row in compression_quality.score(odd, none).collect()} == {0.5}


def test_lattice_sums_all_segmentations():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = lattice_lm.read_pieces(file.read())
    logs = dict(zip(pieces.keys.tolist(), pieces.logs.tolist()))

    def every_way(text):
        total = 0.0 if text else 1.0
        for end in range(1, len(text) + 1):
            log = logs.get(lattice_lm._hash(text[:end]), pieces.spelled * len(text[0].encode()) if end == 1 else None)
            total += math.exp(log) * every_way(text[end:]) if log is not None else 0
        return total

    words = ["the", "inn.", "ción", "日x", "zß", "ththe"]
    assert np.allclose(lattice_lm.log_probabilities(words, pieces), [math.log(every_way(lattice_lm.START + w)) for w in words])


def test_base_scores_equal_plain_counts(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = lattice_lm.document_likelihoods(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    tokens = {row.doc_id: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or "")), None] for row in docs.collect()}
    held = {doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(token for doc_id, some in tokens.items() if doc_id not in held for token in some)
    total = sum(counts.values())
    assert len(rows) == len(tokens)
    for row in rows:
        some = tokens[row.doc_id]
        base = sum(math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in some)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(some), total)
        assert row.n_known == sum(token in counts for token in some)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    assert lattice_lm.document_likelihoods(docs.limit(0), tokenizer_file("piece_bpe_32k.model")).count() == 0
