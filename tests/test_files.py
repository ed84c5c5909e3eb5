import json
import os

from pyspark.sql import functions as F

from tallyhouse.sources import files as fs


def _write(path, text, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


def test_line_numbers_exact_across_splits(spark, tmp_path):
    root = tmp_path / "stage"
    expected = {}
    for k in range(3):
        lines = [f"row{k}_{i};{i};x" for i in range(1, 3001)]
        _write(str(root / f"part{k}.csv"), "\n".join(lines) + "\n")
        expected.update({(f"part{k}.csv", i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # many splits per file
    try:
        got = {(os.path.basename(r.file_path), r.line_no): r.line for r in fs.numbered_lines(spark, str(root)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_read_delimited_quotes_headers_and_separators(spark, tmp_path):
    # made-up rows for the test
    _write(str(tmp_path / "a" / "orders.csv"), 'id|name|note\n1|"Smith, J"|"a|b"\n2||\n3|x\n')
    df = fs.read_delimited(spark, str(tmp_path / "a"), sep="|", n_fields=3, header_lines=1)
    rows = sorted((r.line_no, r.c1, r.c2, r.c3) for r in df.collect())
    assert rows == [(2, "1", "Smith, J", "a|b"), (3, "2", "", ""), (4, "3", "x", None)]
    _write(str(tmp_path / "b" / "caret.txt"), "k1=v1\r\n^k2=v2^k3=v3")
    got = fs.read_delimited(spark, str(tmp_path / "b"), sep="=", n_fields=2, line_sep="^").collect()
    assert sorted((r.line_no, r.c1, r.c2) for r in got) == [(1, "k1", "v1\r\n"), (2, "k2", "v2"), (3, "k3", "v3")]
    _write(str(tmp_path / "c" / "crlf.csv"), "h1\nh2\n a ; b \n\n c ;d\n", newline="\r\n")
    got = fs.read_delimited(spark, str(tmp_path / "c"), sep=";", n_fields=2, header_lines=2, trim=True,
                            skip_blank=True).collect()
    assert sorted((r.line_no, r.c1, r.c2) for r in got) == [(3, "a", "b"), (5, "c", "d")]


def test_json_documents_and_arrays(spark, tmp_path):
    docs = [{"id": 1, "user": {"id": 7}}, {"id": 2, "Entities": None}]
    _write(str(tmp_path / "docs" / "d.json"), "\n".join(json.dumps(d) for d in docs) + "\n")
    df = fs.read_json_documents(spark, str(tmp_path / "docs"))
    ids = sorted(r[0] for r in df.select(F.try_variant_get("doc", "$.id", "int")).collect())
    assert ids == [1, 2]
    _write(str(tmp_path / "arr" / "authors.json"), json.dumps([{"AUTHOR_UID": 1}, {"AUTHOR_UID": 2}, {"AUTHOR_UID": 3}]))
    arr = fs.read_json_array(spark, str(tmp_path / "arr"))
    got = sorted((r.element_index, r.uid) for r in arr.select(
        "element_index", F.try_variant_get("doc", "$.AUTHOR_UID", "int").alias("uid")).collect())
    assert got == [(0, 1), (1, 2), (2, 3)]


def test_directory_table_lists_without_reading(spark, tmp_path):
    _write(str(tmp_path / "s" / "x" / "one.csv"), "abc\n")
    _write(str(tmp_path / "s" / "two.png"), "pretend image")
    rows = sorted((r.relative_path, r.size_bytes) for r in fs.directory_table(spark, str(tmp_path / "s")).collect())
    assert rows == [("/two.png", 13), ("/x/one.csv", 4)]
    only_csv = fs.directory_table(spark, str(tmp_path / "s"), pattern="*.csv").collect()
    assert [r.relative_path for r in only_csv] == ["/x/one.csv"]


def test_typed_read_with_json_field(spark, tmp_path):
    # made-up menu rows for the test
    _write(str(tmp_path / "menu" / "m.csv"),
           'menu_id,name,metrics\n1,Latte,"{""ingredients"":[""milk"",""espresso""]}"\n2,Cone,\n')
    df = fs.read_typed_delimited(spark, str(tmp_path / "menu"), "menu_id long, name string, metrics string",
                                 json_fields=["metrics"])
    got = sorted((r.menu_id, r.n) for r in df.select(
        "menu_id", F.array_size(F.try_variant_get("metrics", "$.ingredients", "array<string>")).alias("n")).collect())
    assert got == [(1, 2), (2, None)]


def test_unquoted_fields_keep_quote_characters(spark, tmp_path):
    _write(str(tmp_path / "q" / "raw.txt"), 'a%"b%c\n')
    got = fs.read_delimited(spark, str(tmp_path / "q"), sep="%", n_fields=3, quote=None).collect()
    assert [(r.c1, r.c2, r.c3) for r in got] == [("a", '"b', "c")]


def test_invalid_utf8_is_replaced_or_rejected(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # made-up bytes for the test: the second line holds an invalid UTF-8 sequence
    (folder / "f.txt").write_bytes(b"ok%1\nbad\xff\xfe%2\nfine%3\n")
    replaced = sorted((r.line_no, r.c1) for r in fs.read_delimited(spark, str(folder), sep="%", n_fields=2).collect())
    assert replaced[1][1].startswith("bad") and "�" in replaced[1][1]
    kept = sorted(r.line_no for r in fs.read_delimited(spark, str(folder), sep="%", n_fields=2,
                                                       reject_invalid=True).collect())
    assert kept == [1, 3]
