"""Lines that recur across documents in everything but their variable fields.

Lines are parsed into a tree of fixed depth: first by their number of words, then by their leading
words, with typed fields (numbers, addresses, links, codes) generalised on the way. In each node,
the places where lines have many different words are fields too, if more places have the same word;
the leaf is the line with all its fields generalised. A leaf reached from several documents is boilerplate,
and its lines are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import stored
from tallyhouse.session import shared_root

LEADING_WORDS = 2  # these must be the same in all uses of a template

# What varies between uses of a template, and what stands for it; applied in this order. Each
# pattern starts only where a run of its characters starts, so very long words take linear time.
VARIABLE_FIELDS: tuple[tuple[str, str], ...] = (
    (r"(?<![A-Za-z])[A-Za-z]++://\S*+", "<link>"),
    (r"(?<!\S)[^\s@]++@\S++", "<address>"),
    (r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{8,}+(?![0-9A-Za-z])", "<code>"),
    (r"[0-9]++(?:[.,:/-][0-9]++)*+", "<number>"),
)


def template(line: Column) -> Column:
    """The line in lower case, with its variable fields generalised."""
    general = line
    for pattern, field in VARIABLE_FIELDS:
        general = F.regexp_replace(general, pattern, field)
    chosen = F.when(line.rlike("[0-9@]|://"), general).otherwise(line)
    return F.lower(F.trim(F.translate(chosen, "\t\u000b\f\r", "    ")))


def single_spaces(general: Column) -> Column:
    """The template with one space between words."""
    return F.when(general.contains("  "), F.regexp_replace(general, " +", " ")).otherwise(general)


def draw(general: Column) -> Column:
    """A line's rank in the draw for the line that stands for its document; the lowest wins.

    Equal lines have equal ranks, and a line wins as often as its share of the document's characters says.
    """
    even = (F.shiftrightunsigned(F.xxhash64(general), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.ln(even) / (F.char_length(general) + 1)


def tree_path(general: Column) -> Column:
    """A template's way through the tree: its number of words, leading words and leaf."""
    return F.struct((F.char_length(general) - F.char_length(F.replace(general, F.lit(" "), F.lit(""))) + 1).alias("words"),
                    F.xxhash64(F.substring_index(general, " ", LEADING_WORDS)).alias("lead"), F.xxhash64(general).alias("leaf"),
                    draw(general).alias("rank"))


def tree_paths(text: Column) -> Column:
    """Tree paths of all lines of a text; every template is made once and then read."""
    return F.transform(F.transform(F.transform(F.split(text, "\n", -1), template), single_spaces), tree_path)


def leaves_without_words(lines: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Leaves (words, lead, leaf) whose places with varying words are generalised too, with their new leaf as `general`.

    A place varies if it has `least` different words or more, none of them in most of the node's different lines,
    and if more places of the node have a word in common. Separators and typed fields are no such words.
    Lines are known by their hashes; only one line of each leaf in nodes with `least` leaves is looked up
    in `texts` (_hash, _again, _text).
    """
    node, leaf, place = ["words", "lead"], ["words", "lead", "leaf"], ["_hash", "_again", "_line"]
    leaves = lines.groupBy(*leaf).agg(F.min(F.struct(*place)).alias("at"))
    open_nodes = leaves.groupBy(*node).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).select(*node)
    wanted = stored(leaves.join(open_nodes, node, "left_semi").select(*leaf, "at.*"))
    found = texts.select("_hash", "_again", F.posexplode(F.split("_text", "\n", -1)).alias("_line", "line")).join(wanted, place)
    different = stored(found.groupBy(*leaf).agg(F.first("line").alias("line")).select(*leaf, template(F.col("line")).alias("general"))
                       .select(*leaf, F.split(single_spaces(F.col("general")), " ").alias("general")))
    words = different.select(*node, F.posexplode("general").alias("place", "word")).groupBy(*node, "place", "word").agg(F.count(F.lit(1)).alias("n"))
    places = (words.groupBy(*node, "place").agg(F.count(F.lit(1)).alias("different"), F.max(F.struct("n", "word")).alias("most"), F.sum("n").alias("all"))
              .withColumn("varies", (F.col("different") >= least) & (2 * F.col("most.n") <= F.col("all"))))
    same = F.count_if(~F.col("varies") & F.col("most.word").rlike(r"^[^<\p{L}]*+\p{L}"))
    varying = (places.groupBy(*node).agg(F.collect_set(F.when(F.col("varies"), F.col("place"))).alias("_varying"), same.alias("same"))
               .where((F.size("_varying") > 0) & (F.size("_varying") < F.col("same"))).drop("same"))
    fixed = F.transform("general", lambda word, at: F.when(F.array_contains("_varying", at), "").otherwise(word))
    return different.join(varying, node).select(*leaf, F.xxhash64(fixed).alias("general"))


def drop_recurring_lines(docs: DataFrame, text: str = "text", min_documents: int = 3, min_words: int = 3) -> DataFrame:
    """`docs` without the lines whose template recurs in `min_documents` different documents or more.

    Copies of a document count as one: a document is known by one of its other lines, drawn by hash
    and length, which whole and near copies share, so text is not lost for having been copied, while
    pages with the same short headers and footers are told apart by their own long text. Lines of
    fewer than `min_words` words recur by chance and stay, as blank lines do. A null text stays
    null, a text of nothing but recurring lines becomes empty, and every other text is unchanged.
    Repeated rows are treated alike; all rows and columns are kept.
    """
    shared_root(docs.sparkSession)  # makes sure that a checkpoint folder is known
    content = F.col(text)
    key = [F.xxhash64(content).alias("_hash"), F.xxhash64(content, F.lit("again")).alias("_again")]
    paths = docs.where(content.isNotNull()).select(*key, tree_paths(content).alias("_paths"))
    lowest = F.slice(F.array_sort(F.array_distinct(F.col("_paths.rank"))), 1, 2)
    lines = (paths.select("_hash", "_again", lowest.alias("_low"), F.posexplode_outer("_paths").alias("_line", "_path"))
             .where(F.col("_path.words") >= min_words)
             .select("_hash", "_again", "_line", "_path.words", "_path.lead", "_path.leaf",
                     F.when(F.get("_low", F.lit(0)) == F.col("_path.rank"), F.get("_low", F.lit(1)))
                     .otherwise(F.get("_low", F.lit(0))).alias("_document")))
    lines = stored(lines)
    node = ["words", "lead", "leaf"]
    general = leaves_without_words(lines, docs.where(content.isNotNull()).select(*key, content.alias("_text")), min_documents)
    lines = lines.join(stored(general), node, "left").withColumn("leaf", F.coalesce("general", "leaf")).drop("general")
    recurring = (lines.select(*node, "_document").distinct().groupBy(*node).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") >= min_documents).drop("_n"))
    drops = (lines.join(recurring, node, "left_semi").groupBy("_hash", "_again").agg(F.collect_set("_line").alias("_drop")))
    content = F.col("_row").getField(text)
    left = F.filter(F.split(content, "\n", -1), lambda _, number: ~F.array_contains("_drop", number))
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row")  # whatever its columns are called
    joined = docs.select(whole, *key).join(drops, ["_hash", "_again"], "left")
    kept = F.when(F.col("_drop").isNull(), content).otherwise(F.array_join(left, "\n"))
    return joined.select(*[kept.alias(name) if name == text else F.col("_row").getField(name).alias(name) for name in docs.columns])
