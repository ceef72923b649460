"""Benchmark items that occur in documents, in any case, with words put in or left out, or with other numbers, names or units.

Windows of six words are hashed and joined, all of an item with all of a document, in two forms: the
words in lower case, and a template in which numbers, names (any word with a capital) and units are
typed placeholders. Items of fewer than six words have one window of their own length. Hits of one
item whose offsets differ by a few words make one place. There, every item word is compared with the
document's word at the offset of the nearest hit: enough words must agree, and one value of the item
must always stand for the same value in the document. All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.lookup import with_ids, with_own_ids
from strata.sources.tables import read_table

WINDOW = 6
#: Words by which the offset may change between neighbouring hits of one place.
DRIFT = 5
LEAST_SHARE = 0.6
#: A part of a long item counts from this many words and this share on, so that half an item does.
PART_WORDS, PART_SHARE = 13, 0.45
#: Plain words that a template window of an item needs, so that rows of figures or names propose nothing.
LEAST_PLAIN = 3
#: Words that an item needs before a document is removed for it.
TELLING_WORDS = 8
#: Item windows that may be sent to every executor, at 16 bytes each.
BROADCAST_WINDOWS = 500_000
NUMBER, NAME, UNIT = 1, 2, 3
UNITS = "% km m cm mm miles meters metres kg g mg lb oz liters litres ml seconds minutes hours days weeks months years dollars euros cents percent degrees".split()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text; null has one empty word."""
    return F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+")


def folded(text: Column) -> Column:
    """Lower case, equal for a text and its copy in capitals (``ß`` and ``SS`` too)."""
    return F.lower(F.upper(text))


def _template_word(word: Column) -> Column:
    first = F.ascii(word)
    return (
        F.when(first.between(36, 57) & (first != 40), F.lit(NUMBER).cast("long"))
        .when(first.between(65, 90) | first.between(192, 222), F.lit(NAME).cast("long"))
        .when(word.isin(UNITS), F.lit(UNIT).cast("long"))
        .otherwise(F.xxhash64(word))
    )


def template(tokens: Column) -> Column:
    """Hashes of words, with one code for all numbers, one for all words with a capital, one for units."""
    return F.transform(tokens, _template_word)


def literal(text: Column) -> Column:
    """Hashes of the lower-case words of a text."""
    return F.transform(words(folded(text)), lambda word: F.xxhash64(word))


def document_windows(text: Column, lengths: list[int]) -> Column:
    """Hashes of the windows that begin at each word: for both forms and every length, one for each word in turn.

    At the end of the text, windows are shorter.
    """

    def runs(codes: Column) -> Column:
        def of_length(length: int) -> Column:
            return F.transform(F.sequence(F.lit(1), F.size(codes)), lambda k: F.xxhash64(F.slice(codes, k, length)))

        return F.concat(*map(of_length, lengths))

    return F.concat(_let(literal(text), runs), _let(template(words(text)), runs))


def item_windows(text: Column) -> Column:
    """Hashes of the windows of an item in both forms, null for template windows with too few plain words."""

    def runs(codes: Column, least_plain: int) -> Column:
        def one(k: Column) -> Column:
            run = F.slice(codes, k, WINDOW)
            return F.when(F.size(F.filter(run, lambda c: ~c.between(NUMBER, UNIT))) >= least_plain, F.xxhash64(run))

        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(codes) - WINDOW + 1, F.lit(1))), one)

    return F.concat(_let(literal(text), lambda codes: runs(codes, 0)), _let(template(words(text)), lambda codes: runs(codes, LEAST_PLAIN)))


def _places(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, runs``: for each place, the offsets of its hits with the item words from ``first`` to ``last`` between them."""
    length = F.size(words(F.col("text")))
    asked = items.select("item_id", length.alias("length"), F.posexplode(item_windows(F.col("text"))).alias("pos", "window")).where("window is not null")
    asked = asked.select("item_id", "length", (F.col("pos") % F.greatest(F.col("length") - WINDOW + 1, F.lit(1))).alias("at"), "window").distinct().checkpoint()
    lengths = sorted({WINDOW} | {r.length for r in asked.where(F.col("length") < WINDOW).select("length").distinct().collect()})
    held = texts.select("doc_id", F.size(words(F.col("text"))).alias("size"), F.posexplode(document_windows(F.col("text"), lengths)).alias("pos", "window"))
    asked_side = F.broadcast(asked) if asked.count() <= BROADCAST_WINDOWS else asked
    hits = held.join(asked_side, "window").select("doc_id", "item_id", "length", "at", (F.col("pos") % F.col("size") - F.col("at")).alias("offset"))
    runs = hits.groupBy("doc_id", "item_id", "length", "offset").agg(
        F.min("at").alias("first"), (F.max("at") + F.least(F.col("length"), F.lit(WINDOW)) - 1).alias("last")
    )
    by_offset = Window.partitionBy("doc_id", "item_id").orderBy("offset")
    drift = F.when(F.col("length") < WINDOW, 0).otherwise(DRIFT)
    begins = runs.withColumn("begins", F.coalesce(F.col("offset") - F.lag("offset").over(by_offset) > drift, F.lit(True)).cast("int"))
    numbered = begins.withColumn("place", F.sum("begins").over(by_offset))
    return numbered.groupBy("doc_id", "item_id", "place").agg(F.collect_list(F.struct("first", "last", "offset")).alias("runs")).drop("place")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, share, changed_values`` for each place of an item in a document.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. ``first_word`` counts from
    0, ``share`` is the part of the item's words found there (0.6 or more, or 0.45 or more if
    that is at least 13 words), and ``changed_values`` the number of distinct item values that the
    document replaces. A place needs six words in a row that agree in any case, or six template words
    with at least three plain ones; an item of fewer than six words must be there as a whole, and is
    then reported wherever it stands, even if it is a single common word. Null, empty and blank texts
    match nothing; equal items are reported each, repeated rows once. Other columns are ignored.
    """
    items = benchmark.select("item_id", F.btrim(F.col("text").cast("string"), F.lit(" \t\n\x0b\f\r")).alias("text")).where("text <> ''").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    places = _places(texts, items).checkpoint()

    found = with_ids(texts, places.select("doc_id")).select("doc_id", words(F.col("text")).alias("held_words"))
    item_words = items.select("item_id", words(F.col("text")).alias("item_words"))
    pairs = places.join(item_words, "item_id").join(found, "doc_id")

    def nearest(word: Column, k: Column) -> Column:
        def by(run: Column) -> Column:
            held = F.coalesce(F.get("held_words", run["offset"] + k), F.lit(""))
            away = F.greatest(run["first"] - k, k - run["last"], F.lit(0))
            return F.struct(away.alias("away"), (folded(held) != folded(word)).alias("differs"), (run["last"] - run["first"]).alias("length"), held.alias("held"))

        return F.struct(word.alias("item"), F.array_min(F.transform("runs", by)).alias("by"))

    def compared(w: Column) -> Column:
        item, held = w["item"], w["by"]["held"]
        asked = _template_word(item)
        return F.struct(
            folded(item).alias("item"),
            folded(held).alias("held"),
            (asked == _template_word(held)).alias("alike"),
            asked.between(NUMBER, UNIT).alias("slot"),
            (w["by"]["away"] == 0).alias("inside"),
        )

    start = F.array_min(F.transform("runs", lambda r: F.struct(r["first"], r["offset"].alias("offset"))))["offset"]
    # Text that begins with white space has an empty first word, and an item may begin before its document.
    first_word = F.greatest(start - (F.get("held_words", F.lit(0)) == "").cast("int"), F.lit(0))
    aligned = pairs.select("doc_id", "item_id", first_word.alias("first_word"), F.transform(F.transform("item_words", nearest), compared).alias("aligned"))
    inner = F.filter("aligned", lambda w: w["inside"] & w["alike"] & w["slot"])
    slotted = aligned.withColumn("slots", F.array_distinct(F.transform(inner, lambda w: F.struct(w["item"].alias("item"), w["held"].alias("held")))))

    def same(w: Column) -> Column:
        """Beyond the hits, another value counts only if it doesn't contradict those between them."""
        return (w["item"] == w["held"]) | (w["alike"] & ~F.exists("slots", lambda s: (s["item"] == w["item"]) & (s["held"] != w["held"])) | (w["alike"] & w["inside"]))

    judged = slotted.select(
        "doc_id",
        "item_id",
        "first_word",
        F.size("aligned").alias("length"),
        F.filter("aligned", same).alias("same"),
        (F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))).alias("consistent"),
    ).where("consistent")
    changed = F.array_distinct(F.transform(F.filter("same", lambda w: w["item"] != w["held"]), lambda w: w["item"]))
    measured = judged.select("doc_id", "item_id", "first_word", (F.size("same") / F.col("length")).alias("share"), F.size(changed).alias("changed_values"), F.size("same").alias("n"))
    enough = (F.col("share") >= LEAST_SHARE) | ((F.col("share") >= PART_SHARE) & (F.col("n") >= PART_WORDS))
    return measured.where(enough).drop("n").distinct()


def without_items(docs: DataFrame, benchmark: DataFrame, least_words: int = TELLING_WORDS) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any other columns) that hold no benchmark item.

    Items of fewer than ``least_words`` words remove nothing: such phrases occur in ordinary texts.
    Rows that share an id or have none are judged each by its own text.
    """
    telling = benchmark.where(F.size(F.filter(words(F.col("text").cast("string")), lambda w: w != "")) >= least_words)
    rows = with_own_ids(docs)
    return with_ids(rows, contaminated(rows, telling).select("doc_id"), "left_anti").select("row.*")


def run_contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of benchmark items in all documents."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
