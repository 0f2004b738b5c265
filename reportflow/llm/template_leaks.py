"""Benchmark questions in training text, also with their numbers, names or units changed.

Texts are read as templates: a number, a unit after a number and a name of one or more words each
count only as a placeholder of their type. Windows of template words from the benchmark are looked
up among the windows of every document. Where enough windows of a question lie together in a
document, the words behind their placeholders are compared: a question with new values uses each
new value consistently in place of an old one, and a chance likeness does not.

Questions that are too short for a window, or are mostly placeholders, are looked up word by word
as they are written.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportflow.llm.tables import stored, unused

WINDOW = 8
# A document holds a question if it has this share of the question's windows in one place, or this
# many of them.
MIN_SHARE = 0.5
MIN_WINDOWS = 24
# Words added or left out move the rest of a question. Windows count together if they are moved by
# at most so many words against each other, and by at most half the question's length, so that two
# copies in a row stay apart.
MAX_MOVE = 16
# Words with an ending that closes a sentence keep it, so that the next word is known to open one.
TOKEN = r"\p{L}[\p{L}\p{M}]*+[.!?:]?|[0-9]++(?:[.,][0-9]++)*"
# For questions looked up as written: words, numbers and signs of arithmetic.
WRITTEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*|[\p{Sm}*/^%-]"
UNITS = (
    "mm cm m km in ft yd mi miles mile meters metres kilometers kilometres inches feet yards mg g kg t lb lbs oz grams kilograms "
    "pounds ounces tons ml l liters litres gallons s sec seconds min minutes h hours days weeks months years percent dollars euros "
    "cents usd eur gbp mph kmh kw kwh w v a hz degrees"
).split()
NUMBER, UNIT, NAME = "#number", "#unit", "#name"


def _word(token: Column) -> Column:
    return F.lower(F.rtrim(token, F.lit(".!?:")))


def template(tokens: Column) -> Column:
    """The template words of an array of tokens: placeholders, or the words in lower case.

    A name is a capitalised word that does not open a sentence.
    """

    def read(token: Column, at: Column) -> Column:
        before = F.try_element_at(tokens, at)
        first, second = F.substring(token, 1, 1), F.substring(token, 2, 1)
        is_name = (first != F.lower(first)) & (second == F.lower(second)) & (F.length(token) > 2) & ~F.rlike(before, F.lit("[.!?:]$"))
        return (
            F.when(first.between("0", "9"), NUMBER)
            .when((at > 0) & is_name, NAME)
            .when((at > 0) & F.substring(before, 1, 1).between("0", "9") & _word(token).isin(UNITS), UNIT)
            .otherwise(_word(token))
        )

    return F.transform(tokens, read)


def _opens(words: Column, at: Column) -> Column:
    """Whether the template word at a place is anything but the next word of a longer name."""
    return (F.get(words, at) != NAME) | F.coalesce(F.get(words, at - 1) != NAME, F.lit(True))


def with_windows(texts: DataFrame, text: str, *keep: str) -> DataFrame:
    """Add ``tokens``, their template words as ``typed``, ``words`` and ``windows``.

    In ``words``, a name of several words is one placeholder; ``windows`` has the hash of each
    ``WINDOW`` of them. Each is a column of its own, so that it is computed once per text and not
    once per word. Take the windows apart with ``posexplode_outer``: for ``posexplode``, the
    optimizer adds a filter on their number, which would compute all of this again inside itself.
    """
    tokens = texts.select(*keep, _tokens(F.col(text)).alias("tokens"))
    typed = tokens.select(*keep, "tokens", template(F.col("tokens")).alias("typed"))
    words = typed.select("*", F.filter("typed", lambda w, at: _opens(F.col("typed"), at)).alias("words"))
    hashes = words.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("_hashes"))
    size = F.size("_hashes") - WINDOW + 1
    starts = F.when(size > 0, F.sequence(F.lit(1), F.greatest(size, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, F.lit(WINDOW))))
    return hashes.select(*keep, "tokens", "typed", "words", windows.alias("windows"))


def with_values(texts: DataFrame, name: str) -> DataFrame:
    """Replace ``tokens`` and ``typed`` by what is written at each of the template's ``words``."""
    starts = F.array_compact(F.transform("typed", lambda w, at: F.when(_opens(F.col("typed"), at), at)))
    placed = texts.withColumn("_starts", starts)

    def value(start: Column, at: Column) -> Column:
        end = F.coalesce(F.get("_starts", at + 1), F.size("tokens"))
        return F.array_join(F.transform(F.slice("tokens", start + 1, end - start), _word), " ")

    return placed.withColumn(name, F.transform("_starts", value)).drop("tokens", "typed", "_starts")


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def row_key(key: str, text: str) -> Column:
    """Identifies a document by its key and text, so that null and repeated keys do no harm."""
    return F.xxhash64(F.col(key).cast("string"), F.col(text))


def read_questions(benchmark: DataFrame, item: str, text: str) -> DataFrame:
    """The questions with their words, values and windows, each as written and in capitals.

    In capitals, names are not told from other words. That finds copies written all in capitals
    or all in small letters. ``question`` identifies a question in one of its spellings.
    """
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(item).alias("item"), F.col(text).alias("_text")).distinct()
    spelled = items.withColumn("as_written", F.lit(True)).unionByName(items.select("item", F.upper("_text").alias("_text"), F.lit(False).alias("as_written")))
    spelled = spelled.withColumn("question", F.xxhash64(F.col("item").cast("string"), "_text", "as_written"))
    return with_values(with_windows(spelled, "_text", "question", "item", "as_written", "_text"), "item_values").withColumnRenamed("words", "item_words")


def question_windows(questions: DataFrame) -> DataFrame:
    """Each question's windows in which at least half of the words are words, not placeholders."""
    plain = F.size(F.filter(F.slice("item_words", F.col("item_at") + 1, F.lit(WINDOW)), lambda w: ~w.startswith("#")))
    rows = questions.select("question", "item_words", F.posexplode_outer("windows").alias("item_at", "window"))
    return rows.where(F.col("window").isNotNull() & (plain * 2 >= WINDOW)).select("question", "item_at", "window")


def _together(hits: DataFrame, items: DataFrame) -> DataFrame:
    """The places where enough of a question's windows lie together.

    ``hits`` has one row per document, question and ``shift``, with the windows ``found`` at just
    that distance. Each shift is looked at with those near it; a window found at several of them
    counts at the nearest. ``matched`` lists the windows with their shifts.
    """
    place = ["row_key", "_key", "question"]
    # A shift meets all others in reach in its own strip, which holds no more than three strips' shifts.
    strip = F.floor(F.col("shift") / MAX_MOVE)
    near = hits.select(*place, "shift", "found", F.explode(F.array(strip - 1, strip, strip + 1)).alias("strip"))
    near = near.groupBy(*place, "strip").agg(F.sum(F.size("found")).alias("_n"), F.collect_list(F.struct("shift", "found")).alias("near"))
    enough = lambda n: (n >= MIN_SHARE * F.col("n_windows")) | (n >= MIN_WINDOWS)
    near = near.join(items.select("question", "n_windows", "n_words"), "question").where(enough(F.col("_n")))
    own = F.filter("near", lambda x: F.floor(x["shift"] / MAX_MOVE) == F.col("strip"))
    anchored = near.select(*place, "n_windows", "n_words", "near", F.explode(F.transform(own, lambda x: x["shift"])).alias("anchor"))
    each = anchored.select(*place, "n_windows", "n_words", "anchor", F.explode("near").alias("x"))
    each = each.where(F.abs(F.col("x.shift") - F.col("anchor")) <= F.least(F.lit(MAX_MOVE), F.floor(F.col("n_words") / 2)))
    each = each.select(*place, "n_windows", "anchor", F.col("x.shift").alias("shift"), F.explode("x.found").alias("item_at"))
    nearest = each.groupBy(*place, "n_windows", "anchor", "item_at").agg(F.min(F.struct(F.abs(F.col("shift") - F.col("anchor")), "shift"))["shift"].alias("shift"))
    joined = nearest.groupBy(*place, "n_windows", "anchor").agg(F.sort_array(F.collect_list(F.struct("shift", "item_at"))).alias("matched"))
    # What lies at one shift alone may be a copy even if something near it does not fit.
    alone = F.filter("matched", lambda m: m["shift"] == F.col("anchor"))
    views = joined.select(*place, "n_windows", F.explode(F.array_distinct(F.array("matched", alone))).alias("matched")).distinct()
    return views.where(enough(F.size("matched"))).withColumn("share", F.size("matched") / F.col("n_windows")).drop("n_windows")


def _written_windows(texts: DataFrame, text: str, size: Column, *keep: str) -> DataFrame:
    """The hashes of each ``size`` words as written, in small letters, with their places ``at``."""
    hashes = texts.select(*keep, F.transform(F.regexp_extract_all(F.lower(text), F.lit(WRITTEN), F.lit(0)), lambda w: F.xxhash64(w)).alias("_hashes"))
    sized = hashes.withColumn("size", size).where((F.col("size") > 0) & (F.size("_hashes") >= F.col("size")))
    starts = F.sequence(F.lit(1), F.size("_hashes") - F.col("size") + 1)
    return sized.select(*keep, "size", F.posexplode_outer(F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, F.col("size"))))).alias("at", "window"))


def _written_copies(texts: DataFrame, questions: DataFrame) -> DataFrame:
    """The documents that hold a question from its first word to its last, as written."""
    sought = stored(_written_windows(questions, "_text", F.least(F.size("_hashes"), F.lit(WINDOW)), "question", "item"), "leak-written")
    sizes = [row["size"] for row in sought.select("size").distinct().collect()]  # at most WINDOW of them
    places = _written_windows(texts, "_text", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")), "row_key", "_key")
    lengths = sought.groupBy("question").agg(F.count("*").alias("n_windows"))
    hits = places.join(sought.withColumnRenamed("at", "item_at"), ["size", "window"])
    hits = hits.groupBy("row_key", "_key", "question", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(F.countDistinct("item_at").alias("n_found"))
    return hits.join(lengths, "question").where("n_found = n_windows").select("row_key", "_key", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold benchmark questions: one row per document and question.

    Returns the document's ``row_key`` and key, the question's id, ``share`` (of its windows
    that were found), ``n_slots`` (numbers, units and names compared) and ``reworded`` (whether
    any of them differ). Questions without a window to search for are found where they stand word
    for word; one of a single word is held by every document with that word. Null texts hold
    nothing. Rows that repeat key and text count once.
    """
    questions = stored(read_questions(benchmark, item, item_text), "leak-questions")
    sought = stored(question_windows(questions), "leak-windows")
    items = questions.drop("windows", "_text").join(sought.groupBy("question").agg(F.count("*").alias("n_windows")), "question")
    items = items.withColumn("n_words", F.size("item_words")).withColumn("has_slots", F.exists("item_words", lambda w: w.startswith("#")))
    items = stored(items, "leak-items")
    texts = docs.select(row_key(key, text).alias("row_key"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    places = with_windows(texts, "_text", "row_key", "_key").select("row_key", "_key", F.posexplode_outer("windows").alias("at", "window"))
    hits = places.join(sought, "window").groupBy("row_key", "_key", "question", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found")
    )
    likely = _together(stored(hits, "leak-hits"), items).join(items.select("question", "item", "as_written", "has_slots"), "question")
    likely = stored(likely, "leak-places")

    # Questions without slots are settled. For the others, their documents are read once more.
    result = ["row_key", "_key", "item", "as_written", "share"]
    plain = likely.where(~F.col("has_slots")).select(*result, F.lit(0).alias("n_slots"), F.lit(False).alias("reworded"))
    open_ = likely.where("has_slots").select("row_key", "question", "share", "matched")
    read = texts.join(open_.select("row_key").distinct(), "row_key", "left_semi").dropDuplicates(["row_key"])
    read = with_values(with_windows(read, "_text", "row_key", "_key").drop("words", "windows"), "values")
    both = read.join(open_, "row_key").join(items, "question")

    def pairs(match: Column, at: Column) -> Column:
        """What the words of a window stand for, up to where the next window at this shift begins."""
        after = F.get("matched", at + 1)
        n = F.when(after["shift"] == match["shift"], F.least(F.lit(WINDOW), after["item_at"] - match["item_at"])).otherwise(WINDOW)
        places = F.sequence(match["item_at"], match["item_at"] + n - 1)
        return F.transform(places, lambda i: F.struct(F.get("item_words", i).alias("slot"), F.get("item_values", i).alias("old"), F.get("values", (i + match["shift"]).cast("int")).alias("new")))

    slots = both.withColumn("_pairs", F.flatten(F.transform("matched", pairs)))
    slots = slots.withColumn("slots", F.array_distinct(F.filter("_pairs", lambda p: p["slot"].startswith("#"))))
    # A name may be written in full once and in part later.
    differ = lambda p, q: (p["slot"] == q["slot"]) & (p["old"] == q["old"]) & ~F.arrays_overlap(F.split(p["new"], " "), F.split(q["new"], " "))
    checked = slots.where(~F.exists("slots", lambda p: F.exists("slots", lambda q: differ(p, q)))).select(
        *result, F.size("slots").alias("n_slots"), F.exists("slots", lambda p: p["old"] != p["new"]).alias("reworded")
    )
    settled = plain.unionByName(checked)
    short = questions.where("as_written").join(items.select("question"), "question", "left_anti")
    if not short.isEmpty():
        copies = _written_copies(texts, short)
        settled = settled.unionByName(copies.select("*", F.lit(True).alias("as_written"), F.lit(1.0).alias("share"), F.lit(0).alias("n_slots"), F.lit(False).alias("reworded")))
    found = settled.groupBy("row_key", F.col("_key").alias(key), F.col("item").alias(item))
    reworded = F.min(F.struct(~F.col("as_written"), "reworded"))["reworded"]
    return found.agg(F.max("share").alias("share"), F.max("n_slots").alias("n_slots"), reworded.alias("reworded"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that hold no benchmark question, with their own columns."""
    name = unused(docs, "_leak")
    leaks = stored(find_leaks(docs, benchmark, key, text).select(F.col("row_key").alias(name)).distinct(), "leaks")
    return docs.join(leaks, row_key(key, text) == F.col(name), "left_anti")
