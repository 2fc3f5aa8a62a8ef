"""Benchmark questions in documents, also with other numbers, names and units.

DataFrame functions only. Texts become templates, in which typed placeholders stand for what
a rewritten question changes. Windows of template words are joined by their hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemetrics.session import materialize

WINDOW_WORDS = 8
#: A window with fewer plain words than this says too little.
MIN_PLAIN_WORDS = 4
#: Share of a question's windows that a document must hold.
MIN_COVERAGE = 0.5
#: So many words may be added or left out between two windows of an occurrence.
MAX_SHIFT = 8
#: Window hashes or document ids are broadcast up to this number, else joined by shuffle.
BROADCAST_ROWS = 1_000_000

UNITS = "mm|cm|km|mg|kg|ml|kb|mb|gb|min|miles?|met(?:er|re)s?|feet|inch(?:es)?|grams?|tons?|lit(?:er|re)s?|hours?|minutes?|seconds?|days?|weeks?|months?|years?|percent|dollars?|euros?|pounds?|cents?"
MARK = "\x01"


def template_words(text: Column) -> Column:
    """The words of a text in lower case; those that start with MARK are placeholders: its
    next character tells the type, and the value follows.

    Numbers are n, units after a number u, and capitalised words p. Those at the start of a
    sentence count too, as a name there looks like any other word.
    """
    text = F.coalesce(text, F.lit(""))
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}\p{N}])(\p{Lu}\p{L}+)", f"{MARK}p$1")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}.,])(\p{N}+(?:[.,]\p{N}+)*)", f"{MARK}n$1")
    text = F.regexp_replace(text, rf"(?<=\p{{N}} ?)(?i)({UNITS})(?![\p{{L}}\p{{N}}])", f" {MARK}u$1")
    words = F.split(F.lower(text), rf"(?:[^\p{{L}}\p{{M}}\p{{N}}.,{MARK}]|[.,](?!\p{{N}}))+")
    return F.array_remove(words, "")


def _is_slot(word: Column) -> Column:
    return F.startswith(word, F.lit(MARK))


def _is_name(word: Column) -> Column:
    return F.startswith(word, F.lit(f"{MARK}p"))


def _value(word: Column) -> Column:
    """The word as written, in lower case."""
    return F.when(_is_slot(word), F.substring(word, 3, 1_000_000)).otherwise(word)


def with_windows(texts: DataFrame) -> DataFrame:
    """``texts`` with words, and the hashes of each run of WINDOW_WORDS template words: in
    windows with placeholders for names, in named with the names as they are.

    Hashes of 1, 2 and 4 words are combined in pairs, so a window costs three hashes. Texts
    with fewer words have no window. Explode the windows with an outer generator: for others
    Spark repeats the whole expression in a filter on empty arrays.
    """
    df = texts.withColumn("words", template_words(F.col("text"))).drop("text")
    kind = F.transform("words", lambda w: F.xxhash64(F.when(_is_slot(w), F.left(w, F.lit(2))).otherwise(w)))
    named = F.transform(
        "words", lambda w: F.xxhash64(F.when(_is_slot(w) & ~_is_name(w), F.left(w, F.lit(2))).otherwise(_value(w)))
    )
    df = df.withColumns({"windows": kind, "named": named})
    width = 1
    while width < WINDOW_WORDS:
        left = F.greatest(F.size("words") - (2 * width - 1), F.lit(0))
        df = df.withColumns(
            {
                c: F.zip_with(F.slice(c, 1, left), F.slice(c, 1 + width, left), lambda a, b: F.xxhash64(a, b))
                for c in ("windows", "named")
            }
        )
        width *= 2
    return df


def _placed_windows(texts: DataFrame, key: str) -> DataFrame:
    """One row per window: its position, both hashes, and its words."""
    placed = F.transform(
        "windows",
        lambda window, at: F.struct(
            at.alias("at"),
            window.alias("window"),
            F.get("named", at).alias("named"),
            F.slice("words", at + 1, WINDOW_WORDS).alias("words"),
        ),
    )
    return with_windows(texts).select(key, F.inline_outer(placed))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_at, clear, slots, window) for each hash by which an item can be found.

    A hash with too many placeholders says too little. ``clear`` tells whether the window can
    be found with other names. Slots have the offset and value of each placeholder.
    """
    placed = _placed_windows(benchmark.where("item_id is not null").select("item_id", "text"), "item_id")
    most = WINDOW_WORDS - MIN_PLAIN_WORDS
    clear = F.size(F.filter("words", _is_slot)) <= most
    clear_named = F.size(F.filter("words", lambda w: _is_slot(w) & ~_is_name(w))) <= most
    slots = F.filter(
        F.transform("words", lambda w, k: F.struct(k.alias("k"), _value(w).alias("value"), _is_slot(w).alias("is_slot"))),
        lambda s: s["is_slot"],
    )
    hashes = F.when(clear, F.array_distinct(F.array("window", "named"))).when(clear_named, F.array("named"))
    items = placed.select("item_id", F.col("at").alias("item_at"), clear.alias("clear"), slots.alias("slots"), F.explode_outer(hashes).alias("window"))
    return items.where("window is not null")


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _agreed(pairs: Column) -> Column:
    """Those of ``pairs`` (place, item, doc) whose item value stands for this document value in
    more than half of its places."""
    return F.filter(
        pairs,
        lambda p: 2 * F.size(F.filter(pairs, lambda q: (q["item"] == p["item"]) & (q["doc"] == p["doc"])))
        > F.size(F.filter(pairs, lambda q: q["item"] == p["item"])),
    )


def _plain_text(text: Column) -> Column:
    """All words of a text as written, in lower case, each between two spaces."""
    return F.concat(F.lit(" "), F.array_join(F.transform(template_words(text), _value), " "), F.lit(" "))


def _verbatim_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame | None:
    """(doc_id, item_id) of the items that documents hold word for word; None without items.

    The first words of an item, at most a window of them, find the documents by their hash; the
    whole text then decides. There are few widths of such beginnings, and each costs one hash
    per word of a document.
    """
    words = F.split(F.trim("plain"), " ")
    items = benchmark.select("item_id", _plain_text(F.col("text")).alias("plain")).where(F.size(words) >= MIN_PLAIN_WORDS)
    width = F.least(F.size(words), F.lit(WINDOW_WORDS))
    items = materialize(items.select("*", width.alias("width"), F.xxhash64(width, F.slice(words, F.lit(1), width)).alias("key")))
    widths = [r["width"] for r in items.select("width").distinct().orderBy("width").collect()]
    if not widths:
        return None
    texts = docs.where("doc_id is not null").select("doc_id", _plain_text(F.col("text")).alias("doc"))
    spoken = F.split(F.trim("doc"), " ")

    def keys(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size("spoken") - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.lit(n), F.slice("spoken", i, F.lit(n))))

    found = texts.select("doc_id", spoken.alias("spoken")).select("doc_id", F.explode_outer(F.array_distinct(F.concat(*map(keys, widths)))).alias("key"))
    met = materialize(found.join(_small(items.select("key", "item_id")), "key").select("doc_id", "item_id").distinct())
    held = texts.join(_small(met), "doc_id").join(_small(items.select("item_id", "plain")), "item_id")
    return held.where(F.contains("doc", "plain")).select("doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, rewritten) for each benchmark item found in a document.

    coverage is the share of the item's windows that the document holds in about the same
    order and distance: words may be added or left out between them, up to MAX_SHIFT at a time.
    Equal values of the item must stand for equal values in the document. Where one stands for
    several, windows count only with the one that it has in most places. rewritten tells
    whether a value differs.

    Items shorter than a window, and those that consist mostly of numbers, units and names, are
    found word for word only; items of fewer than MIN_PLAIN_WORDS words say too little and
    aren't searched for. Null texts and rows without an id hold nothing; rows that share an id
    are taken together.
    """
    items = materialize(_item_windows(benchmark))
    others = benchmark.where("item_id is not null").join(items.select("item_id").distinct(), "item_id", "left_anti")
    verbatim = _verbatim_leaks(docs, others)
    known = _small(items.select("window").distinct())
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    windows = with_windows(texts).select("doc_id", F.explode_outer(F.array_union("windows", "named")).alias("window"))
    suspects = windows.join(known, "window", "left_semi").select("doc_id").distinct()
    suspects = _small(materialize(suspects))
    placed = _placed_windows(texts.join(suspects, "doc_id", "left_semi"), "doc_id")
    placed = placed.select(
        "doc_id", "at", F.transform("words", _value).alias("words"), F.explode_outer(F.array_distinct(F.array("window", "named"))).alias("window")
    )
    pairs = F.transform(
        "slots",
        lambda s: F.struct((F.col("item_at") + s["k"]).alias("place"), s["value"].alias("item"), F.get("words", s["k"]).alias("doc")),
    )
    met = placed.join(_small(items), "window").select(
        "doc_id", "item_id", "item_at", "clear", (F.col("at") - F.col("item_at")).alias("shift"), pairs.alias("pairs")
    )
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    met = met.withColumn("apart", (F.col("shift") - F.lag("shift").over(by_shift) > MAX_SHIFT).cast("int"))
    met = met.withColumn("part", F.coalesce(F.sum("apart").over(by_shift), F.lit(0)))
    found = met.groupBy("doc_id", "item_id", "part").agg(F.collect_set(F.struct("item_at", "clear", "pairs")).alias("met"))
    found = found.withColumn("agreed", _agreed(F.array_distinct(F.flatten("met.pairs"))))
    found = found.withColumn("met", F.filter("met", lambda m: F.size(F.array_except(m["pairs"], F.col("agreed"))) == 0))
    lengths = items.groupBy("item_id").agg(
        F.count_distinct("item_at").alias("n_windows"), F.count_distinct(F.when(F.col("clear"), F.col("item_at"))).alias("n_clear")
    )
    n_found = F.size(F.array_distinct("met.item_at"))
    n_found_clear = F.size(F.array_distinct(F.filter("met", lambda m: m["clear"])["item_at"]))
    share_clear = F.when(F.col("n_clear") > 0, n_found_clear / F.col("n_clear"))
    leaks = (
        found.join(lengths, "item_id")
        .withColumn("coverage", F.greatest(n_found / F.col("n_windows"), share_clear))
        .where(F.col("coverage") >= MIN_COVERAGE)
        .withColumn("rewritten", F.exists(F.flatten("met.pairs"), lambda p: p["item"] != p["doc"]))
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.min("rewritten").alias("rewritten"))
    )
    if verbatim is None:
        return leaks
    return leaks.unionByName(verbatim.select("*", F.lit(1.0).alias("coverage"), F.lit(False).alias("rewritten")))
