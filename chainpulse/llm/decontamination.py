"""Benchmark items in documents, also where their numbers and names were changed.

Numbers, units and names become placeholders of their type. What is left of a
text is its template, and documents are matched with items by windows of it. A
match counts only if the slots agree: wherever the item repeats a value, the
document repeats one as well. Neighbouring names are one value, and words may
have been added or dropped between the windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainpulse.operators.sizing import materialize, materialize_small

WINDOW_WORDS = 5
MIN_COVERED = 0.5
MAX_DRIFT = 8  # words added or dropped inside an item, at least so many are followed
# Placeholders start with a character that no text keeps.
_NUMBER, _UNIT, _NAME = "\x01number", "\x01unit", "\x01name"
_JOINT = "\x02"  # between the words of a name
_NAME_END = "(?=[\\s.,;:!?)'’]|$)"
_BLANKS = " \t\n\x0b\f\r"
_MARKS = ".,;:!?()[]{}\"'«»„“”’"

# Units of measure and currency that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l gal s sec min h hr hrs hour hours day days week weeks month months "
    "year years minute minutes second seconds meter meters metre metres kilometer kilometers kilometre kilometres "
    "mile miles inch inches foot feet gram grams kilogram kilograms pound pounds liter liters litre litres "
    "dollar dollars euro euros cent cents percent degrees"
).split()


def _words(text: Column) -> Column:
    """The words of a text; a blank one has none."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _text() -> Column:
    """The text, with neighbouring names joined to one word."""
    text = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("\x01"), F.lit(" "))
    return F.regexp_replace(text, f" (?=\\p{{Lu}}\\p{{Ll}}+{_NAME_END})(?<=[\\p{{Ll}}\\d,;] \\p{{Lu}}\\p{{Ll}}{{1,30}} )", _JOINT)


def _template() -> Column:
    """The text with placeholders, one word for each of its own, in small letters.

    A name is a capitalised word inside a sentence. The patterns start with the
    character that is rarest, and look back from there. Repeated groups give nothing
    back (``*+``): otherwise each repetition takes stack, and a list of thousands of
    numbers or names would end the executor.
    """
    marked = F.regexp_replace(_text(), f"(\\d\\s)(?:{'|'.join(UNITS)})(?=[\\s.,;:!?)]|$)", f"$1{_UNIT}")
    marked = F.regexp_replace(marked, f"\\p{{Lu}}(?<=[\\p{{Ll}}\\d,;] .)\\p{{Ll}}+(?:{_JOINT}\\p{{Lu}}\\p{{Ll}}+)*+{_NAME_END}", _NAME)
    return F.lower(F.regexp_replace(marked, "[+-]?\\d+(?:[.,:/-]\\d+)*+", _NUMBER))


def _plain(word: Column) -> Column:
    return F.btrim(word, F.lit(_MARKS))


def _windows(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """One row per window of ``size`` template words: id, ``place``, ``hash``; a shorter text is one window."""
    templates = rows.select(id_column, _words(_template()).alias("raw")).select(
        id_column, F.transform("raw", _plain).alias("template"))
    following = ", ".join(f"get(template, i + {k})" for k in range(size))
    # A filter for texts with words would make Spark build each template twice.
    hashes = F.expr(f"""
        CASE WHEN size(template) > 0 THEN
            transform(sequence(0, greatest(size(template) - {size}, 0)), i -> xxhash64({following})) END
    """)
    return templates.select(id_column, F.posexplode(hashes).alias("place", "hash"))


def _telling_places(items: DataFrame, size: int) -> DataFrame:
    """The places of items' windows that are not placeholders for the most part.

    The others say too little about a text to look for them.
    """
    slots = F.transform(_words(_template()), lambda word: F.contains(word, F.lit("\x01")).cast("int"))
    telling = F.transform("slots", lambda _, i: 2 * F.aggregate(F.slice("slots", i + 1, size), F.lit(0), lambda a, b: a + b) <= size)
    return items.select("item_id", slots.alias("slots")).select("item_id", F.posexplode(telling).alias("place", "tells")).filter("tells")


def _exact_words(text: Column) -> Column:
    """The words of a text in small letters, without marks."""
    return F.filter(F.transform(_words(F.lower(text)), _plain), lambda word: word != "")


def _verbatim(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """The documents that hold all words of an item in order: ``doc_id`` and ``item_id``.

    Windows of the item's own length, or of ``size`` words of a longer one, find
    the places, and there all of its words are compared.
    """
    wanted = materialize(
        items.select("item_id", _exact_words(F.coalesce("text", F.lit(""))).alias("item")).filter("size(item) > 0")
        .withColumn("length", F.least(F.size("item"), F.lit(size)))
        .withColumn("hash", F.xxhash64(F.slice("item", F.lit(1), F.col("length")))))
    found = None
    # At most ``size`` different lengths.
    for length in sorted(row["length"] for row in wanted.select("length").distinct().collect()):
        words = docs.filter("doc_id IS NOT NULL").select("doc_id", _exact_words(F.coalesce("text", F.lit(""))).alias("words"))
        places = words.select("doc_id", F.posexplode(F.expr(
            f"CASE WHEN size(words) >= {length} THEN transform(sequence(1, size(words) - {length - 1}), i -> xxhash64(slice(words, i, {length}))) END"
        )).alias("place", "hash"))
        keys = materialize_small(wanted.filter(F.col("length") == length).select("item_id", "hash"))
        met = places.join(keys, "hash").select("doc_id", "item_id", "place").distinct()
        found = met if found is None else found.union(met)
    if found is None:
        return docs.select("doc_id").limit(0).join(items.select("item_id").limit(0))
    texts = docs.select("doc_id", _exact_words(F.coalesce("text", F.lit(""))).alias("words"))
    return materialize(found).join(texts, "doc_id").join(wanted.select("item_id", "item"), "item_id").filter(
        F.slice("words", F.col("place") + 1, F.size("item")) == F.col("item")).select("doc_id", "item_id").distinct()


def find_benchmark_leaks(
    docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, min_covered: float = MIN_COVERED,
) -> DataFrame:
    """Find the benchmark items that documents contain, word for word or re-parameterised.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. An
    item is in a document if at least ``min_covered`` of its windows are there
    in one place, and equal values of the slots in them are equal in the document
    too. So a document may also hold an item's beginning or end alone, or have
    up to ``MAX_DRIFT`` words more or fewer inside it. Items that are short or mostly
    numbers and names say too little for that: they are in a document if all their
    words are there in order, letter case and marks aside.

    Returns one row per document and item found: ``doc_id``, ``item_id``,
    ``covered`` (share of the item's windows) and ``changed`` (whether a value
    differs). Null, empty and blank texts contain nothing and are contained in
    nothing. A null ``doc_id`` or ``item_id`` can't be reported and is left out.
    Repeated rows are reported once, and an ``item_id`` with several texts if any of
    them is found; other columns are ignored.
    """
    # Each text of an item is looked for on its own.
    version = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
    items = materialize(items.filter("item_id IS NOT NULL").select(version.alias("item_id"), "text").distinct())
    long_enough = items.filter(F.size(_words(_text())) >= size)
    wanted = materialize(
        _windows(long_enough, "item_id", size).join(_telling_places(items, size), ["item_id", "place"])
        .select("item_id", F.col("place").alias("item_place"), "hash"))
    vague = materialize(items.join(wanted.select("item_id").distinct(), "item_id", "left_anti"))
    totals = wanted.groupBy("item_id").agg(F.count("*").alias("windows"))
    met = _windows(docs.filter("doc_id IS NOT NULL"), "doc_id", size).join(materialize_small(wanted, store=False), "hash")
    # Windows of one passage share the distance between the two places, up to the words
    # added or dropped between them. Ranges of distances overlap by half, so that one holds them all.
    shift = F.col("place") - F.col("item_place")
    band = F.floor(shift / MAX_DRIFT)
    near = (
        met.select("doc_id", "item_id", F.struct(shift.alias("shift"), "item_place").alias("window"), F.explode(F.array(band, band - 1)).alias("band"))
        .groupBy("doc_id", "item_id", "band").agg(F.collect_set("window").alias("met"))
        .join(totals, "item_id").filter(F.size(F.array_distinct("met.item_place")) >= min_covered * F.col("windows")))
    # The distance that most windows share comes first, as a phrase can be there twice. Each
    # distance that has enough windows is also tried alone.
    ranked = near.select("doc_id", "item_id", "windows", F.expr("""
        array_sort(transform(met, m -> struct(-size(filter(met, o -> o.shift = m.shift)) AS rank, m.shift AS shift, m.item_place AS item_place)))
    """).alias("met"))
    tried = ranked.select("doc_id", "item_id", "windows", F.explode(F.array_distinct(F.concat(F.array("met"), F.expr(f"""
        filter(transform(array_distinct(met.shift), s -> filter(met, m -> m.shift = s)), alone -> size(alone) >= {min_covered} * windows)
    """)))).alias("met"))
    passages = materialize(tried.select(
        "doc_id", "item_id", "met", (F.size(F.array_distinct("met.item_place")) / F.col("windows")).alias("covered"),
        F.greatest(F.array_min("met.shift"), F.lit(0)).alias("first"), F.array_max("met.shift").alias("last")).distinct())

    def slots(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(f"{name}_id", F.transform(_words(_text()), _plain).alias(name), _words(_template()).alias(f"{name}_template"))

    # A passage is wide in memory however small its file is, so only the ids go to every executor.
    leaky = materialize_small(passages.select("doc_id").distinct())
    texts = docs.select("doc_id", "text").join(leaky, "doc_id", "left_semi")
    found = materialize(texts.join(passages.hint("merge"), "doc_id").join(
        slots(items, "item"), "item_id").select(
        "doc_id", "item_id", "covered", "met", "first", "item", "item_template",
        F.slice(F.transform(_words(_text()), _plain), F.col("first") + 1,
                F.size("item") + F.greatest(F.col("last") - F.col("first"), F.lit(0))).alias("here")))
    # Slots outside the windows that were met may hold anything.
    pairs = found.select("doc_id", "item_id", "covered", F.expr(f"""
        filter(transform(item, (w, i) -> struct(
                   w AS theirs, get(item_template, i) AS slot,
                   get(here, i - first + get(filter(met, m -> i BETWEEN m.item_place AND m.item_place + {size - 1}), 0).shift) AS ours)),
               x -> contains(x.slot, '\x01') AND x.ours IS NOT NULL)
    """).alias("pairs"))
    distinct = [F.size(F.array_distinct(F.transform("pairs", part))) for part in (
        lambda x: F.struct(x["theirs"], x["ours"]), lambda x: x["theirs"])]
    leaks = pairs.filter(distinct[0] == distinct[1]).select(
        "doc_id", "item_id", "covered", F.exists("pairs", lambda x: x["theirs"] != x["ours"]).alias("changed"))
    if not vague.isEmpty():
        leaks = leaks.union(_verbatim(docs, vague, size).select("doc_id", "item_id", F.lit(1.0), F.lit(False)))
    return leaks.groupBy("doc_id", F.col("item_id.item_id").alias("item_id")).agg(
        F.max("covered").alias("covered"), F.min("changed").alias("changed"))
