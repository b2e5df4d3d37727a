"""Find benchmark questions in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, names and units become typed
placeholders and all other words lose case and punctuation.  Windows of template
words, and of the words as they stand, are joined by hash.  A question counts as
leaked when enough of its words match in one place as they stand, or when enough
match with its placeholders filled consistently: one value of the question has
one value in the document, whether the same or new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import matching, saved

WINDOW = 8
#: Size of the filter that documents' windows pass before the join, whatever the benchmark's size: 1 MB.
FILTER_BITS = 1 << 23
UNITS = frozenset("""% $ € £ ° mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
kilometer kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
ml l liter liters litre litres gallon gallons s ms sec min h hr second seconds minute minutes hour hours day days week weeks
month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh""".split())
#: Words that are no names although a sentence or a title may capitalise them.
NO_NAMES = frozenset("""a about after all also an and any are as at be because before both but by can could did do does during
each every find for from give given had has have he her here his how i if in into is it its let many may more most much my name
no not now of on one only or our she should so some than that the their them then there these they this those though to today
tomorrow two under until was we were what when where which while who whom whose why will with without would yesterday yes you
your""".split())
NUMBER, NAME, UNIT = (np.uint64(xxhash.xxh64_intdigest(f"<{kind}>")) for kind in ("number", "name", "unit"))
EDGES = ".,;:!?\"'()[]{}<>«»“”‘’¿¡*#&|_~`-"
TOKENS_AT_ONCE = 1_000_000


def _read_word(word: str) -> tuple[int, int, int, bool]:
    """Literal hash, placeholder, type (0 plain, 1 number or unit, 2 possible name) and whether it ends a sentence."""
    bare = word.strip(EDGES)
    exact = xxhash.xxh64_intdigest(bare.lower())
    ends = word[-1] in ".!?:|" or not bare
    if any(c.isdigit() for c in bare):
        return exact, int(NUMBER), 1, ends
    if bare in UNITS:
        return exact, int(UNIT), 1, ends
    name = bare[:1].isupper() and not bare.isupper() and bare.lower() not in NO_NAMES
    return exact, int(NAME), 2 if name else 0, ends


def _roll(codes: np.ndarray, at: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash of the ``length`` codes from each place on."""
    rolled = np.full(len(at), seed, np.uint64)
    for k in range(length):
        rolled = (rolled + codes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
    return rolled ^ (rolled >> np.uint64(29))


def template_windows(texts: pa.Array, lengths: list[int]) -> Iterator[tuple]:
    """Each window length's windows in up to three forms: as they stand, and as templates.

    A capitalised word that opens a sentence may be a name or not, so windows
    with one have two templates.  A window with fewer plain words than
    placeholders says little as a template and has none; one without
    placeholders needs none.  Yields the length, whether words stand as they
    are, each window's text, first word and hash, and a reader of slot values.
    """
    split = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    lists = pc.list_value_length(split).to_numpy()
    words = split.flatten()
    filled = pc.greater(pc.utf8_length(words), 0)
    owner = np.repeat(np.arange(len(lists)), lists)[filled.to_numpy(zero_copy_only=False)]
    coded = words.filter(filled).dictionary_encode()
    if not len(owner):
        return
    table = np.array([_read_word(w) for w in coded.dictionary.to_pylist()],
                     dtype=[("exact", "u8"), ("slot", "u8"), ("kind", "u1"), ("ends", "?")])[coded.indices.to_numpy()]
    opens = np.concatenate([[True], table["ends"][:-1] | (owner[1:] != owner[:-1])])
    unsure = (table["kind"] == 2) & opens
    anyhow = table["kind"] > 0
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(lists)))])[:-1]

    def inside(marks: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(marks)])
        return running[at + length] - running[at]

    for length in lengths:
        everywhere = np.arange(len(owner) - length + 1)
        everywhere = everywhere[owner[everywhere] == owner[everywhere + length - 1]] if len(everywhere) else everywhere
        for form, slot in enumerate((anyhow, anyhow & ~unsure, anyhow)):
            at = everywhere
            if form:
                slots = inside(slot, at, length)
                at = at[(slots > 0) & (2 * slots <= length) & ((form == 1) | (inside(unsure, at, length) > 0))]
            codes = np.where(slot, table["slot"], table["exact"]) if form else table["exact"]
            values = np.where(slot, table["exact"] | np.uint64(1), np.uint64(0)).view(np.int64)
            yield (length, form == 0, owner[at], at - first[owner[at]], _roll(codes, at, length, seed=int(form == 0)),
                   lambda chosen, at=at, n=length, values=values: values[at[chosen][:, None] + np.arange(n)])


def _windows(table: DataFrame, key: list[str], text: str, lengths: list[int] | None, bits: np.ndarray | None) -> DataFrame:
    """Windows ``(key..., hash, literal, place, slots, words)`` of a table's texts; with ``bits``, only those that pass the filter."""
    fields = [table.schema[k] for k in key]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            texts = whole.column(len(key))
            size = max(1, int(TOKENS_AT_ONCE * 6 * len(whole) / max(1, texts.nbytes)))
            for start in range(0, len(whole), size):
                part = whole.slice(start, size)
                counts = np.array([len((t or "").split()) for t in part.column(len(key)).to_pylist()]) if lengths is None else None
                wanted = lengths or sorted({min(WINDOW, int(c)) for c in counts if c})
                for length, literal, owner, place, hashed, slots in template_windows(part.column(len(key)), wanted):
                    if counts is not None:
                        keep = np.minimum(counts[owner], WINDOW) == length
                    else:
                        spot = hashed & np.uint64(FILTER_BITS - 1)
                        keep = (bits[(spot >> np.uint64(3)).astype(np.int64)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    keep = np.flatnonzero(keep)
                    arrays = [part.column(i).take(pa.array(owner[keep])) for i in range(len(key))]
                    total = counts[owner[keep]] if counts is not None else np.zeros(len(keep), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        arrays + [pa.array(hashed[keep].view(np.int64)), pa.array(np.full(len(keep), literal)), pa.array(place[keep].astype(np.int64)),
                                  pa.array(list(slots(keep)), pa.list_(pa.int64())), pa.array(total.astype(np.int64))],
                        names=[*key, "hash", "literal", "place", "slots", "words"])

    return (table.select(*(F.col(f"`{k}`") for k in key), F.col(f"`{text}`").alias("_text"))
            .mapInArrow(emit, f"{schema}, hash bigint, literal boolean, place bigint, slots array<bigint>, words bigint"))


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """The benchmark's windows as a bit set of fixed size."""
    spot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = (windows.select(F.shiftright(spot, 5).alias("word"),
                           F.call_function("shiftleft", F.lit(1).cast("long"), spot.bitwiseAND(F.lit(31)).cast("int")).alias("mask"))
            .groupBy("word").agg(F.bit_or("mask").alias("mask")).toPandas())
    bits = np.zeros(FILTER_BITS // 32, "<u4")
    bits[rows["word"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64).astype(np.uint32)
    return bits.view(np.uint8)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text",
               item_column: str = "item_id", item_text: str = "text", least_words: int = 13) -> DataFrame:
    """Benchmark items that documents contain, one row per document, item and place.

    Returns the document's id and ``text_hash``, the item's id, ``start`` and
    ``matched`` (words in the document) and ``reworded`` (whether any placeholder
    has a new value).  A leak matches ``least_words`` words of an item, or all of
    a shorter one: as they stand, or with consistent placeholders.  Null and
    empty texts leak nothing.  Equal rows are reported once.
    """
    items = saved(_windows(benchmark, [item_column], item_text, None, None)
                  .select(F.col(f"`{item_column}`").alias("item_id"), "hash", "literal", F.col("place").alias("item_place"),
                          F.col("slots").alias("item_slots"), "words").distinct(), "benchmark")
    lengths = sorted(r[0] for r in items.select(F.size("item_slots")).distinct().collect())
    if not lengths:
        lengths = [WINDOW]
    hashed = docs.select(F.col(f"`{id_column}`").alias("_id"), F.xxhash64(f"`{text}`").alias("text_hash"),
                         F.col(f"`{text}`").alias("_body"))
    found = _windows(hashed, ["_id", "text_hash"], "_body", lengths, _filter_bits(items))
    pairs = F.filter(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc")),
                     lambda p: (p["item"] != 0) & (p["doc"] != 0))
    # Everything gathered here lies in one place of one document and is no longer than the item.
    placed = (found.drop("words").join(items, ["hash", "literal"]).where(F.size("slots") == F.size("item_slots"))
              .groupBy("_id", "text_hash", "item_id", (F.col("place") - F.col("item_place")).alias("shift"))
              .agg(F.collect_set("place").alias("all"), F.collect_set(F.when(F.col("literal"), F.col("place"))).alias("as_is"),
                   F.max("words").alias("words"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled")))
    length = F.least(F.col("words"), F.lit(WINDOW)).cast("int")

    def covered(places: str) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(p, p + length - 1)))))

    consistent = F.size(F.array_distinct(F.transform("filled", lambda p: p["item"]))) == F.size("filled")
    counted = placed.withColumn("places", F.when(consistent, F.col("all")).otherwise(F.col("as_is")))
    return (counted.withColumn("matched", covered("places").cast("long"))
            .where(F.col("matched") >= F.least(F.col("words"), F.lit(least_words)))
            .select(F.col("_id").alias(id_column), "text_hash", "item_id", F.array_min("places").alias("start"), "matched",
                    F.exists("filled", lambda p: p["item"] != p["doc"]).alias("reworded")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Keep the documents that contain no benchmark item, with their columns unchanged."""
    leaks = (find_leaks(docs, benchmark, id_column, text, **options)
             .select(f"`{id_column}`", "text_hash").distinct())
    return matching(docs, leaks, id_column, text, "left_anti").select("row.*")
