"""Document fingerprints whose likeness follows the edit distance of whole texts.

Every text walks through the same random function of time and character: each
character holds the walk for one or two ticks.  After an edit, two walks drift
until they meet again, and from then on they show the same character at the same
tick.  So few edits leave most ticks equal.  The fingerprint samples what the walk
shows at ticks spread over its whole length, the same ticks for every text of
similar length.  Near duplicates share bands of samples and are then verified.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import components, saved

SAMPLES = 128
BAND = 6
BANDS_AT_ONCE = 7
CHARS_AT_ONCE = 4_000_000
#: Members of a band that are compared with as many others in one place.
BLOCK = 256
#: With fewer texts left than this, a plain loop is faster than array steps.
FEW = 12
_TIME, _CHAR, _MIX = 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D


def _sample_ticks() -> np.ndarray:
    """For each sample a rising list of ticks; the last one below a length is uniform over that length."""
    random = np.random.default_rng(0)
    ticks = np.zeros((SAMPLES, 1))
    columns = [ticks]
    while columns[-1].min() < 2 ** 40:
        columns.append(np.floor(columns[-1] / random.random((SAMPLES, 1))) + 1)
    return np.minimum(np.concatenate(columns, axis=1), 2 ** 41).astype(np.int64)


TICKS = _sample_ticks()


def _walk(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tick at which each character is reached, and each text's total; all texts step side by side."""
    arrival = np.zeros(len(chars), np.int64)
    order = np.argsort(-lengths, kind="stable")
    at, left = starts[order].copy(), lengths[order]
    tick = np.zeros(len(order), np.int64)
    salted = chars * np.uint32(_CHAR)
    active = np.searchsorted(-left, -np.arange(int(left[0]) if len(left) else 0), side="left")
    done = 0
    for done, k in enumerate(active):  # the k longest texts have a character here
        if k < FEW:
            break
        here, now = at[:k], tick[:k]
        arrival[here] = now
        mixed = (now.astype(np.uint32) * np.uint32(_TIME)) ^ salted[here]
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(_MIX)
        now += 1 + (mixed >> np.uint32(31)).astype(np.int64)
        here += 1
    else:
        done = len(active)
    for row in range(int(active[done]) if done < len(active) else 0):
        now, ticks = int(tick[row]), []
        for salt in salted[at[row]:at[row] + left[row] - done].tolist():
            ticks.append(now)
            mixed = (now * _TIME & 0xFFFFFFFF) ^ salt
            now += 1 + ((mixed ^ mixed >> 15) * _MIX >> 31 & 1)
        arrival[at[row]:at[row] + len(ticks)] = ticks
        tick[row] = now
    total = np.empty(len(order), np.int64)
    total[order] = tick
    return arrival, total


def edit_fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints as hex text, two digits a sample; empty text gives zeros."""
    out: list[str] = []
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size == 0 or size + len(texts[last]) <= CHARS_AT_ONCE):
            size += len(texts[last])
            last += 1
        part = texts[first:last]
        lengths = np.array([len(t) for t in part], np.int64)
        starts = np.cumsum(lengths) - lengths
        chars = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        arrival, total = _walk(chars, starts, lengths)
        for start, length, ticks in zip(starts.tolist(), lengths.tolist(), total.tolist()):
            if not length:
                out.append("00" * SAMPLES)
                continue
            chosen = TICKS[np.arange(SAMPLES), (TICKS < ticks).sum(axis=1) - 1]
            place = start + np.searchsorted(arrival[start:start + length], chosen, side="right") - 1
            shown = (chars[place].astype(np.uint64) * np.uint64(_CHAR)) ^ (chosen.astype(np.uint64) * np.uint64(_TIME))
            shown = (shown ^ (shown >> np.uint64(17))) * np.uint64(0x9E3779B97F4A7C15)
            out.append((shown >> np.uint64(56)).astype(np.uint8).tobytes().hex())
        first = last
    return out


def edit_fingerprint(text: Column) -> Column:
    """Column of fingerprints of a text column.  Null counts as empty text."""

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(edit_fingerprints([t or "" for t in texts]), dtype=object)

    return of(text)


def packed(fingerprint: Column) -> Column:
    """A fingerprint's samples, eight to a long."""
    starts = F.sequence(F.lit(1), F.lit(2 * SAMPLES - 15), F.lit(16))
    return F.transform(starts, lambda at: F.conv(F.substr(fingerprint, at, F.lit(16)), 16, -10).cast("long"))


def _packed_likeness(a: Column, b: Column) -> Column:
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):  # gathers each byte's bits in its lowest one
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    return 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n) / SAMPLES


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, 0 to 1."""
    return _packed_likeness(packed(a), packed(b))


def _remaining_links(members: DataFrame, least: float) -> DataFrame:
    """Links between all members ``(band, node, root, samples)`` of one band whose roots differ.

    Each such pair has a member outside the most common root of the band.  These
    members and all others are dealt into blocks, and each two blocks meet in one
    place, so no band has to fit into one task.
    """
    parts = members.groupBy("band", "root").agg(F.count("*").alias("n"))
    bands = (parts.groupBy("band").agg(F.sum("n").alias("all"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main"))
             .where("all > most"))
    blocks = lambda count: F.ceil(count / BLOCK).cast("int")
    slot = lambda count: F.pmod(F.xxhash64("node", F.lit(1)), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    rows = members.join(bands.withColumn("few", F.col("all") - F.col("most")), "band")
    outer = (rows.where("root <> main").withColumn("row", slot(F.col("few")))
             .select("band", "row", every(F.col("all")).alias("column"), F.col("node").alias("a"), F.col("root").alias("root_a"),
                     F.col("samples").alias("print_a")))
    inner = (rows.withColumn("column", slot(F.col("all")))
             .select("band", "column", every(F.col("few")).alias("row"), F.col("node").alias("b"), F.col("root").alias("root_b"),
                     F.col("samples").alias("print_b"), (F.col("root") == F.col("main")).alias("in_main")))
    meet = ((outer["band"] == inner["band"]) & (outer["row"] == inner["row"]) & (outer["column"] == inner["column"])
            & (F.col("root_a") != F.col("root_b")) & (F.col("in_main") | (F.col("a") < F.col("b")))
            & (_packed_likeness(F.col("print_a"), F.col("print_b")) >= least))
    return outer.join(inner, meet).select("a", "b")


def near_duplicate_groups(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Groups of distinct ``fingerprint`` values linked by a likeness of ``least`` or more.

    Returns ``(fingerprint, group)``.  Every two fingerprints that share a band are
    compared, unless links already connect them.  Comparing all with one member of
    each band first connects most of a large group of copies, so its size costs rows
    in proportion.  Of pairs with a likeness of 0.8, about one in 600 shares no band.
    """
    distinct = prints.select("fingerprint").distinct()
    nodes = saved(distinct.select("fingerprint", F.xxhash64("fingerprint").alias("node"), packed(F.col("fingerprint")).alias("samples")), "nodes")
    samples = nodes.select("node", "samples")
    bands = [F.xxhash64(F.lit(i), F.substr("fingerprint", F.lit(1 + i * 2 * BAND), F.lit(2 * BAND)))
             for i in range(SAMPLES // BAND)]
    # A node is always connected to its root, so nodes with the same root need no comparison.
    rooted, links = nodes.select("fingerprint", "node", F.col("node").alias("root")), None
    for first in range(0, len(bands), BANDS_AT_ONCE):
        members = rooted.select("node", "root", F.explode(F.array(*bands[first:first + BANDS_AT_ONCE])).alias("band"))
        leaders = (members.groupBy("band").agg(F.min(F.struct("root", F.xxhash64("node", "band"), "node")).alias("first"),
                                               F.max("root").alias("high"))
                   .where("first.root < high").select("band", F.col("first.node").alias("leader"), F.col("first.root").alias("low")))
        pairs = members.join(leaders, "band").where("root <> low").select("node", "leader", "low").distinct()
        alike = _packed_likeness(F.col("samples"), F.col("leading")) >= least
        near = saved(pairs.join(samples, "node").join(samples.toDF("leader", "leading"), "leader")
                     .where(alike).select(F.col("node").alias("a"), F.col("leader").alias("b"), "low"), "near")
        links = near.select("a", "b") if links is None else links.unionByName(near.select("a", "b"))
        lower = near.groupBy(F.col("a").alias("node")).agg(F.min("low").alias("low"))
        rooted = saved(rooted.join(lower, "node", "left").withColumn("root", F.least("root", "low")).drop("low"), "roots")
    members = rooted.select("node", "root", F.explode(F.array(*bands)).alias("band"))
    mixed = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    members = saved(members.join(mixed, "band").join(samples, "node"), "mixed-bands")
    groups = components(links.unionByName(_remaining_links(members, least)))
    return (nodes.drop("samples").join(groups, "node", "left")
            .select("fingerprint", F.coalesce("root", "node").alias("group")))
