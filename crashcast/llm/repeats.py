"""Remove every passage that is repeated anywhere in the corpus.

Texts are parsed into phrases by rolling-hash triggers: of the short strings in
each window of the wanted length, the one with the smallest hash is its trigger,
and neighbouring windows with the same trigger form a phrase.  Equal windows have
equal triggers wherever they stand, so the corpus only has to be ordered within
each trigger.  A phrase that occurs again as a whole is repeated in every window;
only where phrases with one trigger differ are their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.common import saved

TRIGGER = 32
#: Longer texts are parsed in parts of this many windows, which end where a phrase ends.
PART = 1 << 19
#: Texts that a task holds at once, unpacked and with all their pieces.
AT_ONCE = 500
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Parser:
    """Rolling hashes and phrases of byte strings for windows of one length."""

    base = 0x9E3779B97F4A7C15

    def __init__(self, length: int):
        if not TRIGGER < length <= PART:
            raise ValueError(f"windows must be longer than {TRIGGER} bytes and no longer than {PART}")
        self.length, self.span = length, length - TRIGGER + 1
        size = PART + length + 1
        self.up, self.down = _powers(self.base, size), _powers(pow(self.base, -1, 1 << 64), size)
        self.values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running totals from which the hash of any substring follows."""
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.values[data] * self.up[:len(data)])])

    def hashes(self, sums: np.ndarray, start, end) -> np.ndarray:
        """Hashes of the substrings from ``start`` to ``end``."""
        mixed = (sums[end] - sums[start]) * self.down[start]
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> np.uint64(32))

    def phrases(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        """Trigger hash, phrase hash, first window, number of windows and trigger place of each phrase of one part."""
        sums = self.sums(data)
        count = len(data) - TRIGGER + 1
        short = self.hashes(sums, slice(0, count), slice(TRIGGER, None))
        ranked = (short & ~_PLACE) | np.arange(count, dtype=np.uint64)
        padded = np.full(-(-count // self.span) * self.span, np.iinfo(np.uint64).max, np.uint64)
        padded[:count] = ranked
        blocks = padded.reshape(-1, self.span)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        windows = len(data) - self.length + 1
        trigger = (np.minimum(ahead[:windows], behind[self.span - 1:self.span - 1 + windows]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
        number = np.diff(first, append=windows)
        whole = self.hashes(sums, first, first + number - 1 + self.length) + number.astype(np.uint64)
        return short[trigger[first]], whole, first, number, trigger[first]

    def blocks(self, data: np.ndarray, key: int, first: int, number: int, trigger: int, step: int) -> tuple[np.ndarray, ...]:
        """Cut a phrase's windows into blocks of ``step``, counted from its trigger.

        Gives for each block the hash of what its windows have in common, the
        hash of all that they cover, its first window and its number of windows.
        """
        low = (first - trigger) // step * step + trigger
        start = np.arange(low, first + number, step)
        offset = max(0, start[0])
        sums = self.sums(data[offset:first + number + self.length + step])
        core = self.hashes(sums, start + step - 1 - offset, start + self.length - offset)
        end = start + step - 1 + self.length
        inside = (start >= 0) & (end <= len(data))
        # A block that reaches beyond the text is only equal to itself.
        whole = (start.astype(np.uint64) * np.uint64(self.base)) ^ np.uint64(key & 0xFFFFFFFFFFFFFFFF)
        whole[inside] = self.hashes(sums, start[inside] - offset, end[inside] - offset)
        # Neighbouring phrases can both reach the same block; their triggers tell them apart.
        apart = (trigger - start).astype(np.uint64) * np.uint64(self.base)
        core, whole = core ^ apart, whole ^ apart
        begin = np.maximum(start, first)
        return core, whole, begin, np.minimum(start + step, first + number) - begin


def phrases_of(parser: Parser, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of a text of any length, as :meth:`Parser.phrases` gives them, with places in the whole text.

    More windows may belong to the last phrase of a part, so the next part starts with that phrase.
    """
    whole = np.frombuffer(data, np.uint8)
    start, windows = 0, len(whole) - parser.length + 1
    while start < windows:
        found = parser.phrases(whole[start:start + PART + parser.length - 1])
        offset, start = start, start + PART
        if start < windows:
            start = offset + int(found[2][-1])
            found = tuple(column[:-1] for column in found)
        shared, hashed, first, number, trigger = found
        yield shared, hashed, first + offset, number, trigger + offset


def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(start, AT_ONCE)


def _rows(key: list[int], columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    """One record batch of pieces from per-text arrays."""
    counts = [len(c) for c in columns[0]]
    arrays = [np.concatenate(c).astype(np.uint64).view(np.int64) if c else np.zeros(0, np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.repeat(np.array(key, np.int64), counts)), *map(pa.array, arrays)],
                                      names=["key", "shared", "whole", "start", "number", "trigger"])


PIECES = "key bigint, shared bigint, whole bigint, start bigint, number bigint, trigger bigint"


def parse(texts: DataFrame, length: int) -> DataFrame:
    """Phrases of all texts ``(key, body)``: trigger hash ``shared``, phrase hash ``whole`` and their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(length)
        for batch in few(batches):
            keys, columns = [], [[] for _ in range(5)]
            for key, body in zip(*(c.to_pylist() for c in batch.columns)):
                for found in phrases_of(parser, body):
                    keys.append(key)
                    for column, values in zip(columns, found):
                        column.append(values)
            yield _rows(keys, columns)

    return texts.mapInArrow(run, PIECES)


def cut(texts: DataFrame, unsettled: DataFrame, length: int, step: int) -> DataFrame:
    """Cut unsettled pieces into blocks of ``step`` windows, each compared on its own."""
    wanted = unsettled.groupBy("key").agg(F.collect_list(F.struct("start", "number", "trigger")).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = Parser(length)
        for batch in few(batches):
            keys, columns = [], [[] for _ in range(5)]
            for key, packed, pieces in zip(*(c.to_pylist() for c in batch.columns)):
                data = np.frombuffer(zstandard.decompress(packed), np.uint8)
                for piece in pieces:
                    found = parser.blocks(data, key, piece["start"], piece["number"], piece["trigger"], step)
                    keys.append(key)
                    for column, values in zip(columns, (*found, np.full(len(found[0]), piece["trigger"]))):
                        column.append(values)
            yield _rows(keys, columns)

    one_each = texts.groupBy("key").agg(F.any_value("packed").alias("packed"))
    return one_each.join(wanted, "key").select("key", "packed", "pieces").mapInArrow(run, PIECES)


def settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split pieces into those that occur again as a whole and those still to be compared.

    Pieces that share their trigger or core but differ elsewhere may have single
    windows in common; one of each kind stands for its copies.
    """
    kinds = saved(pieces.groupBy("shared", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "number", "trigger")).alias("one")), "kinds")
    again = kinds.where("copies > 1").select("shared", "whole")
    mixed = kinds.groupBy("shared").agg(F.count("*").alias("kinds")).where("kinds > 1").select("shared")
    return (pieces.join(again, ["shared", "whole"]).select("key", "start", "number"),
            kinds.join(mixed, "shared").select("one.*"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it starts at any other place of the corpus, in the
    same text or another; all its occurrences go.  Returns one row per input row:
    the id, ``n_bytes``, ``removed`` (``array<struct<start, end>>`` of bytes, in
    order and apart) and ``kept`` (the remaining UTF-8 bytes, which may break a
    character).  Null text counts as empty; shorter texts lose nothing.
    """
    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in few(batches):
            packed = [packer.compress(b) for b in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())],
                                             names=["_id", "key", "packed"])

    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    id_type = docs.schema[id_column].dataType.simpleString()
    plain = docs.select(F.col(f"`{id_column}`").alias("_id"), F.xxhash64(body).alias("key"), body.alias("body"))
    # Texts are packed only where a shuffle follows, so no task runs two Python workers side by side.
    rows = plain.mapInArrow(squeeze, f"_id {id_type}, key bigint, packed binary")
    texts = rows.select("key", "packed")

    found = None
    pieces = saved(parse(plain.select("key", "body"), length), "phrases")
    for step in (16, 1, None):
        again, unsettled = settle(pieces)
        found = again if found is None else found.unionByName(again)
        if step:
            pieces = saved(cut(texts, unsettled, length, step), "blocks")
    spans = (found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "number"))).alias("spans")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few(batches):
            sizes, removed, kept = [], [], []
            for packed, repeated in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = zstandard.decompress(packed)
                merged: list[dict[str, int]] = []
                for span in repeated or []:
                    start, end = span["start"], span["start"] + span["number"] - 1 + length
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                edges = [0, *(e for m in merged for e in (m["start"], m["end"])), len(data)]
                sizes.append(len(data))
                removed.append(merged)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span_type),
                                              pa.array(kept, pa.binary())], names=[id_column, "n_bytes", "removed", "kept"])

    return (rows.join(spans.hint("merge"), "key", "left").select("_id", "packed", "spans")
            .mapInArrow(strip, f"`{id_column}` {id_type}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"))
