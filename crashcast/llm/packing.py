"""Pack tokenised documents into fixed-length training sequences.

Best fit runs on many tasks at once.  Each task packs its own items, lets go of
the bins that are nearly full, and hands the rest on as new, larger items.  A
smaller number of tasks then packs those, and so on up a tree of rounds.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.llm.common import saved

# The split pattern that byte-level BPE rank files of this family are built for.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class Tokenizer:
    """Byte-level BPE that encodes each distinct word of a batch once.

    A single space between two other characters always starts a new unit of the
    split pattern, so a text's ids are those of its space-separated words.
    """

    def __init__(self, ranks_path: str):
        self.encoding = _encoding(ranks_path)
        self.opens_word = np.array([self.encoding.decode_single_token_bytes(i)[:1] == b" "
                                    for i in range(self.encoding.n_vocab)])

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids; null counts as empty."""
        split = pc.split_pattern(pc.fill_null(texts, ""), " ")
        words = split.flatten().dictionary_encode()
        spelled = words.dictionary.to_pylist()
        # Words that touch other white space would merge with their separator.
        odd = np.array([not w or w[0].isspace() or w[-1].isspace() for w in spelled], bool)
        ids = self.encoding.encode_to_numpy("".join(" " + w for w, o in zip(spelled, odd) if not o))
        starts = np.flatnonzero(self.opens_word[ids])
        first, length = np.zeros(len(odd), np.int64), np.zeros(len(odd), np.int64)
        first[~odd], length[~odd] = starts, np.diff(starts, append=len(ids))

        word = words.indices.to_numpy()
        ends = np.cumsum(length[word])
        tokens = ids[np.arange(ends[-1] if len(ends) else 0)
                     + np.repeat(first[word] - ends + length[word], length[word])]
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        marred = np.concatenate([[0], np.cumsum(odd[word])])
        out = []
        for row, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if marred[b] > marred[a]:
                out.append(self.encoding.encode_to_numpy(texts[row].as_py() or ""))
            else:
                opening = self.encoding.encode_to_numpy(spelled[word[a]])
                out.append(np.concatenate([opening, tokens[ends[a]:ends[b - 1]]]))
        return out


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048, end_id: int = 0,
                 text: str = "text") -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut it to the capacity.

    Keeps the other columns and adds ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (little-endian unsigned
    32-bit integers).  Only documents longer than the capacity are cut; all
    pieces but the first are full.  Null text counts as empty, so it gives one
    piece with the end token.  An input column with an output's name is replaced.
    """
    added = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                          T.StructField("length", T.IntegerType()), T.StructField("ids", T.BinaryType())])
    keep = [f for f in docs.schema if f.name != text and f.name.lower() not in added.names]
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks_path)
        for batch in batches:
            rows, pieces, starts, lengths, ids = [], [], [], [], []
            for row, ids_of_text in enumerate(tokenizer.ids(batch.column(batch.num_columns - 1))):
                whole = ids_of_text.astype("<u4").tobytes() + end
                total = len(whole) // 4
                start, stop, piece = 0, total % capacity or capacity, 0
                while start < total:
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(stop - start)
                    ids.append(whole[4 * start:4 * stop])
                    start, stop, piece = stop, stop + capacity, piece + 1
            kept = [batch.column(i).take(pa.array(rows, pa.int64())) for i in range(len(keep))]
            new = [pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                   pa.array(lengths, pa.int32()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(kept + new, names=[f.name for f in keep] + added.names)

    return (docs.select(*(F.col(f"`{f.name}`") for f in keep), f"`{text}`")
            .mapInArrow(cut, T.StructType(keep + list(added))))


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Best fit, largest first: the positions of the items in each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for item in np.argsort(-sizes, kind="stable"):
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(int(item))
        else:
            room, chosen = capacity, len(bins)
            bins.append([int(item)])
        left = room - size
        by_room[left].append(chosen)
        rooms |= 1 << left
    return bins


def pack(pieces: DataFrame, capacity: int = 2048, full_from: float = 0.98,
         items_per_task: int = 100_000, least_joined: float = 0.01) -> DataFrame:
    """Place pieces with a ``length`` of 1 to ``capacity`` into as few sequences as it can.

    Adds ``sequence_id`` (any distinct numbers) and ``offset`` (tokens before the
    piece in its sequence).  Every row is placed, repeated rows separately.  Bins
    filled to ``full_from`` are final; the others are packed again as items by a
    quarter of the tasks, but never more than ``items_per_task`` by one, until one
    task has seen them all or a round joins less than the share ``least_joined``
    of them.  Empty input gives an empty result.
    """
    pieces = saved(pieces.select(F.struct(*(f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset"))).alias("row"),
                                 "length", F.monotonically_increasing_id().alias("item")), "pieces")
    schema = "final boolean, used int, items array<bigint>, sizes array<int>"

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        open_bins = pd.concat(frames, ignore_index=True)
        items, sizes = open_bins["items"].to_numpy(), open_bins["sizes"].to_numpy()
        used = open_bins["used"].to_numpy()
        for first in range(0, len(bins := best_fit(used, capacity)), 20_000):
            part = bins[first:first + 20_000]
            total = [int(used[b].sum()) for b in part]
            yield pd.DataFrame({"final": [t >= full_from * capacity for t in total], "used": total,
                                "items": [np.concatenate(items[b]) for b in part],
                                "sizes": [np.concatenate(sizes[b]) for b in part]})

    waiting = (pieces.where(F.col("length") < capacity)
               .select(F.lit(False).alias("final"), F.col("length").cast("int").alias("used"),
                       F.array("item").alias("items"), F.array(F.col("length").cast("int")).alias("sizes")))
    count, tasks, packed = waiting.count(), None, []
    while count:
        tasks = max(-(-count // items_per_task), (tasks or 0) // 4)
        done = saved(waiting.repartition(tasks).mapInPandas(fit, schema), "bins")
        packed.append(done.where("final"))
        waiting = done.where("not final")
        before, count = count, waiting.count()
        if tasks == 1 or count > (1 - least_joined) * before:
            packed.append(waiting)
            break
    placed = pieces.where(F.col("length") >= capacity).select(
        "item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for bins in packed:
        offsets = F.transform("sizes", lambda _, i: F.aggregate(
            F.slice("sizes", F.lit(1), i), F.lit(0).cast("long"), lambda total, size: total + size))
        placed = placed.unionByName(
            bins.select(F.element_at("items", 1).alias("sequence_id"),
                        F.explode(F.arrays_zip(F.col("items").alias("item"), offsets.alias("offset"))).alias("p"))
            .select("p.item", "sequence_id", F.col("p.offset").alias("offset")))
    return pieces.join(placed, "item").select("row.*", "sequence_id", "offset")
