"""Packing documents into training sequences of a fixed number of tokens.

Sequences are configurations of document lengths.  A linear program over the
length histogram asks for the fewest configurations that cover every length
as often as it occurs.  Multiplicative weights solve it: lengths that
configurations cover too seldom gain in price, and a knapsack by dynamic
programming finds the dearest configuration through every length.  The
solution is rounded down, and best fit packs the rest.  Only the histogram,
with at most one row per length, leaves Spark; documents find their places by
their number among those of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.tables import stored
from starling.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS, END_OF_TEXT = 4096, 1
#: Rounds of the linear program, and how strongly its prices react.
ROUNDS, RATE = 12, 0.05
#: Pieces that are numbered in one group, on average.
GROUP_ROWS = 50_000


def price_fills(price: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack: the best total price for every capacity, and its last length.

    ``price[l]`` is what a document of length ``l`` is worth, or ``-inf``.
    Length 0 in the second result stands for one unused token.
    """
    best, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    lengths = np.flatnonzero(np.isfinite(price))
    lengths = lengths[lengths > 0]
    worth = price[lengths]
    for room in range(1, size + 1):
        n = np.searchsorted(lengths, room, "right")
        best[room] = best[room - 1]
        if n:
            total = worth[:n] + best[room - lengths[:n]]
            k = total.argmax()
            if total[k] > best[room]:
                best[room], last[room] = total[k], lengths[k]
    return best, last


def _configurations(last: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    """The best configuration through each seed length: how often it has each length."""
    found = np.zeros((len(seeds), size + 1), np.int16)
    rows, room = np.arange(len(seeds)), size - seeds
    found[rows, seeds] = 1
    while (room > 0).any():
        rows, room = rows[room > 0], room[room > 0]
        taken = last[room]
        np.add.at(found, (rows, taken), 1)
        room = room - np.maximum(taken, 1)
    found[:, 0] = 0
    return found


def solve_program(counts: np.ndarray, rounds: int = ROUNDS) -> dict[tuple, float]:
    """Configurations of the linear program and how many sequences use each.

    Every round adds its share to the cover of each length: a length that is
    covered too seldom asks for the configuration through it, longest first,
    as far as the others in it aren't covered too often.  Prices then follow
    the cover by multiplicative steps.  What stays uncovered is left to the
    rounding.
    """
    size = len(counts) - 1
    seeds = np.flatnonzero(counts)[::-1]
    price = np.full(size + 1, -np.inf)
    price[seeds] = seeds
    covered, used = np.zeros(size + 1), {}
    for t in range(1, rounds + 1):
        want, most = counts * (t / rounds), counts * (min(t + 1, rounds) / rounds)
        for length, row in zip(seeds, _configurations(price_fills(price, size)[1], seeds, size)):
            missing = want[length] - covered[length]
            if missing > 0:
                parts = np.flatnonzero(row)[::-1]
                room = ((most[parts] - covered[parts]) / row[parts]).min()
                amount = min(missing / row[length], room)
                if amount > 0:
                    covered[parts] += row[parts] * amount
                    key = tuple(zip(parts.tolist(), row[parts].tolist()))
                    used[key] = used.get(key, 0) + amount
        excess = covered[seeds] / want[seeds] - 1
        price[seeds] *= np.exp(-RATE * np.clip(excess, -1, 1))
    return used


def best_fit(counts: np.ndarray) -> list[tuple[int, tuple]]:
    """Best-fit decreasing over a length histogram.

    Sequences with equal contents are handled together, so the work follows
    from the number of distinct lengths.
    """
    size = len(counts) - 1
    rooms, open_ = [], {}   # ascending free tokens, and the sequences that have them

    def put(room: int, whole: int, parts: tuple) -> None:
        if room not in open_:
            insort(rooms, room)
        open_.setdefault(room, []).append((whole, parts))

    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                room, whole, parts = size, n, ()
            else:
                room = rooms[i]
                whole, parts = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[i]
            times = min(n, room // length)
            filled = min(whole, n // times)
            put(room - times * length, filled, (*parts, (length, times)))
            if parts and whole > filled:
                put(room, whole - filled, parts)
            n -= filled * times
    return [group for groups in open_.values() for group in groups]


def choose_configurations(counts: np.ndarray) -> list[tuple[int, tuple]]:
    """Whole configurations that hold every document exactly once.

    Returns ``(sequences, ((length, times), ...))``.  The solution of the
    linear program is rounded down, and what is left is packed by best fit.
    Few documents of many lengths leave little to round, so best fit alone is
    tried as well, and the fewer sequences count.
    """
    left, chosen = counts.copy(), []
    if counts.any():
        for parts, amount in sorted(solve_program(counts).items(), key=lambda x: (-x[1], x[0])):
            whole = min([int(amount), *(int(left[length]) // n for length, n in parts)])
            if whole:
                chosen.append((whole, parts))
                for length, n in parts:
                    left[length] -= whole * n
    return min(chosen + best_fit(left), best_fit(counts), key=lambda c: sum(n for n, _ in c))


def _places(chosen: list[tuple[int, tuple]]) -> dict[str, np.ndarray]:
    """Places of the documents of each length, by their number among these.

    Documents ``first`` and on of ``length`` go ``times`` to a sequence from
    sequence ``sequence`` on, one after another from ``offset``.
    """
    rows, sequence, first = [], 0, {}
    for whole, parts in chosen:
        offset = 0
        for length, n in parts:
            rows.append((length, first.get(length, 0), sequence, offset, n))
            first[length] = first.get(length, 0) + whole * n
            offset += length * n
        sequence += whole
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "sequence", "offset", "times"), table.T))


def token_pieces(documents: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS,
                 end: int = END_OF_TEXT, keep_ids: bool = False) -> DataFrame:
    """Token ids of every document, with ``end`` behind them, in pieces of at most ``size``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, with
    ``keep_ids``, the ids.  ``tokenizer`` is the path of a tokenizer file that
    all executors can read.  Null texts count as empty: their one piece is
    the end alone.
    """
    path = tokenizer or tokenizer_path("word_bpe_49k.json")
    last = int(end).to_bytes(4, "little")

    @F.arrow_udf("array<struct<piece:int,start:long,length:int,ids_crc32:long"
                 + (",ids:array<int>>>" if keep_ids else ">>"))
    def pieces(texts: pa.Array) -> pa.Array:
        rows, counts = [], [0]
        for block, starts in encoder(path).encode_blocks(texts):
            for first, behind in zip(starts, starts[1:]):
                ids = block[first:behind].tobytes() + last
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start:start + 4 * size]
                    rows.append((piece, start // 4, len(part) // 4, zlib.crc32(part),
                                 np.frombuffer(part, "<i4") if keep_ids else None))
                counts.append(len(rows))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())]
        names = ["piece", "start", "length", "ids_crc32", "ids"][:5 if keep_ids else 4]
        flat = pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k, _ in zip(columns, kinds, names)], names)
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), flat)

    # Every text has a piece.  The outer form spares a filter for empty lists,
    # for which Spark would run the tokenizer a second time.
    return (documents.select("doc_id", pieces("text").alias("pieces"))
            .select("doc_id", F.inline_outer("pieces")))


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Pieces are numbered within groups of a hash of their document, and the
    groups of each length follow one another, so no task sorts all pieces of
    a frequent length.
    """
    groups = pieces.count() // GROUP_ROWS + 1
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = stored(grouped.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one per length
        histogram[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(choose_configurations(histogram)))

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        p, size_, n = places.value, length.to_numpy().astype(np.int64), number.to_numpy()
        span = 1 << 44
        at = np.searchsorted(p["length"] * span + p["first"], size_ * span + n, "right") - 1
        turn, within = np.divmod(n - p["first"][at], p["times"][at])
        return pa.StructArray.from_arrays(
            [pa.array(p["sequence"][at] + turn), pa.array(p["offset"][at] + within * size_)],
            ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("length").alias("of_length"), F.col("part").alias("of_part"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (grouped.withColumn("number", F.row_number().over(inside) - 1)
            .join(starts, (F.col("length") == F.col("of_length")) & (F.col("part") == F.col("of_part")))
            .withColumn("place", place("length", F.col("before") + F.col("number")))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(documents: DataFrame, tokenizer: str | None = None,
                   size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into few sequences of at most ``size`` tokens.

    One row per piece of a document with its ``sequence_id`` and ``offset``;
    see :func:`token_pieces`.  A sequence has no gaps, and only documents
    longer than a sequence are cut.  Rows that repeat a document are packed
    one by one.
    """
    pieces = stored(token_pieces(documents, tokenizer, size, keep_ids=keep_ids), "pieces")
    return place_pieces(pieces, size)


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table."""
    return (pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
            .withColumn("length", F.col("length").cast("long")))
