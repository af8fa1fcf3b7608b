"""Packing token sequences by a grouping genetic algorithm on islands.

Every island takes a random share of the pieces and breeds packings of it. A
child inherits well-filled sequences of one parent whole, loses the sequences of
the other that hold the same pieces, and places what that displaced by best fit.
Islands that miss the least possible number of sequences receive their
neighbour's best-filled sequences, as lists of lengths, and go on.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch
from fleetlens.llm.tokens import text_runs, word_encoder

CAPACITY = 4096
END_OF_TEXT = 1
ISLAND_PIECES = 8192
MIGRATIONS = 2
ELITES = 64
GENERATIONS = 30
#: Sequences filled less than this are packed once more, across islands.
LOOSE = 0.95


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_TEXT) -> DataFrame:
    """The token ids of each document, with ``end`` behind them, cut into pieces.

    Only documents of more than ``capacity`` ids are cut; all their pieces but the
    last are full. Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). A null or
    empty text is one piece that holds ``end`` alone; repeated rows are packed each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            first = 0
            for texts in text_runs(batch.column("text")):
                ids, counts = encoder.encode(texts)
                data, stops = ids.astype("<u4").tobytes(), np.cumsum(counts).tolist()
                rows, pieces, starts, lengths, parts = [], [], [], [], []
                last = np.array([end], "<u4").tobytes()
                for row, (count, stop) in enumerate(zip(counts.tolist(), stops, strict=True), first):
                    whole = data[4 * (stop - count) : 4 * stop] + last
                    for piece, start in enumerate(range(0, count + 1, capacity)):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        parts.append(whole[4 * start : 4 * (start + capacity)])
                        lengths.append(len(parts[-1]) // 4)
                first += len(texts)
                yield pa.record_batch(
                    [
                        batch.column("doc_id").take(pa.array(rows)),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(parts, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary"
    )


class Packing:
    """Sequences as lists of pieces, with the free room of each."""

    def __init__(self, capacity: int, sequences: list[list[int]] = (), room: list[int] = ()):
        self.capacity = capacity
        self.sequences, self.room = list(sequences), list(room)

    def place(self, pieces: list[int], lengths: list[int]) -> Packing:
        """Put each piece where the least room remains, or into a new sequence."""
        by_room = defaultdict(list)
        rooms = 0  # a bit for each amount of room that some sequence has
        for sequence, room in enumerate(self.room):
            by_room[room].append(sequence)
            rooms |= 1 << room
        for piece in pieces:
            length = lengths[piece]
            if fitting := rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                sequence = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.sequences[sequence] = [*self.sequences[sequence], piece]
            else:
                room, sequence = self.capacity, len(self.sequences)
                self.sequences.append([piece])
                self.room.append(0)
            room -= length
            self.room[sequence] = room
            by_room[room].append(sequence)
            rooms |= 1 << room
        return self

    def score(self) -> tuple[int, int]:
        """Fewer sequences are better, then fuller ones."""
        return -len(self.sequences), sum((self.capacity - room) ** 2 for room in self.room)


def _longest_first(pieces: list[int], lengths: list[int]) -> list[int]:
    return sorted(pieces, key=lengths.__getitem__, reverse=True)


def _crossed(mother: Packing, father: Packing, lengths: list[int], random: Random) -> Packing:
    """The mother's packing with a share of the father's best-filled sequences taken over whole."""
    ranked = sorted(range(len(father.room)), key=father.room.__getitem__)
    good = [s for s in ranked[: len(ranked) // 2 + 1] if random.random() < 0.5]
    taken = {piece for s in good for piece in father.sequences[s]}
    # The emptiest sequences are broken up too, so their pieces find better places.
    emptiest = set(sorted(range(len(mother.room)), key=mother.room.__getitem__)[-max(2, len(mother.room) // 50) :])
    kept, displaced = [], []
    for s, sequence in enumerate(mother.sequences):
        if s not in emptiest and taken.isdisjoint(sequence):
            kept.append(s)
        else:
            displaced += [piece for piece in sequence if piece not in taken]
    child = Packing(
        mother.capacity,
        [father.sequences[s] for s in good] + [mother.sequences[s] for s in kept],
        [father.room[s] for s in good] + [mother.room[s] for s in kept],
    )
    return child.place(_longest_first(displaced, lengths), lengths)


def _settled(patterns: list[list[int]], lengths: list[int], capacity: int) -> Packing:
    """A packing that follows guests' patterns as far as pieces of those lengths are at hand."""
    at_hand = defaultdict(list)
    for piece, length in enumerate(lengths):
        at_hand[length].append(piece)
    packing = Packing(capacity)
    for pattern in patterns:
        needed = defaultdict(int)
        for length in pattern:
            needed[length] += 1
        if all(len(at_hand[length]) >= n for length, n in needed.items()):
            packing.sequences.append([at_hand[length].pop() for length in pattern])
            packing.room.append(capacity - sum(pattern))
    rest = [piece for pieces in at_hand.values() for piece in pieces]
    return packing.place(_longest_first(rest, lengths), lengths)


def breed(
    lengths: list[int], capacity: int, guests: list[list[int]] = (), seed: int = 0, generations: int = GENERATIONS
) -> tuple[Packing, bool]:
    """The best packing found, and whether it has the least number of sequences possible."""
    bound = math.ceil(sum(lengths) / capacity)
    everything = list(range(len(lengths)))
    tribe = [Packing(capacity).place(_longest_first(everything, lengths), lengths)]
    if len(tribe[0].sequences) == bound:
        return tribe[0], True
    random = Random(seed)
    if guests:
        tribe.append(_settled(guests, lengths, capacity))
    while len(tribe) < 6:
        stir = {piece: lengths[piece] * random.uniform(0.7, 1.3) for piece in everything}
        tribe.append(Packing(capacity).place(sorted(everything, key=stir.__getitem__, reverse=True), lengths))
    tribe.sort(key=Packing.score, reverse=True)
    for _ in range(generations):
        if len(tribe[0].sequences) == bound:
            break
        mother, father = random.sample(tribe[:4], 2)
        tribe[-1] = _crossed(mother, father, lengths, random)
        tribe.sort(key=Packing.score, reverse=True)
    return tribe[0], len(tribe[0].sequences) == bound


def _packed(group: pa.Table, capacity: int, guests: list[list[int]], seed: int) -> pa.Table:
    lengths = group.column("length").to_pylist()
    packing, best = breed(lengths, capacity, guests, seed)
    sequence, offset, room = [0] * len(lengths), [0] * len(lengths), [0] * len(lengths)
    for s, pieces in enumerate(packing.sequences):
        at = 0
        for piece in pieces:
            sequence[piece], offset[piece], room[piece] = s, at, packing.room[s]
            at += lengths[piece]
    return pa.table(
        {
            "piece_no": group.column("piece_no"),
            "length": group.column("length"),
            "island": group.column("island"),
            "sequence": pa.array(sequence, pa.int64()),
            "offset": pa.array(offset, pa.int64()),
            "room": pa.array(room, pa.int64()),
            "best": pa.array([best] * len(lengths), pa.bool_()),
        }
    )


_PACKED = "piece_no bigint, length bigint, island bigint, sequence bigint, offset bigint, room bigint, best boolean"


def _island_round(pieces: DataFrame, capacity: int) -> DataFrame:
    return pieces.groupBy("island").applyInArrow(lambda group: _packed(group, capacity, [], 0), _PACKED)


def _migrate(packed: DataFrame, islands: int, capacity: int, seed: int) -> DataFrame:
    """Breed again on islands that missed the bound, with the best-filled sequences of the island ``seed`` places before."""
    own = packed.where("not best").select("piece_no", "length", "island")
    sent = packed.withColumn("island", F.pmod(F.col("island") + seed, F.lit(islands)))
    sent = sent.join(F.broadcast(own.select("island").distinct()), "island", "left_semi")
    full = sent.groupBy("island", "sequence").agg(F.first("room").alias("room"), F.collect_list("length").alias("lengths"))
    rank = F.row_number().over(Window.partitionBy("island").orderBy("room", "sequence"))
    elites = (
        full.withColumn("rank", rank)
        .where(F.col("rank") <= ELITES)
        .select("island", "lengths")
    )

    def again(own: pa.Table, guests: pa.Table) -> pa.Table:
        return _packed(own, capacity, guests.column("lengths").to_pylist(), seed)

    return own.groupBy("island").cogroup(elites.groupBy("island")).applyInArrow(again, _PACKED)


def pack(pieces: DataFrame, scratch: Scratch, capacity: int = CAPACITY) -> DataFrame:
    """Assign pieces to sequences of at most ``capacity`` tokens, as few as it finds.

    ``pieces`` has ``piece_no`` (long, unique) and ``length`` (1 to ``capacity``).
    Returns ``piece_no``, ``sequence_id`` and ``offset``. An island holds about
    ``ISLAND_PIECES`` pieces, so no task grows with the input.
    """

    def dealt(rows: DataFrame) -> tuple[DataFrame, int]:
        islands = max(1, math.ceil(rows.count() / ISLAND_PIECES))
        island = F.pmod(F.xxhash64("piece_no"), F.lit(islands)).alias("island")
        return rows.select("piece_no", "length", island), islands

    own, islands = dealt(pieces)
    packed = scratch.keep(_island_round(own, capacity), "packed")
    for turn in range(1, MIGRATIONS + 1):
        if islands == 1 or packed.where("best").count() == packed.count():
            break
        again = _migrate(packed, islands, capacity, turn)
        packed = scratch.keep(packed.where("best").unionByName(again), "packed")
    number = F.col("island") * F.lit(1 << 32) + F.col("sequence")
    result = packed.select("piece_no", number.alias("sequence_id"), "offset")
    if islands == 1:
        return result
    loose = F.col("room") > F.lit(int(capacity * (1 - LOOSE)))
    rest, _ = dealt(packed.where(loose))
    joined = _island_round(rest, capacity).select("piece_no", (-1 - number).alias("sequence_id"), "offset")
    return packed.where(~loose).select("piece_no", number.alias("sequence_id"), "offset").unionByName(joined)


def pack_documents(
    pieces: DataFrame, scratch: Scratch, capacity: int = CAPACITY
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``; see ``pack``.

    Further columns pass through. An empty table gives an empty result.
    """
    rows = scratch.keep(pieces.withColumn("piece_no", F.monotonically_increasing_id()), "pieces")
    return rows.join(pack(rows.select("piece_no", "length"), scratch, capacity), "piece_no").drop("piece_no")
