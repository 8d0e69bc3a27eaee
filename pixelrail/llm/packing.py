"""Pack documents into fixed-size token sequences with a grouping genetic algorithm.

A chromosome is a whole packing, and its genes are bins. Crossover copies
well-filled bins of one parent into the other, dissolves the bins that then hold a
document twice, and puts the displaced documents where they fit best. Populations
evolve apart on islands, and each island's best packing moves on to the next one.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelrail.llm.rows import small_batches
from pixelrail.session import materialize

#: Splits a text into the parts that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Pieces that evolve together, and sequences that they fill, at least. Each such group may
#: end in a part-filled sequence, so larger groups waste less and take longer.
GROUP_PIECES, GROUP_SEQUENCES = 2_000, 400
#: Pieces of a group at most, about, which bounds the memory that very short ones take.
MOST_PIECES = 40_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 2, 10, 4

Packing = list[int]  # the bin of every piece


def byte_pair_encoder(ranks_path: str):
    """A tokenizer from a file of base64 tokens and ranks, one per line."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_pieces(docs: DataFrame, ranks_path: str, size: int, closing_id: int = 0, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Pieces of at most ``size`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    Each document's ids are followed by ``closing_id``, so null and empty texts give
    one piece of length 1. Of a longer document only the first piece may be shorter
    than ``size``. Texts never leave the task that reads them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder = byte_pair_encoder(ranks_path)
        for batch in batches:
            out: list[tuple] = []
            known: dict[str, list[tuple]] = {}  # copies within the batch are encoded once
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text or ""
                if (pieces := known.get(text)) is None:
                    ids = encoder.encode(text, allowed_special="all") if END_OF_TEXT in text else encoder.encode_ordinary(text)
                    ids.append(closing_id)
                    data = np.array(ids, "<u4").tobytes()
                    cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                    pieces = known[text] = [(i, a, b - a, zlib.crc32(data[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                out += [(doc, *p) for p in pieces]
            columns = list(zip(*out, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return small_batches(rows).mapInArrow(encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], order: list[int], size: int, placed: dict[int, int], bins: int) -> int:
    """Put the pieces of ``order`` each into the fullest bin with room for it.

    ``placed`` maps pieces to bins and is extended; bins 0 to ``bins`` - 1 exist.
    Returns the number of bins."""
    free = [size] * bins
    for i, b in placed.items():
        free[b] -= lengths[i]
    room = sorted((f, b) for b, f in enumerate(free) if f)
    for i in order:
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b, bins = size, bins, bins + 1
        placed[i] = b
        if left := left - lengths[i]:
            insort(room, (left, b))
    return bins


def fill_of(packing: Packing, lengths: list[int]) -> list[int]:
    filled = [0] * (max(packing) + 1)
    for b, n in zip(packing, lengths, strict=True):
        filled[b] += n
    return filled


def fitness(packing: Packing, lengths: list[int], size: int) -> float:
    """Fewer bins are better; among as many, uneven filling, which leaves room to close one."""
    filled = fill_of(packing, lengths)
    return -len(filled) + sum((f / size) ** 2 for f in filled) / (len(filled) + 1)


def crossover(a: Packing, b: Packing, lengths: list[int], size: int, rng) -> Packing:
    """Well-filled bins of ``b`` in place of the bins of ``a`` that they overlap."""
    filled = fill_of(b, lengths)
    ranked = sorted(range(len(filled)), key=filled.__getitem__, reverse=True)
    best = ranked[: max(1, len(ranked) // 2)]
    taken = {old: new for new, old in enumerate(rng.sample(best, max(1, len(best) // 3)))}
    placed = {i: taken[bin_] for i, bin_ in enumerate(b) if bin_ in taken}
    broken = {a[i] for i in placed}
    names: dict[int, int] = {}
    displaced = []
    for i, bin_ in enumerate(a):
        if i in placed:
            continue
        if bin_ in broken:
            displaced.append(i)
        else:
            placed[i] = names.setdefault(bin_, len(taken) + len(names))
    displaced.sort(key=lambda i: lengths[i] * rng.uniform(0.97, 1.0), reverse=True)
    best_fit(lengths, displaced, size, placed, len(taken) + len(names))
    return [placed[i] for i in range(len(lengths))]


def evolve(lengths: list[int], population: list[Packing], size: int, seed: int, generations: int = GENERATIONS) -> list[Packing]:
    """The population after some generations, best first. An empty one starts from
    best-fit packings of slightly shuffled descending lengths."""
    import random

    rng = random.Random(seed)
    for k in range(len(population), POPULATION):
        order = sorted(range(len(lengths)), key=lambda i: lengths[i] * rng.uniform(1 - 0.03 * k, 1.0), reverse=True)
        placed: dict[int, int] = {}
        best_fit(lengths, order, size, placed, 0)
        population = [*population, [placed[i] for i in range(len(lengths))]]
    scored = sorted(((fitness(p, lengths, size), p) for p in population), reverse=True)
    least = -(-sum(lengths) // size)
    for _ in range(generations):
        if max(scored[0][1]) + 1 == least:  # no packing can have fewer bins
            break
        a, b = rng.sample(scored, 2)
        child = crossover(a[1], b[1], lengths, size, rng)
        scored = sorted([*scored, (fitness(child, lengths, size), child)], reverse=True)[:POPULATION]
    return [p for _, p in scored[:POPULATION]]


def _epoch(size: int, number: int):
    """One stretch of evolution for every island; rows are islands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = row["lengths"]
                arrived = [row["migrant"]] if row["migrant"] else []
                population = evolve(lengths, [*arrived, *(row["population"] or [])], size, hash((row["pack"], row["island"], number)))
                yield pa.RecordBatch.from_pylist([row | {"population": population, "migrant": population[0], "score": fitness(population[0], lengths, size)}], schema=batch.schema)

    return run


_PLACED = pa.schema([(name, pa.int32() if name == "piece" else pa.int64()) for name in ("length", "row", "doc_id", "piece", "start", "ids_crc32", "sequence_id", "offset")])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack, items, packing in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            ends: dict[int, int] = {}
            for item, b in zip(items, packing, strict=True):
                item |= {"sequence_id": (pack << 24) + b, "offset": ends.get(b, 0)}
                ends[b] = item["offset"] + item["length"]
            yield pa.RecordBatch.from_pylist(items, schema=_PLACED)


def pack_pieces(pieces: DataFrame, size: int, group_pieces: int = GROUP_PIECES, group_sequences: int = GROUP_SEQUENCES) -> DataFrame:
    """``pieces`` (``doc_id, piece, start, length, ids_crc32``) plus ``sequence_id`` and
    ``offset``, their place in sequences of at most ``size`` tokens.

    Full pieces are a sequence each. The others are dealt into groups of about
    ``group_pieces``, or more if those fill fewer than ``group_sequences``, however many
    rows share an id, and every group evolves on several islands. No pieces, no rows."""
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = materialize(pieces.select(*columns)).withColumn("row", F.monotonically_increasing_id())
    full = pieces.where(F.col("length") >= size).select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < size)
    count, tokens = short.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    packs = max(1, round(max(min(count / group_pieces, tokens / size / group_sequences), count / max(group_pieces, MOST_PIECES))))
    groups = materialize(
        short.groupBy(F.pmod(F.xxhash64("row"), F.lit(packs)).alias("pack"))
        .agg(F.sort_array(F.collect_list(F.struct("length", "row", "doc_id", "piece", "start", "ids_crc32"))).alias("items"))
    )
    islands = groups.select("pack", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.col("items.length").alias("lengths")).selectExpr(
        "pack", "island", "lengths", "cast(null as array<array<int>>) population", "cast(null as array<int>) migrant", "cast(0 as double) score"
    )
    ring = Window.partitionBy("pack").orderBy("island")
    for number in range(EPOCHS):
        # Rows are few and each is much work, so they are dealt out evenly first.
        islands = islands.repartition("pack", "island").mapInArrow(_epoch(size, number), islands.schema)
        if number + 1 < EPOCHS:
            last = F.last("migrant").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            islands = islands.withColumn("migrant", F.coalesce(F.lag("migrant").over(ring), last))
    best = islands.groupBy("pack").agg(F.max_by("migrant", F.struct("score", "island")).alias("packing"))
    types = "length long, row long, doc_id long, piece int, start long, ids_crc32 long, sequence_id long, offset long"
    placed = groups.join(best, "pack").select("pack", "items", "packing").mapInArrow(_places, types)
    return full.unionByName(placed.drop("row"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, size: int = 2048, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Tokenize whole documents and pack them into sequences of ``size`` tokens.

    ``ranks_path`` is readable on every executor; it defaults to the byte-level
    vocabulary in the folder that TOKENIZER_DIR names."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(token_pieces(docs, ranks_path, size, text_col=text_col, id_col=id_col), size)
