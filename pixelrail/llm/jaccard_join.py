"""Near-duplicate documents: a self-join on the Jaccard similarity of word n-grams.

Two sets that overlap enough share an element among the rarest of either. Documents
meet over those elements, and a prefix tree per meeting finds the pairs that are
similar. Pairs only matter for the groups they form, so equal sets count once and a
large meeting is joined block by block, never as all of its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pixelrail.llm.components import components
from pixelrail.llm.prefix_tree import PrefixTree
from pixelrail.llm.rows import ROW, as_table, slices, text_bytes, with_row_key, without_rows
from pixelrail.llm.shingles import SLICE_BYTES, shingle_sets
from pixelrail.session import materialize

WORDS, PERCENT = 5, 80
#: The commonest shingles, which are put last in every set. The list is shared with all tasks.
COMMON = 1_000_000
#: Shingles counted together; in such a block, one must occur in SEEN documents to be reported.
COUNTED, SEEN = 4_000_000, 2
#: Documents to read a second time, up to which their keys are sent to every task.
SENT_KEYS = 4_000_000
#: Shingles that one prefix tree holds, about.
BLOCK = 1_000_000
#: Documents with the same shingle from which they are dealt to several meetings.
CROWD = 20_000
#: Documents with the same shingle up to which all pairs of them are tested for their sizes.
TESTED = 16


def _class(shingles) -> int:
    """Names a set; equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _profile(k: int):
    """A row for each document with its set's size and class, and rows for common shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        names = [ROW, "n", "class", "shingle", "count"]
        waiting, held, known = [], 0, set()

        def common() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True) if waiting else (np.empty(0, np.uint64), np.empty(0, int))
            often = counts >= SEEN
            found, counts = found[often].view(np.int64), counts[often]
            none = pa.nulls(len(found), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(found), pa.array(counts)], names=names)

        for batch in slices(batches, "text", SLICE_BYTES):
            sizes, classes = [], []
            for s in shingle_sets(*text_bytes(batch.column(1)), k):
                sizes.append(len(s))
                classes.append(_class(s) if len(s) else None)
                if len(s) and classes[-1] not in known:
                    known.add(classes[-1])
                    waiting.append(s)
                    held += len(s)
            none = pa.nulls(len(sizes), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), none, none], names=names)
            if held >= COUNTED:
                yield common()
                waiting, held, known = [], 0, set()
        yield common()

    return run


def _rarest(k: int, percent: int, common, counts):
    """For each class of a task the shingles of which any similar set has one: those up
    to the required overlap, in the order rare to common, with their places in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        order, seen = common.value, counts.value
        known: set[int] = set()
        for batch in slices(batches, "text", SLICE_BYTES):
            out: list[tuple] = []
            for s in shingle_sets(*text_bytes(batch.column(1)), k):
                if not len(s) or (name := _class(s)) in known:
                    continue
                known.add(name)
                often = np.zeros(len(s), np.int64)
                if len(order):
                    at = np.minimum(np.searchsorted(order, s), len(order) - 1)
                    often = np.where(order[at] == s, seen[at], 0)
                first = len(s) - -(-percent * len(s) // 100) + 1
                chosen = np.argsort(often, kind="stable")[:first]
                parts = often[chosen].astype(np.int64) // CROWD
                out.append((s[chosen].view(np.int64), np.where(parts > 0, 1 + name % (parts + 1), 0), np.full(first, name), np.full(first, len(s)), np.arange(first)))
            if out:
                columns = map(np.concatenate, zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(t)) for c, t in zip(columns, _MEET, strict=True)], names=["shingle", "salt", "class", "n", "place"])

    return run


_MEET = ("i8", "i4", "i8", "i4", "i4")


def _hosts(percent: int):
    """Classes that have a shingle in common and may be similar, with a host for each shingle.

    Two similar sets have nothing in common before their first common shingle, so at that
    one enough of both must remain. Where few meet, each pair is put to that test. Rows
    come sorted by shingle and salt, which CROWD keeps to a bounded number each."""

    def meet(rows: pa.Table) -> pa.RecordBatch:
        import numpy as np

        shingle, salt, name, n, place = (rows.column(i).to_numpy() for i in range(5))
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (salt[1:] != salt[:-1])))
        meeting = np.cumsum(new) - 1
        sizes = np.bincount(meeting)
        some = np.flatnonzero((sizes[meeting] > 1) | (salt > 0))
        shingle, salt, name, n, place, meeting = (x[some] for x in (shingle, salt, name, n, place, meeting))
        alive = (sizes[meeting] > TESTED) | (salt > 0)
        left = (n - place).astype(np.int64)
        for step in range(1, min(TESTED, len(some))):
            i = np.flatnonzero((meeting[step:] == meeting[:-step]) & (name[step:] != name[:-step]))
            i = i[np.minimum(left[i], left[i + step]) * (100 + percent) >= percent * (n[i].astype(np.int64) + n[i + step])]
            alive[i] = alive[i + step] = True
        shingle, salt, name, n, meeting = (x[alive] for x in (shingle, salt, name, n, meeting))
        hosts = name
        if len(name):
            starts = np.flatnonzero(np.concatenate(([True], meeting[1:] != meeting[:-1])))
            hosts = np.repeat(np.minimum.reduceat(name, starts), np.diff(np.append(starts, len(name))))
        crowded = np.where(salt > 0, shingle, 0)
        found = np.unique(np.stack((name, hosts, crowded, n)), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(found[2], mask=found[2] == 0), pa.array(found[3])], names=["class", "host", "crowded", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            shingle, salt = rows["shingle"].to_numpy(), rows["salt"].to_numpy()
            whole = np.flatnonzero((shingle != shingle[-1:]) | (salt != salt[-1:]))
            cut = int(whole[-1]) + 1 if len(whole) else 0
            if cut:
                yield meet(rows.slice(0, cut))
            held = rows.slice(cut)
        if held is not None and len(held):
            yield meet(held)

    return run


def _links(percent: int):
    """Links that join each group of similar sets of one block to its first set."""

    def run(block: pa.Table) -> pa.Table:
        import numpy as np

        classes, first = np.unique(block["class"].to_numpy(), return_index=True)
        kept = block["shingles"].take(pa.array(first)).combine_chunks()
        flat = kept.values.to_numpy().view(np.uint64)
        ends = kept.offsets.to_numpy()
        label = PrefixTree([flat[a:b] for a, b in zip(ends, ends[1:], strict=False)]).groups(percent)
        linked = label != np.arange(len(label))
        return pa.table({"u": classes[linked], "v": classes[label[linked]]})

    return run


def _joined(texts: DataFrame, rows: DataFrame, seats: DataFrame, k: int, percent: int) -> DataFrame:
    """Links found by a prefix tree over each block of ``seats`` (``class`` and the keys of a block).

    ``rows`` names a document of each class, whose set is made from the text again: that
    moves only the sets that meet, each straight to its blocks."""
    keys = [c for c in seats.columns if c != "class"]
    seated = materialize(seats.groupBy("class").agg(F.collect_list(F.struct(*keys)).alias("seats")).join(rows, "class").select(ROW, "seats"))
    if seated.count() <= SENT_KEYS:
        seated = F.broadcast(seated)  # else both sides are shuffled

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in slices(batches, "text", SLICE_BYTES):
            sets = list(shingle_sets(*text_bytes(batch.column(0)), k))
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([_class(s) for s in sets], pa.int64()), shingles], names=["seats", "class", "shingles"])

    joined = texts.join(seated, ROW).select("text", "seats")
    schema = StructType([joined.schema["seats"], StructField("class", LongType()), StructField("shingles", ArrayType(LongType()))])
    sets = joined.mapInArrow(read, schema).select(F.explode("seats").alias("seat"), "class", "shingles")
    return sets.groupBy(*(F.col("seat")[key].alias(key) for key in keys)).applyInArrow(_links(percent), "u long, v long").distinct()


def _meetings(texts: DataFrame, profile: DataFrame, k: int, percent: int) -> DataFrame:
    """``class, n, host``: classes that share a rare shingle have a common host.

    The host is the least class with that shingle. A shingle of very many documents is
    first dealt over several groups, whose hosts then get one host together."""
    import numpy as np

    top = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow()
    order = top["shingle"].to_numpy().view(np.uint64)
    at = np.argsort(order)
    context = texts.sparkSession.sparkContext
    common, counts = context.broadcast(order[at]), context.broadcast(top["count"].to_numpy().astype(np.int32)[at])
    rare = texts.mapInArrow(_rarest(k, percent, common, counts), "shingle long, salt int, class long, n int, place int")
    met = materialize(rare.repartition("shingle", "salt").sortWithinPartitions("shingle", "salt").mapInArrow(_hosts(percent), "class long, host long, crowded long, n long").distinct())
    crowds = met.where("crowded is not null").groupBy("crowded").agg(F.min("host").alias("of_all"))
    return met.join(crowds, "crowded", "left").select("class", "n", F.coalesce("of_all", "host").alias("host")).distinct()


def _class_links(texts: DataFrame, profile: DataFrame, k: int, percent: int) -> DataFrame:
    """Links between similar classes, enough to connect each group of them."""
    rows = profile.where("class is not null").groupBy("class").agg(F.min(ROW).alias(ROW))
    met = materialize(_meetings(texts, profile, k, percent))
    blocks = F.ceil(F.sum("n") / BLOCK).cast("int")
    hosts = met.groupBy("host").agg(F.count("*").alias("size"), blocks.alias("blocks")).where("size > 1")
    # The host itself sits in every block of its meeting.
    seats = met.join(hosts, "host").withColumn("block", F.when(F.col("class") == F.col("host"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("class"), "blocks").cast("int"))))
    seats = materialize(seats.select("host", "class", "n", "blocks", F.explode("block").alias("block")))
    links = materialize(_joined(texts, rows, seats.select("host", "class", "block"), k, percent))
    large = seats.where("blocks > 1")
    if not large.take(1):
        return links
    # Two members of different blocks may be similar and not yet connected. One of them
    # is then outside the host's group; such members visit all blocks of the meeting.
    of_class = large.join(components(links).withColumnRenamed("node", "class"), "class", "left").withColumn("group", F.coalesce("component", "class"))
    of_host = of_class.where("class = host and block = 0").select("host", F.col("group").alias("host_group"))
    apart = materialize(of_class.join(of_host, "host").where("group != host_group").select("host", "class", "n", "blocks").distinct())
    if not apart.take(1):
        return links
    rounds = apart.groupBy("host").agg(blocks.alias("visits"))
    each_block, each_visit = (F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("blocks", "visits"))
    visitors = apart.join(rounds, "host").select("host", "class", F.pmod(F.xxhash64("class", F.lit("visit")), "visits").cast("int").alias("visit"), each_block.alias("block"))
    visited = large.join(rounds, "host").select("host", "class", each_visit.alias("visit"), "block")
    return links.unionByName(_joined(texts, rows, visitors.unionByName(visited).distinct(), k, percent))


def near_duplicates(docs: DataFrame, k: int = WORDS, percent: int = PERCENT, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document: ``_row, doc_id, n_shingles, component_id``.

    A document's set holds its distinct ``k``-word shingles, letters A-Z lower-cased;
    with fewer words, the whole text is one shingle. Documents are linked when their
    sets' Jaccard similarity is at least ``percent`` in a hundred, and ``component_id``
    is the smallest id that links lead to, directly or over others. Null, empty and
    blank texts have no shingles and no links. Null ids only name a group of their own."""
    docs = as_table(docs)
    texts = with_row_key(docs).select(ROW, F.col(text_col).alias("text"))
    profile = materialize(texts.mapInArrow(_profile(k), f"{ROW} long, n long, class long, shingle long, count long"))
    groups = components(_class_links(texts, profile, k, percent))
    ids = with_row_key(docs).select(ROW, F.col(id_col).cast("long").alias("doc_id"))
    rows = ids.join(profile.where(f"{ROW} is not null").select(ROW, "n", "class"), ROW)
    rows = materialize(rows.join(groups.withColumnRenamed("node", "class"), "class", "left").select(ROW, "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "class").alias("group")))
    # Named by an aggregate that is joined back: a group may hold a third of all rows.
    names = rows.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"), F.min_by(ROW, F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first_row"))
    return rows.join(names, "group", "left").select(ROW, "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), F.coalesce(F.col("first_row") == F.col(ROW), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, k: int = WORDS, percent: int = PERCENT, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id."""
    docs = as_table(docs)
    return without_rows(docs, near_duplicates(docs, k, percent, text_col, id_col).where("not kept"))
