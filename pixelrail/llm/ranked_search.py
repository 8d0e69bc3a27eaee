"""The best documents of a large table for each of many search items.

The search is reversed: the items' terms are the index. It is sent to every task, each
document's term counts stream through it, and only a short heap for each item is kept."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelrail.llm.rows import small_batches
from pixelrail.session import materialize

#: Bytes of item texts that are indexed and sent to the tasks at once. More items are
#: searched in further passes over the documents.
INDEX_BYTES = 16 << 20
#: Groups in which the heaps of an item are merged before the last merge.
MERGES = 16

#: Digits, letters and all bytes of other than ASCII characters make terms; A-Z read as a-z.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats; none for null."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            counts = Counter(terms_of(text))
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(counts), pa.int64()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["item", "term", "times"])


def _count(terms: dict[bytes, int]):
    """Documents with terms (-1), all terms (-2), and the documents that hold each indexed term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = terms_of(text.as_py())
                if words:
                    counts[-1] += 1
                    counts[-2] += len(words)
                    counts.update(map(terms.__getitem__, terms.keys() & set(words)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["term", "documents"])

    return count


def _search(index, k: int, documents: int, all_terms: int):
    """One task's best ``k`` documents for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, starts, owners, weights, items = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in items]
        least = np.ones(len(items), np.int64)  # the score that a document needs to enter
        lengths = np.diff(starts)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = terms_of(text.as_py())
                found = Counter(filter(terms.__contains__, words))
                if not found:
                    continue
                of = np.fromiter(map(terms.__getitem__, found), np.int64, len(found))
                times = np.fromiter(found.values(), np.int64, len(found))
                share = 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * len(words) * documents // all_terms))
                many = lengths[of]
                place = np.arange(many.sum()) + np.repeat(starts[of] - np.cumsum(many) + many, many)
                scores = np.zeros(len(items), np.int64)
                np.add.at(scores, owners[place], weights[place] * np.repeat(share, many))
                for item in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -doc_id)
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        best = [(item, -doc, score) for item, heap in zip(items.tolist(), heaps, strict=True) for score, doc in heap]
        columns = zip(*best, strict=True) if best else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])

    return search


def _search_items(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``item, rank, doc_id, score`` for the items ``item, text``, which fit in one index."""
    spark = docs.sparkSession
    rows = items.select("item", "text").mapInArrow(_item_terms, "item long, term binary, times long").toArrow()
    known, owner = np.unique(rows["item"].to_numpy(), return_inverse=True)
    spelled = rows["term"].combine_chunks().dictionary_encode()
    terms = {term: number for number, term in enumerate(spelled.dictionary.to_pylist())}
    counts = dict(docs.select("text").mapInArrow(_count(terms), "term long, documents long").groupBy("term").agg(F.sum("documents")).collect())
    documents, all_terms = counts.get(-1, 0), counts.get(-2, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(n, 0) + 1))) for n in range(len(terms))], np.int64)
    term = spelled.indices.to_numpy()
    order = np.argsort(term, kind="stable")
    starts = np.searchsorted(term[order], np.arange(len(terms) + 1))
    index = spark.sparkContext.broadcast((terms, starts, owner[order], (weight[term] * rows["times"].to_numpy())[order], known))
    found = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_search(index, k, documents, all_terms), "item long, doc_id long, score long")
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(MERGES))], ["item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return found


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item the ``k`` documents of the highest
    score above 0, equal scores by ascending id.

    Terms are runs of digits, letters and characters beyond ASCII, without regard to the
    case of A-Z. A term weighs more the fewer documents hold it, and counts less the longer
    a document is; all but the logarithm is whole-number arithmetic, so scores are the same
    in any order of the rows.

    Null texts have no terms. Documents that repeat an id are ranked each; those without an
    id count in the statistics, but can't be returned. Items that repeat an id and its text
    are one, and every other row is searched on its own. Other columns are ignored."""
    docs = small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    found = [_search_items(docs, items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), k) for part in range(parts)]
    if not found:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where("false")
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.join(items.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
