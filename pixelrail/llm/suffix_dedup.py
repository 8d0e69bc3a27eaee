"""Passages that repeat across documents, found with a sparse suffix array.

Only suffixes that begin at minimisers are kept: positions that the words around them
select, and so the same ones in every copy of a passage. Sorted, copies lie side by side;
each suffix is compared with its neighbours and the match extended to the left and right.
Where more suffixes begin alike than are compared, the stretches of words around them are
matched by their hashes, over all partitions, so that no passage depends on the neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelrail.llm.rows import ROW, as_table, slices, text_bytes, with_row_key
from pixelrail.llm.shingles import SLICE_BYTES, hash_grams, hash_windows, hash_words
from pixelrail.session import materialize

#: Words that a reported passage has at least, and words that select a minimiser.
MIN_WORDS, GRAM = 50, 10
#: Suffixes on either side with which one is compared; the rest is matched by hashes.
NEIGHBOURS = 4


def _slide(values, width: int, pick):
    """``pick`` (minimum or maximum) over each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def minimisers(grams, width: int):
    """Positions that are the least of some ``width`` neighbouring grams.

    Of a stretch of equal grams, the last and some at a fixed distance from the first are
    enough."""
    import numpy as np

    if not len(grams):
        return np.empty(0, int)
    width = min(width, len(grams))
    least = _slide(grams, width, np.minimum)
    low = np.zeros(width - 1, grams.dtype)
    chosen = grams == _slide(np.concatenate((low, least, low)), width, np.maximum)
    place = np.arange(len(grams))
    new = np.concatenate(([True], grams[1:] != grams[:-1]))
    chosen &= ((place - np.maximum.accumulate(np.where(new, place, 0))) % max(1, width // 2) == 0) | np.append(new[1:], True)
    return np.flatnonzero(chosen)


def _positions(words: int):
    """The minimisers of each document: ``gram, _row, at``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in slices(batches, "text", SLICE_BYTES):
            hashes, _, _, first = hash_words(*text_bytes(batch.column(1)))
            grams = hash_grams(hashes, GRAM)
            found, places, rows = [], [], []
            for row, a, b in zip(batch.column(0).to_pylist(), first.tolist(), first[1:].tolist(), strict=False):
                if b - a >= words:
                    own = grams[a : b - GRAM + 1]
                    at = minimisers(own, words - GRAM + 1)
                    found.append(own[at])
                    places.append(at)
                    rows.append(np.full(len(at), row))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(rows)), pa.array(np.concatenate(places).astype(np.int32))], names=["gram", ROW, "at"])

    return run


def _suffixes(words: int):
    """For each shared position the words from there on and those before it, backwards.

    ``words`` of them on each side are enough: a longer match is covered by its other
    minimisers. Past the end of a text, and in no text, stands 0. ``low`` and ``high`` say
    with how many words before it a stretch of ``words`` words has no smaller gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        span, near = np.arange(words), np.arange(1, words - GRAM + 1)
        for batch in slices(batches, "text", SLICE_BYTES // 4):
            hashes, _, _, first = hash_words(*text_bytes(batch.column(1)))
            all_grams = hash_grams(hashes, GRAM)
            hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            for row, a, b, places in zip(batch.column(0).to_pylist(), first.tolist(), first[1:].tolist(), batch.column(2), strict=False):
                own = np.concatenate((np.zeros(words, np.uint32), hashes[a:b], np.zeros(words, np.uint32)))
                none = np.full(words, np.iinfo(np.uint64).max)
                grams = np.concatenate((none, all_grams[a : b - GRAM + 1], none))
                places = places.values.to_numpy()
                for part in range(0, len(places), 10_000):
                    at = places[part : part + 10_000]
                    centre = at[:, None] + words
                    right, left = own[centre + span].astype(">u4"), own[centre - 1 - span].astype(">u4")
                    before, after = (_first_true(grams[centre + way * near] < grams[centre]) for way in (-1, 1))
                    low = np.maximum(words - GRAM - after, at + words - (b - a))
                    high = np.minimum(before, at)
                    yield pa.RecordBatch.from_arrays([_fixed(right), _fixed(left), pa.array(np.full(len(at), row)), pa.array(at), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], names=["right", "left", ROW, "at", "low", "high"])

    return run


def _first_true(flags):
    """The column of the first true value in each row, or the number of columns."""
    import numpy as np

    return np.where(flags.any(axis=1), flags.argmax(axis=1), flags.shape[1])


def _fixed(matrix) -> pa.Array:
    import numpy as np

    width = matrix.shape[1] * 4
    offsets = np.arange(0, len(matrix) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def _words(column: pa.Array, words: int):
    """The rows of a column that ``_fixed`` made, as a matrix."""
    import numpy as np

    start = column.offset * words * 4
    return np.frombuffer(column.buffers()[2], np.uint8)[start : start + len(column) * words * 4].view(">u4").reshape(-1, words)


def _in_common(a, b):
    """With how many equal words each two rows begin."""
    return _first_true((a != b) | (a == 0))


def _matches(words: int):
    """Compare sorted suffixes with their neighbours, then match what these leave open.

    Gives places that are found (``_row, start, end, other``), and stretches of words
    that rows of other batches may share: their hash as ``window``, the least and largest
    row key that hold them here, and a place that is still in question."""

    def neighbours(right, left, rows):
        """Matching pairs ``i, j`` with their words before and after, and for each suffix how
        many words it may share with suffixes that it isn't compared with."""
        import numpy as np

        n = len(rows)
        beside = _in_common(right[:-1], right[1:])
        up = np.append(words, np.minimum.accumulate(beside))
        down = np.append(np.minimum.accumulate(beside[::-1])[::-1], words)
        pairs, same = [], beside
        for step in range(1, min(NEIGHBOURS, n - 1) + 1):
            if step > 1:
                same = np.minimum(same[:-1], beside[step - 1 :])
            i = np.flatnonzero((rows[step:] != rows[:-step]) & (same >= GRAM))
            before = _in_common(left[i], left[i + step])
            long = before + same[i] >= words
            pairs.append((i[long], i[long] + step, before[long], same[i][long]))
        if n > NEIGHBOURS:
            up[NEIGHBOURS:], down[:-NEIGHBOURS] = same, same
        return pairs, np.maximum(up, down)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            if not len(batch):
                continue
            right, left = _words(batch.column(0), words), _words(batch.column(1), words)
            rows, at, low, high = (batch.column(c).to_numpy() for c in range(2, 6))
            # All matches of a suffix hold its place, so together they are one stretch.
            start, end, other = at.copy(), at.copy(), rows.copy()
            pairs, reach = neighbours(right, left, rows)
            for i, j, before, after in pairs:
                for a, b in ((i, j), (j, i)):
                    np.minimum.at(start, a, at[a] - before)
                    np.maximum.at(end, a, at[a] + after)
                    other[a] = rows[b]
            low = np.maximum(low, words - reach)
            some = np.flatnonzero((reach >= GRAM) & (low <= high))
            before = np.arange(words - GRAM + 1)
            asked = (before >= low[some, None]) & (before <= high[some, None])
            which, before = np.nonzero(asked)
            window = hash_windows(np.hstack((left[some, ::-1], right[some])), words)[:, ::-1][:, : asked.shape[1]][asked]
            order = np.lexsort((rows[some][which], window))
            window, i = window[order], some[which[order]]
            place = at[i] - before[order]
            new = np.append(True, window[1:] != window[:-1])[: len(window)]
            group = np.cumsum(new) - 1
            least, most = rows[i[new]], rows[i[np.append(new[1:], True)[: len(new)]]]
            met = (least != most)[group]
            np.minimum.at(start, i[met], place[met])
            np.maximum.at(end, i[met], place[met] + words)
            other[i[met]] = np.where(least[group] == rows[i], most[group], least[group])[met]
            known = met | ((start[i] <= place) & (end[i] >= place + words))
            found = end > start
            yield _result(rows[found], start[found], end=end[found], other=other[found])
            told = np.setdiff1d(np.arange(len(least)), group[~known])
            yield _result(None, None, window=window[new][told].view(np.int64), least=least[told], most=most[told])
            yield _result(rows[i[~known]], place[~known], window=window[~known].view(np.int64), least=least[group[~known]], most=most[group[~known]])

    return run


def _result(row, start, **columns) -> pa.RecordBatch:
    """A batch of ``_SCHEMA``; columns that aren't given are null."""
    columns = {ROW: row, "start": start, **columns}
    n = max(len(c) for c in columns.values() if c is not None)
    kinds = {ROW: pa.int64(), "start": pa.int32(), "end": pa.int32(), "other": pa.int64(), "window": pa.int64(), "least": pa.int64(), "most": pa.int64()}
    return pa.RecordBatch.from_pydict({name: pa.nulls(n, kind) if columns.get(name) is None else pa.array(columns[name]).cast(kind) for name, kind in kinds.items()})


_SCHEMA = f"{ROW} long, start int, end int, other long, window long, least long, most long"


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Passages of at least ``min_words`` words that also stand in another document.

    One row each: ``doc_id, start_word, end_word`` (exclusive), ``words`` and ``other_id``,
    a document that shares it or its longest part. Words are runs of other characters than
    white space and compare without regard to the case of A-Z. Overlapping passages of a
    document are one. Null, empty and shorter texts have none; rows that repeat a document
    are documents of their own."""
    if min_words <= GRAM:
        raise ValueError(f"passages of more than {GRAM} words can be found")
    docs = as_table(docs)
    texts = with_row_key(docs).select(ROW, F.col(text_col).alias("text"))
    marks = materialize(texts.mapInArrow(_positions(min_words), f"gram long, {ROW} long, at int"))
    # Most grams occur once, which tells without any comparison that nothing matches there.
    # Stored, so that the join has two plain inputs and Spark can split a frequent gram.
    shared = materialize(marks.groupBy("gram").agg(F.min(ROW).alias("a"), F.max(ROW).alias("b")).where("a < b").select("gram"))
    places = marks.join(shared, "gram").groupBy(ROW).agg(F.sort_array(F.collect_list("at")).alias("at"))
    suffixes = texts.join(places, ROW).select(ROW, "text", "at").mapInArrow(_suffixes(min_words), f"right binary, left binary, {ROW} long, at int, low int, high int")
    order = ["right", "left", ROW, "at"]
    found = materialize(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_matches(min_words), _SCHEMA))
    # A batch asks at most once for a stretch of words, however many documents hold it.
    windows = found.where("window is not null")
    everywhere = windows.groupBy("window").agg(F.min("least").alias("least"), F.max("most").alias("most")).where("least < most")
    asked = windows.where("start is not null").select("window", ROW, "start").join(everywhere, "window")
    more = asked.select(ROW, "start", (F.col("start") + min_words).alias("end"), F.when(F.col("least") == F.col(ROW), F.col("most")).otherwise(F.col("least")).alias("other"))
    spans = found.where("window is null").select(ROW, "start", "end", "other").unionByName(more)
    spans = spans.groupBy(ROW, "start").agg(F.max("end").alias("end"), F.max_by("other", "end").alias("other"))
    own = Window.partitionBy(ROW).orderBy("start")
    reach = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", (reach.isNull() | (F.col("start") > reach)).cast("int")).withColumn("passage", F.sum("new").over(own))
    spans = spans.groupBy(ROW, "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"), F.max_by("other", F.col("end") - F.col("start")).alias("other"))
    ids = with_row_key(docs).select(ROW, F.col(id_col).cast("long").alias("doc_id"))
    others = ids.select(F.col(ROW).alias("other"), F.col("doc_id").alias("other_id"))
    return spans.join(ids, ROW).join(others, "other").select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("words"), "other_id")
