"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The transducer has three parts: the normaliser, which marks spaces; one arc for every
piece; and byte arcs for characters without a piece. A pair of pieces that the
vocabulary's merges would have joined or cut otherwise weighs infinity, all others
nothing. In the tropical semiring, the shortest path over an input is then the one
segmentation that merging gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelrail.llm.rows import small_batches

SPACE = "▁"
#: No piece goes on over the end of a word, so paths are searched and kept by word:
#: the spaces before it and its characters.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose paths a worker keeps, and as many from before. Longer ones, such as whole
#: texts without spaces, hardly repeat and would fill the memory.
KEPT_WORDS, KEPT_CHARS = 400_000, 40


class Transducer:
    """Compiled from a model file of the merge-based kind with byte fallback."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        if not model.is_byte(model.piece_to_id("<0x00>")) or any(model.get_score(i) % 1 for i in range(size)):
            raise ValueError(f"{model_path} is no merge-based model with byte fallback")
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        names = {model.id_to_piece(i): i for i in plain}
        # Pieces join in the order of their scores; single characters are there from the start.
        self.order = {p: -model.get_score(i) for p, i in names.items() if len(p) > 1}
        self.halves = {p: h for p in self.order if (h := self._last_join(p))}
        self.arcs = {p: i for p, i in names.items() if len(p) == 1 or p in self.halves}
        # The length of the longest piece that begins with two characters.
        self.reach: dict[str, int] = {}
        for p in self.arcs:
            self.reach[p[:2]] = max(self.reach.get(p[:2], 1), len(p))
        self.outputs = [b""] * size
        for p, i in names.items():
            self.outputs[i] = p.replace(SPACE, " ").encode()
        for b, i in enumerate(self.bytes):
            self.outputs[i] = bytes([b])
        self._weights: dict[tuple[str, str], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def _last_join(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to form ``piece``, if it does form it."""
        parts = list(piece)
        while len(parts) > 1:
            rank, at = min((self.order.get(a + b, float("inf")), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == float("inf"):
                return None
            if len(parts) == 2:
                return parts[0], parts[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return None

    def _free(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left``: no join over their border came before
        the joins that made them. Joins are undone from the last one backwards."""
        order, halves = self.order, self.halves
        before = float("inf")
        while True:
            across = order.get(left + right)
            if across is not None and across < before:
                return False
            a = order[left] if left in halves else -1.0
            b = order[right] if right in halves else -1.0
            if a < 0 and b < 0:
                return True
            if a > b:
                before, left = a, halves[left][1]
            else:  # of equal joins the one further left comes first
                before, right = b + 0.5, halves[right][0]

    def path(self, word: str) -> tuple[int, ...]:
        """Output of the shortest path over ``word``.

        Each beginning of the word has one path of finite weight, so arcs are followed
        depth first, longest first, and a place that leads nowhere is not entered again."""
        arcs, reach, weights = self.arcs, self.reach, self._weights
        size = len(word)
        pieces: list[str] = [""]  # "" stands at the start and for byte arcs
        places = [0]
        closed = set()
        while (at := places[-1]) < size:
            before = pieces[-1]
            for end in range(min(size, at + reach.get(word[at : at + 2], 1)), at, -1):
                piece = word[at:end]
                if piece not in arcs or end in closed:
                    continue
                if before:
                    pair = (before, piece)
                    if (free := weights.get(pair)) is None:
                        free = weights[pair] = self._free(before, piece)
                    if not free:
                        continue
                pieces.append(piece)
                places.append(end)
                break
            else:
                if word[at] not in arcs and at + 1 not in closed:
                    pieces.append("")
                    places.append(at + 1)
                else:
                    closed.add(at)
                    pieces.pop()
                    places.pop()
        out: list[int] = []
        for piece, end in zip(pieces[1:], places[1:], strict=True):
            if piece:
                out.append(arcs[piece])
            else:
                out.extend(self.bytes[b] for b in word[end - 1].encode())
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        known, older, ids = self._known, self._older, []
        for word in _WORDS.findall(SPACE + text.replace(" ", SPACE)):
            path = known.get(word)
            if path is None:
                path = older.get(word) or self.path(word)
                if len(word) <= KEPT_CHARS:
                    known[word] = path
            ids += path
        if len(known) > KEPT_WORDS:  # words still in use come back from the older half
            self._known, self._older = {}, known
        if len(self._weights) > KEPT_WORDS:
            self._weights = {}
        return ids

    def decode(self, ids: list[int]) -> str:
        """The inverse: outputs in a row, without the space that the normaliser put first."""
        return b"".join(map(self.outputs.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def transducer(model_path: str) -> Transducer:
    return Transducer(model_path)


def _path(model_path: str | None) -> str:
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_path: str | None = None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``ids``, the pieces of each whole text; none for null and empty texts.

    ``model_path`` is readable on every executor; it defaults to the piece model in the
    folder that TOKENIZER_DIR names."""
    model = _path(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                some = batch.slice(part, 500)
                ids = [transducer(model).encode(t or "") for t in some.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return small_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id, ids``) plus ``text``. Null ids give an empty text."""
    model = _path(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = transducer(model)
            ids = batch.column(1)
            ends = ids.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
            flat = ids.flatten().to_numpy().tolist()
            texts = [outputs.decode(flat[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
