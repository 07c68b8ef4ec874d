"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search keeps the best way to reach each boundary, and needs only as many
boundaries as the longest piece has characters.  As soon as the best ways to
all of them run through one earlier boundary, everything before it is final and
its ids are written, so memory does not grow with the text.

No piece crosses from a word into the space after it, so all ways meet there;
the ids of a word are therefore remembered and reused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apmeter.llm.words import slices

_SPACE = "▁"
_NONE = float("-inf")


class PieceModel:
    """Pieces and scores of a SentencePiece model file with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        names = source.id_to_piece(list(ids))
        self.byte_ids = {int(names[i][1:-1], 16): i for i in ids if source.is_byte(i)}
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no byte fallback, so not every text could be decoded")
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.ids = {names[i].replace(_SPACE, " "): i for i in plain}
        scores = np.array([source.get_score(i) for i in plain])
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(2.7 - scores)  # merge ranks: piece frequencies fall about as 1/rank
        scores -= np.log(np.exp(scores).sum())
        #: Scores of all pieces; beginnings of pieces that are none themselves never win.
        self.steps = {piece[:n]: _NONE for piece in self.ids for n in range(1, len(piece))}
        self.steps.update(zip(self.ids, scores.tolist()))
        self.byte_score = float(scores.min()) - 10
        self.bytes = [b""] * len(names)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.encode()
        for byte, i in self.byte_ids.items():
            self.bytes[i] = bytes([byte])
        self.longest = max(map(len, self.ids))
        crossing = any(" " in piece.lstrip(" ") for piece in self.ids)
        self.segment = re.compile(r".+" if crossing else r" +[^ ]*|[^ ]+", re.DOTALL)

    def search(self, text: str) -> Iterator[int]:
        """The ids of the best-scoring pieces of ``text``; the first of equal ways wins."""
        steps, ids, n = self.steps, self.ids, len(text)
        done, check = 0, 4 * self.longest
        best, back = [0.0], [0]  # of the boundaries done, done + 1, ...
        for start in range(n):
            at = start - done
            so_far, k, end = best[at], at, start
            if len(best) == at + 1:
                best.append(_NONE)
                back.append(at)
            if text[start] not in ids:
                score = so_far + self.byte_score * len(text[start].encode())
                if score > best[at + 1]:
                    best[at + 1], back[at + 1] = score, at
            while end < n:
                end += 1
                k += 1
                score = steps.get(text[start:end])
                if score is None:
                    break
                if k == len(best):
                    best.append(_NONE)
                    back.append(at)
                if so_far + score > best[k]:
                    best[k], back[k] = so_far + score, at
            if at >= check:
                heads = {k for k in range(at + 1, len(best)) if best[k] > _NONE}
                while len(heads) > 1:
                    last = max(heads)
                    heads.remove(last)
                    heads.add(back[last])
                meet = heads.pop()
                if meet:
                    yield from self._path(text[done : done + meet], back, meet)
                    best, back, done = best[meet:], [b - meet for b in back[meet:]], done + meet
                check = max(4 * self.longest, 2 * (start - done))
        yield from self._path(text[done:], back, n - done)

    def _path(self, text: str, back: list[int], end: int) -> list[int]:
        ids: list[int] = []
        while end > 0:
            piece, end = text[back[end] : end], back[end]
            i = self.ids.get(piece)
            ids.extend([self.byte_ids[b] for b in reversed(piece.encode())] if i is None else [i])
        return ids[::-1]


class Codec:
    """Encodes and decodes texts; words seen before are looked up."""

    def __init__(self, model: PieceModel, limit: int = 400_000):
        self._model, self._limit, self._known = model, limit, {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, with a space put before it as the format has it; none for an empty text."""
        if not text:
            return np.empty(0, np.int32)
        known, search, out = self._known, self._model.search, []
        for part in self._model.segment.findall(" " + text):
            ids = known.get(part)
            if ids is None:
                ids = np.fromiter(search(part), np.int32).tobytes()
                if len(part) < 40:
                    if len(known) >= self._limit:
                        known.clear()
                    known[part] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._model.bytes.__getitem__, ids.tolist()))[1:].decode()


def tokenize(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded`` for every row of ``docs(doc_id, text)``.

    ``decoded`` is the text read back from the ids, byte for byte the input.  A
    null text gives no ids and a null ``decoded``.  ``model`` is the content of
    a SentencePiece model file, whose size bounds what is sent to the executors.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in slices(batches, max_bytes=2_000_000):
            texts = batch["text"].to_pylist()
            ids = [codec.encode(t or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array([None if t is None else codec.decode(i) for t, i in zip(texts, ids)], pa.string()),
                ],
                ["doc_id", "n_tokens", "token_ids", "decoded"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens int, token_ids array<int>, decoded string")


def document_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document and the SHA-256 of the text that they decode to.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    return token_table(docs, model_path)


def token_table(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids`` of every row and the SHA-256 of the text that they decode to."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        tokens = tokenize(docs, f.read())
    return tokens.select("doc_id", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))
