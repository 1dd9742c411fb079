"""SentencePiece encoding and decoding of whole texts.

An Aho-Corasick automaton over all pieces reports, at each character, every piece that
ends there; each of them may improve the best score up to that character. One pass over
the characters so finds the best segmentation.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.llm.text import small_batches, whole_text

SPACE = "▁"
#: Distinct words whose segmentation a task remembers.
REMEMBERED_WORDS = 200_000


class PieceAutomaton:
    """An Aho-Corasick automaton: ``endings`` has, for each state, all pieces that end there, longest first."""

    def __init__(self, pieces: dict[str, tuple[int, int, float]]) -> None:
        self.follow: list[dict[str, int]] = [{}]
        self.endings: list[tuple] = [()]
        for text, piece in pieces.items():
            state = 0
            for character in text:
                if character not in self.follow[state]:
                    self.follow[state][character] = len(self.follow)
                    self.follow.append({})
                    self.endings.append(())
                state = self.follow[state][character]
            self.endings[state] = (piece,)
        self._suffix = [0] * len(self.follow)
        queue = list(self.follow[0].values())
        for state in queue:
            for character, after in self.follow[state].items():
                self._suffix[after] = self._next(self._suffix[state], character)
                queue.append(after)
            self.endings[state] += self.endings[self._suffix[state]]

    def _next(self, state: int, character: str) -> int:
        while state and character not in self.follow[state]:
            state = self._suffix[state]
        return self.follow[state].get(character, 0)

    def after(self, state: int, character: str) -> int:
        """The state after a character that the state has no edge for yet; it gets one."""
        self.follow[state][character] = found = self._next(self._suffix[state], character) if state else 0
        return found


class PieceCodec:
    """Encodes and decodes with the pieces of a SentencePiece model, given as the bytes of its file.

    A unigram model's scores are used as they are. Other models only rank their pieces; there
    a piece counts as minus the logarithm of its rank, as frequencies fall by Zipf's law.
    Characters without a piece become bytes. Every text decodes to itself.
    """

    def __init__(self, model: bytes) -> None:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self._bytes = {int(pieces.id_to_piece(i)[3:5], 16): i for i in ids if pieces.is_byte(i)}
        plain = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        ranked = sum(pieces.get_score(i).is_integer() for i in plain) > len(plain) / 2
        scored = {}
        self._raw, self._lengths = [b""] * len(ids), [0] * len(ids)
        worst = 0.0
        for i in plain:
            piece, score = pieces.id_to_piece(i), pieces.get_score(i)
            if ranked:
                score = -math.log(min(-score, len(ids)) + 2)
            worst = min(worst, score)
            scored[piece.replace(SPACE, " ")] = i, len(piece), score
            self._raw[i] = piece.replace(SPACE, " ").encode()
            self._lengths[i] = len(piece)
        self._automaton = PieceAutomaton(scored)
        for byte, i in self._bytes.items():
            self._raw[i] = bytes([byte])
        self._mark = array("i", [self._bytes[b] for b in SPACE.encode()]).tobytes()
        self._unknown = 2 * worst
        # Where no piece goes on past a word's end, words are independent and can be remembered.
        spans_words = any(SPACE in pieces.id_to_piece(i).lstrip(SPACE) for i in plain)
        self._parts = re.compile(".+" if spans_words else " *[^ ]+| +", re.DOTALL)
        self._word = lru_cache(REMEMBERED_WORDS)(self._segment)

    def _segment(self, text: str) -> bytes:
        """The ids of the best segmentation, as 32-bit numbers."""
        # For the end of each character: the best score up to it, and the last piece. The list's own end stands for the start.
        best, last = [-math.inf] * len(text) + [0.0], [-1] * len(text)
        follow, endings, state = self._automaton.follow, self._automaton.endings, 0
        for end, character in enumerate(text):
            after = follow[state].get(character)
            state = self._automaton.after(state, character) if after is None else after
            top = -math.inf
            for piece, length, score in endings[state]:
                score += best[end - length]
                if score > top:
                    top, last[end] = score, piece
            best[end] = top if last[end] >= 0 else best[end - 1] + self._unknown
        out, end = [], len(text) - 1
        while end >= 0:
            piece = last[end]
            if piece < 0:
                out += [self._bytes[b] for b in reversed(text[end].encode())]
                end -= 1
            else:
                out.append(piece)
                end -= self._lengths[piece]
        return array("i", out[::-1]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        # A mark in the text itself is no space, so it is spelled out between what stands around it.
        parts = (b"".join(map(self._word, self._parts.findall(part))) for part in (" " + text).split(SPACE))
        return np.frombuffer(self._mark.join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self._raw.__getitem__, ids.tolist())).decode()[1:]


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _model(path: str) -> bytes:
    return Path(path).read_bytes()


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of every text: ``id``, ``pieces`` and ``n_pieces``.

    ``model_path`` is a SentencePiece model with byte pieces, read where the job is planned. A
    null text counts as empty; an empty text is a lone space mark.
    """
    model = _model(model_path)

    def encode(batches):
        codec = _codec(model)
        for batch in small_batches(batches):
            pieces = [codec.encode(text.as_py()) for text in batch.column("text")]
            ends = np.cumsum([0, *map(len, pieces)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(pieces)),
                                              pa.array(np.diff(ends))], ["id", "pieces", "n_pieces"])

    rows = whole_text(docs, id_col, text_col)
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, pieces array<int>, n_pieces long")


def decode_pieces(encoded: DataFrame, model_path: str, id_col: str = "id", pieces_col: str = "pieces",
                  carried: Sequence[str] = ()) -> DataFrame:
    """The text of every list of piece ids: ``id`` and ``text``, then the ``carried`` columns as they are.

    A null list has an empty text.
    """
    model = _model(model_path)

    def decode(batches):
        codec = _codec(model)
        for batch in small_batches(batches):
            texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in batch.column(1)]
            yield batch.set_column(1, "text", pa.array(texts, pa.string()))

    names = {c: f"carried_{i}" for i, c in enumerate(carried)}
    rows = encoded.select(F.col(id_col).alias("id"), F.col(pieces_col).alias("text"),
                          *(F.col(c).alias(name) for c, name in names.items()))
    schema = StructType([StructField(f.name, StringType()) if f.name == "text" else f for f in rows.schema])
    return rows.mapInArrow(decode, schema).withColumnsRenamed({new: old for old, new in names.items()})
