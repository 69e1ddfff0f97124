"""SentencePiece byte-pair encoding by backtracking, and decoding.

A merge-type encoder normally joins the best-ranked pair again and again.
Here an Aho-Corasick automaton lists the pieces that start at each position of
a segment, and the encoder walks left to right taking the longest one whose
border with the previous piece would survive merging.  Where no piece fits, it
steps back, and a bitfield of failed positions keeps it from trying them
again.  A border is checked by merging the two pieces' characters anew; the
answers are remembered.
"""

from __future__ import annotations

import functools
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
_NONE = float("-inf")
#: Remembered segments per worker; the memory starts anew beyond it.
REMEMBERED = 800_000


class PieceCodec:
    """Encodes and decodes with the pieces of one BPE model with byte fallback.

    The model must leave texts as they are but for the space mark in front
    and in place of each space; other models raise ValueError.
    """

    def __init__(self, model: bytes):
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        if lib.normalize(" ﬁ  a ") != f"{MARK} ﬁ{MARK}{MARK}a{MARK}":
            raise ValueError("the model rewrites texts before encoding them")
        self.end_id = lib.eos_id()
        self.ids, self.scores, self.byte_ids = {}, {}, [0] * 256
        self.pieces: list[bytes] = []
        for i in range(lib.get_piece_size()):
            piece = lib.id_to_piece(i)
            if lib.is_control(i):
                self.pieces.append(b"")
            elif lib.is_unknown(i):
                self.pieces.append(" ⁇ ".encode())
            elif lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            else:
                self.ids[piece], self.scores[piece] = i, lib.get_score(i)
                self.pieces.append(piece.replace(MARK, " ").encode())
        self.chars = {c for c in self.ids if len(c) == 1}
        self.inner = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.reached = {piece for piece in self.ids if self.merge(piece) == [piece]}
        self.automaton = ahocorasick.Automaton()
        for piece in self.reached:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            self.split = lambda text: [text]
        else:  # no piece spans a word's start, nor a line end unless one holds it
            ends = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.ids))
            self.split = re.compile(f"{MARK}+[^{MARK}{ends}]*|[^{MARK}{ends}]+|[{ends or MARK}]").findall
        self.borders: dict[tuple[str, str], bool] = {}
        self.segments: dict[str, tuple[int, ...]] = {}

    def merge(self, text: str) -> list[str]:
        """Join the best-scored adjacent pair, the leftmost of equals, until none is a piece."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, _NONE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) != _NONE:
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], _NONE)
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], _NONE)
        return parts

    def _border_holds(self, left: str, right: str) -> bool:
        pair = (left, right)
        holds = self.borders.get(pair)
        if holds is None:
            if len(self.borders) > REMEMBERED:
                self.borders.clear()
            holds = self.borders[pair] = self.merge(left + right) == [left, right]
        return holds

    def _known_run(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        if text in self.reached:
            return [text]
        longest = [text[last - length + 1:last + 1] for last, length in self.automaton.iter_long(text)]
        if all(map(self._border_holds, longest, longest[1:])):  # no step back is needed
            return longest
        starts: list[list[int]] = [[] for _ in text]
        for last, length in self.automaton.iter(text):  # shorter pieces of a start come first
            starts[last - length + 1].append(length)
        starts.append([])
        taken: list[str] = []
        left = [len(starts[0])]  # how many lengths are still to try at each open position
        at, failed, end = 0, 0, len(text)
        while at < end:
            lengths, before = starts[at], taken[-1] if taken else None
            for i in range(left[-1] - 1, -1, -1):
                after = at + lengths[i]
                piece = text[at:after]
                if not failed >> after & 1 and (before is None or self._border_holds(before, piece)):
                    left[-1] = i
                    taken.append(piece)
                    at = after
                    left.append(len(starts[at]))
                    break
            else:
                if not taken:
                    raise ValueError("the vocabulary has no consistent encoding of a text")
                failed |= 1 << at
                left.pop()
                at -= len(taken.pop())
        return taken

    def _atom(self, text: str) -> tuple[int, ...]:
        """The ids of a stretch that no piece reaches beyond."""
        ids = self.segments.get(text)
        if ids is None:
            known = self.chars.issuperset(text)
            ids = self.segments[text] = (tuple([self.ids[p] for p in self._known_run(text)]) if known else
                                         tuple([self.byte_ids[b] for b in text.encode("utf-8", "replace")]))
        return ids

    def _segment(self, text: str) -> tuple[int, ...]:
        """The ids of a text, cut wherever no piece holds the two characters that meet."""
        cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in self.inner]
        if not cuts:
            return self._atom(text)
        return tuple([i for a, b in zip([0, *cuts], [*cuts, len(text)]) for i in self._atom(text[a:b])])

    def encode(self, text: str) -> list[int]:
        """The ids of a text and the end id."""
        out: list[int] = []
        if text:
            known = self.segments
            for segment in self.split(MARK + text.replace(" ", MARK)):
                ids = known.get(segment)
                if ids is None:
                    if len(known) > REMEMBERED:
                        known.clear()
                    ids = known[segment] = self._segment(segment)
                out += ids
        out.append(self.end_id)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ids: one leading space goes, bytes that are no UTF-8 become U+FFFD each."""
        data = b"".join(map(self.pieces.__getitem__, ids))
        data = data[1:] if data[:1] == b" " else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _decode_bytewise(data)


def _decode_bytewise(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        for width in (1, 2, 3, 4):
            try:
                out.append(data[at:at + width].decode())
                break
            except UnicodeDecodeError:
                continue
        else:
            width = 1
            out.append("�")
        at += width
    return "".join(out)


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, kept from task to task."""
    return PieceCodec(model)


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, from any storage that Spark reads."""
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode_ids(text: Column, model: bytes) -> Column:
    """Ids of each whole text, closed by the end id; a null text counts as empty."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, flat, ends = _codec(model), array("i"), [0]
        for text in texts:
            flat.extend(array("i", codec.encode(text.as_py() or "")))
            ends.append(len(flat))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))

    return encode(text)


def round_trip(text: Column, model: bytes) -> Column:
    """A struct of the ``ids`` of each whole text, as from ``encode_ids``, and the text they ``decoded`` to."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        codec, flat, ends, back = _codec(model), array("i"), [0], []
        for text in texts:
            ids = codec.encode(text.as_py() or "")
            flat.extend(array("i", ids))
            ends.append(len(flat))
            back.append(codec.decode(ids))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(flat, np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(back, pa.string())], ["ids", "decoded"])

    return both(text)


def decode_ids(ids: Column, model: bytes) -> Column:
    """The text that a list of ids stands for; null for a null list."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([None if x.values is None else codec.decode(x.values.to_pylist()) for x in lists], pa.string())

    return decode(ids)
