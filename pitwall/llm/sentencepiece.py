"""SentencePiece encoding and decoding as shortest paths through a weighted transducer.

The transducer is compiled once from a model file: a normaliser (white space
becomes the piece mark, one mark is put in front), the pieces as arcs, and byte
arcs for characters that no piece holds.  Composed with a text it gives a
lattice of segmentations, and the best path in the tropical semiring (smallest
sum of weights) is the encoding.

In a unigram model an arc weighs minus its piece's log-probability.  A BPE
model defines its encoding by greedy merges instead, which is still a path
problem: a segmentation is the greedy one exactly if every two neighbouring
pieces, joined and encoded alone, come apart into the same two.  So an arc
weighs nothing after a piece it can stand beside and infinitely much after any
other, which leaves one finite path to every position.

No piece holds a mark after another character, so a text's encoding is that of
its words, and each worker process composes a word only once while it
remembers it.
"""

from __future__ import annotations

import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.common import add_from_column, add_from_text

MARK = "▁"
_NORMAL, _UNKNOWN, _UNIGRAM = 1, 2, 1
_GAP = re.compile(f"(?<=[^{MARK}]){MARK}")


class Words(dict):
    """Encoded words, each composed with the transducer when it is first met; bounded in size."""

    def __init__(self, transducer: Transducer) -> None:
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> bytes:
        found = self.transducer.word(word)
        if len(self) >= self.transducer.cache_size:
            self.clear()
        self[word] = found
        return found

    def __reduce__(self):
        return Words, (self.transducer,)


class Transducer:
    """A compiled model.  ``pieces`` are (text, score, kind) in id order, as in a model file."""

    def __init__(self, pieces: list[tuple[str, float, int]], unigram: bool = False,
                 dummy_prefix: bool = True, squeeze_spaces: bool = False, cache_size: int = 600_000) -> None:
        self.unigram, self.dummy_prefix, self.squeeze_spaces = unigram, dummy_prefix, squeeze_spaces
        self.arcs = {text: i for i, (text, _, kind) in enumerate(pieces) if kind == _NORMAL}
        self.scores = [score for _, score, _ in pieces]
        self.rank = {text: -self.scores[i] for text, i in self.arcs.items()}
        self.unknown_score = min(self.scores, default=0.0) - 10.0
        self.longest = max(map(len, self.arcs), default=1)
        self.bytes = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == 6}
        self.unknown = next((i for i, (_, _, kind) in enumerate(pieces) if kind == _UNKNOWN), 0)
        self.surface = [bytes([int(text[3:5], 16)]) if kind == 6 else
                        text.replace(MARK, " ").encode() if kind == _NORMAL else
                        " ⁇ ".encode() if kind == _UNKNOWN else b"" for text, _, kind in pieces]
        self.by_word = not any(_GAP.search(text) for text in self.arcs)
        #: Adjacent characters inside any piece; no path crosses between two others.
        self.inside = {a + b for text in self.arcs for a, b in pairwise(text)}
        self.beside: dict[tuple[str, str], bool] = {}
        self.words = Words(self)
        self.cache_size = cache_size

    def normalise(self, text: str) -> str:
        if self.squeeze_spaces:
            text = re.sub(" +", " ", text.replace(MARK, " ")).strip(" ")
        text = text.replace(" ", MARK)
        return MARK + text if text and self.dummy_prefix else text

    def merged(self, text: str) -> list[str]:
        """Greedy merges on a short text: the best-scored pair first, the leftmost of equals."""
        parts, rank = list(text), self.rank
        while True:
            best, place = None, 0
            for i in range(len(parts) - 1):
                new = rank.get(parts[i] + parts[i + 1])
                if new is not None and (best is None or new < best):
                    best, place = new, i
            if best is None:
                return parts
            parts[place:place + 2] = [parts[place] + parts[place + 1]]

    def can_follow(self, before: str, piece: str) -> bool:
        """Whether greedy merges leave ``before`` and ``piece`` side by side ("": the start)."""
        key = before, piece
        if (known := self.beside.get(key)) is None:
            if len(self.beside) > self.cache_size:
                self.beside.clear()
            known = self.beside[key] = self.merged(before + piece) == [x for x in key if x]
        return known

    def shortest_path(self, text: str) -> list[str]:
        """The pieces, and single characters outside all pieces, on the best path through ``text``."""
        return self._cheapest_path(text) if self.unigram else self._finite_path(text)

    def _finite_path(self, text: str) -> list[str]:
        """The only path of finite weight, searched depth first by the longest arc.

        Just one finite path leads to any position, so none is visited twice.
        """
        arcs, beside, path, before, at, end = self.arcs, self.beside, [], "", 0, len(text)
        size = min(self.longest, end)
        while at < end:
            while size:
                piece = text[at:at + size]
                if size == 1 or piece in arcs:
                    fits = beside.get((before, piece))
                    if self.can_follow(before, piece) if fits is None else fits:
                        break
                size -= 1
            if size:
                path.append(piece)
                at += size
                size, before = min(self.longest, end - at), piece
            else:
                size = len(path.pop())
                at -= size
                size, before = size - 1, path[-1] if path else ""
        return path

    def _cheapest_path(self, text: str) -> list[str]:
        ends: list[tuple[float, str]] = [(0.0, "")]
        for end in range(1, len(text) + 1):
            pieces = (text[start:end] for start in range(max(0, end - self.longest), end))
            ends.append(min((ends[end - len(piece)][0] - self.scores[self.arcs[piece]], piece)
                            if piece in self.arcs else (ends[end - 1][0] - self.unknown_score, piece)
                            for piece in pieces if piece in self.arcs or len(piece) == 1))
        path, at = [], len(text)
        while at:
            path.append(ends[at][1])
            at -= len(path[-1])
        return path[::-1]

    def ids(self, text: str) -> list[int]:
        """Piece ids of a normalised text."""
        found = []
        for piece in self.shortest_path(text):
            if piece in self.arcs:
                found.append(self.arcs[piece])
            elif self.bytes:
                found += [self.bytes[b] for b in piece.encode()]
            else:
                found.append(self.unknown)
        return found

    def word(self, word: str) -> bytes:
        """The ids of a word (its mark left out) as 32-bit integers."""
        core = word.rstrip(".,;:!?")
        if core and core != word and core[-1] + word[len(core)] not in self.inside:
            return self.words[core] + array("i", self.ids(word[len(core):])).tobytes()
        return array("i", self.ids(MARK + word)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of any text as 32-bit integers."""
        text = self.normalise(text)
        if not (self.by_word and text.startswith(MARK)):
            return array("i", self.ids(text)).tobytes()
        words = text[1:].split(MARK) if MARK * 2 not in text else _GAP.split(text[1:])
        if text.startswith(MARK * 2):  # leading marks belong to the first word
            first, *words = _GAP.split(text)
            return array("i", self.ids(first)).tobytes() + b"".join(map(self.words.__getitem__, words))
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The text of each list of ids; bytes that form no character become replacement marks."""
        # One lookup for all ids leaves their surfaces end to end, so texts are slices of its data.
        found = pa.array(self.surface, pa.large_binary()).take(lists.flatten())
        _, starts, data = found.buffers()
        starts = np.frombuffer(starts, np.int64)
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = starts[np.cumsum([0, *counts])].tolist()
        texts = (str(data[a:b], "utf-8", "replace") if a < b else "" for a, b in pairwise(ends))
        return [text[1:] if self.dummy_prefix and text.startswith(" ") else text for text in texts]


def compile_model(path: str) -> Transducer:
    """The transducer of a SentencePiece model file."""
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap:
        raise ValueError(f"{path}: only identity normalisation is supported")
    return Transducer([(p.piece, p.score, p.type) for p in model.pieces],
                      unigram=model.trainer_spec.model_type == _UNIGRAM,
                      dummy_prefix=rules.add_dummy_prefix, squeeze_spaces=rules.remove_extra_whitespaces)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """``documents`` with ``token_ids``, the ids of the whole text; a null or empty text has none."""
    # A worker process keeps the broadcast object, and with it the words it knows, between tasks.
    shared = documents.sparkSession.sparkContext.broadcast(compile_model(model_path))

    def task():
        transducer = shared.value

        def encode(texts):
            found = [transducer.encode(text) if text else b"" for text in texts]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                             pa.array(np.frombuffer(b"".join(found), np.int32)))]
        return encode

    return add_from_text(documents, "token_ids array<int>", task)


def decode_texts(tokens: DataFrame, model_path: str) -> DataFrame:
    """``tokens`` with ``decoded``, the text that ``token_ids`` stand for; null ids give empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(compile_model(model_path))

    def task():
        transducer = shared.value
        return lambda lists: [pa.array(transducer.decode(lists), pa.string())]

    return add_from_column(tokens, "token_ids", "decoded string", task)
