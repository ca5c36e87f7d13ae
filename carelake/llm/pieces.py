"""A SentencePiece vocabulary, and the cut of a text into pieces that its model asks for.

A unigram model cuts a text where the sum of scores is best. Of equal sums, the cut whose last piece
starts first wins, then the one before it, and so on. Other models have rules of their own: one that
was trained by merging pairs joins neighbours in the order of its merge ranks.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec, TrainerSpec

SPACE = "▁"
_MOST_CACHED = 600_000


def read_model(path: str | None = None) -> bytes:
    """The model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class Pieces:
    """Pieces of a unigram model, found in a text with an Aho-Corasick automaton."""

    summed = True  # the best cut follows from sums of scores

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.model
        normal = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
        scores = {i: float(sp.get_score(i)) for i in normal}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytewise = sp.is_byte(self.bytes[0])
        self.unknown = min(scores.values()) - 10
        self.single: dict[str, tuple[float, tuple[int, ...]]] = {}
        self.longer = ahocorasick.Automaton()
        self.longest, letters, joined = 1, set(), False
        for i in normal:
            piece = sp.id_to_piece(i)
            if len(piece) == 1:
                self.single[piece] = scores[i], (i,)
            else:
                self.longer.add_word(piece, (len(piece), scores[i], (i,)))
                self.longest = max(self.longest, len(piece))
                letters.update(piece)
                joined |= SPACE in piece.lstrip(SPACE)
        self.longer.make_automaton()
        # Units: no piece reaches across their edges, so each is cut by itself, once.
        alone = "".join(c for c in "\n\t\r" if c not in letters)
        self.unit = re.compile(".+" if joined else f"{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+|[{SPACE}{alone}]", re.DOTALL)
        self.counts: dict[str, int] = {}
        self.cuts: dict[str, tuple[int, ...]] = {}

    def normal(self, text: str | None) -> str:
        """The text as the model sees it, with spaces as visible marks; nothing for null or empty."""
        return self.model.normalize(text) if text else ""

    def alone(self, char: str) -> tuple[float, tuple[int, ...]]:
        """Score and ids of a character that is no piece: its bytes, where the model has them."""
        return self.unknown, tuple(self.bytes[b] for b in char.encode()) if self.bytewise else (self.model.unk_id(),)

    def count(self, text: str) -> int:
        """Number of pieces, counted once per unit."""
        total = 0
        for unit in self.unit.findall(text):
            n = self.counts.get(unit)
            if n is None:
                if len(self.counts) >= _MOST_CACHED:
                    self.counts.clear()
                n = self.counts[unit] = self._count(unit)
            total += n
        return total

    def _count(self, unit: str) -> int:
        """Pieces in the best cut, carried along with the best score; nothing is traced back."""
        best, pieces = [0.0], [0]
        matches = self.longer.iter(unit)
        end, match = next(matches, (-1, None))
        for at, char in enumerate(unit):
            top, n = -float("inf"), 0
            while end == at:  # the longest match comes first, so it keeps a tie
                score = best[at + 1 - match[0]] + match[1]
                if score > top:
                    top, n = score, pieces[at + 1 - match[0]] + 1
                end, match = next(matches, (-1, None))
            score, ids = self.single.get(char) or self.alone(char)
            if best[at] + score > top:
                top, n = best[at] + score, pieces[at] + len(ids)
            best.append(top)
            pieces.append(n)
        return pieces[-1]

    def encode(self, text: str) -> list[int]:
        """Ids of the best cut of a normalised text."""
        out: list[int] = []
        for unit in self.unit.findall(text):
            ids = self.cuts.get(unit)
            if ids is None:
                if len(self.cuts) >= _MOST_CACHED:
                    self.cuts.clear()
                ids = self._traced(unit)
                if len(unit) < 100:
                    self.cuts[unit] = ids
            out += ids
        return out

    def _traced(self, unit: str) -> tuple[int, ...]:
        _, back = self.forward(unit, 0, len(unit))
        at, parts = len(unit), []
        while at:
            at, ids = back[at]
            parts.append(ids)
        return tuple(i for ids in reversed(parts) for i in ids)

    def forward(self, text: str, start: int, stop: int) -> tuple[list[float], list[tuple[int, tuple[int, ...]]]]:
        """Best score from ``start`` to every place with pieces that begin before ``stop``, and the last piece."""
        none = -float("inf")
        best, back = [none] * (len(text) + 1), [(0, ())] * (len(text) + 1)
        best[start] = 0.0
        matches = self.longer.iter(text)
        end, match = next(matches, (-1, None))
        for at, char in enumerate(text):
            top, last = best[at + 1], back[at + 1]
            while end == at:
                begin = at + 1 - match[0]
                if begin < stop and best[begin] + match[1] > top:
                    top, last = best[begin] + match[1], (begin, match[2])
                end, match = next(matches, (-1, None))
            if at < stop:
                score, ids = self.single.get(char) or self.alone(char)
                if best[at] + score > top:
                    top, last = best[at] + score, (at, ids)
            best[at + 1], back[at + 1] = top, last
        return best, back


class RankedPieces(Pieces):
    """Pieces of a model that does not sum scores; SentencePiece joins them by the model's own rule."""

    summed = False

    def __init__(self, model: bytes) -> None:
        super().__init__(model)
        plain = ModelProto.FromString(model)  # texts come normalised and must stay as they are
        plain.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())

    def _count(self, unit: str) -> int:
        return len(self.plain.encode(unit))

    def encode(self, text: str) -> list[int]:
        """Ids of a normalised text."""
        return self.plain.encode(text)


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The pieces of a model, built once in each Python process."""
    unigram = ModelProto.FromString(model).trainer_spec.model_type == TrainerSpec.UNIGRAM
    return Pieces(model) if unigram else RankedPieces(model)
