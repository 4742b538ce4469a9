"""A SentencePiece vocabulary and the step that extends a best segmentation by one character.

Both the token counter and the codec walk a text from left to right and keep,
for every boundary, the piece that the best segmentation of the text up to
there ends with.  What "best" means depends on the vocabulary:

* ``unigram``: the pieces' log-probabilities have the largest sum.
* ``bpe``: the pieces are those that merging pairs in rank order leaves.  Ranks
  are not log-probabilities, so they are never summed.  A piece may follow
  another when no merge would have crossed the boundary between them, and
  exactly one piece ending at a boundary may follow what stands before it.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from dataclasses import dataclass, field

SPACE = "▁"
#: Remembered verdicts on neighbouring pieces; the table starts afresh when it is full.
MAX_NEIGHBOURS = 300_000
_PAIR = (2,)
_WORDS = re.compile(" +[^ ]*|[^ ]+")
_WORDS_AND_LINES = re.compile(r" +[^ \n]*|[^ \n]+|\n+")


def default_model_path() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def shared_length(a: str, b: str) -> int:
    """Length of the common prefix."""
    if b.startswith(a):
        return len(a)
    n = min(len(a), len(b))
    if a[:32] == b[:32]:
        # Long equal starts are rare: halve the range instead of stepping.
        low, high = 0, n
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[:middle] == b[:middle] else (low, middle - 1)
        return low
    return next((i for i in range(n) if a[i] != b[i]), n)


@dataclass
class PieceVocabulary:
    """Pieces with ids and scores.  ``byte_ids`` spell characters that no piece covers; without them ``unknown_id`` stands in."""

    ids: dict[str, int]
    scores: dict[str, float]
    kind: str = "unigram"
    byte_ids: list[int] = field(default_factory=list)
    unknown_id: int = 0

    def __post_init__(self) -> None:
        if self.kind not in ("unigram", "bpe"):
            raise ValueError(f"unknown vocabulary kind {self.kind!r}")
        self.longest = max(map(len, self.ids), default=1)
        # Where no piece holds a space after another character, no piece
        # straddles the start of a word and words can be segmented alone.
        self.words_stand_alone = not any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self._lines_stand_alone = not any("\n" in p for p in self.ids if len(p) > 1)
        # Lengths that pieces ending with three given characters have, and two
        # to try always; an uncovered character costs more than any piece.
        ends = defaultdict(set)
        for piece in self.ids:
            if len(piece) > 2:
                ends[piece[-3:]].add(len(piece))
        self._lengths = {end: (*sorted(found, reverse=True), 2) for end, found in ends.items()}
        self._uncovered = min(self.scores.values(), default=0.0) - 10.0
        self._runs: dict[int, list[str]] = {}
        self._edges: dict[str, tuple | None] = {}
        self._neighbours: dict[tuple[str, str], bool] = {}

    @classmethod
    def load(cls, path: str, kind: str = "bpe") -> "PieceVocabulary":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids = {}, {}, []
        for i in range(model.vocab_size()):
            if model.is_byte(i):
                byte_ids.append(i)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                ids[model.id_to_piece(i)], scores[model.id_to_piece(i)] = i, model.get_score(i)
        return cls(ids, scores, kind, byte_ids, model.unk_id())

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_edges": {}, "_neighbours": {}}

    # -- the forward pass --------------------------------------------------------

    def extend(self, text: str, upto: int, pieces: list[str], scores: list[float], base: int = 0) -> None:
        """Append, for each boundary up to ``upto``, the last piece of the best segmentation (and its score, if unigram).

        ``pieces[i]`` and ``scores[i]`` belong to boundary ``base + i`` of ``text``; before the text stands the piece ``""``.
        """
        ids, lengths, neighbours = self.ids, self._lengths, self._neighbours
        if self.kind == "bpe":
            for end in range(base + len(pieces), upto + 1):
                for length in lengths.get(text[end - 3 : end], _PAIR):
                    start = end - length
                    if start >= base and (piece := text[start:end]) in ids:
                        pair = (pieces[start - base], piece)
                        if neighbours[pair] if pair in neighbours else self._may_follow(pair):
                            pieces.append(piece)
                            break
                else:
                    pieces.append(text[end - 1])
            return
        for end in range(base + len(pieces), upto + 1):
            kept = text[end - 1]
            best = scores[end - 1 - base] + self.scores.get(kept, self._uncovered)
            for length in lengths.get(text[end - 3 : end], _PAIR):
                start = end - length
                if start >= base and (piece := text[start:end]) in ids and scores[start - base] + self.scores[piece] > best:
                    best, kept = scores[start - base] + self.scores[piece], piece
            pieces.append(kept)
            scores.append(best)

    def split(self, text: str) -> list[str]:
        """The parts of a text that can be segmented alone: words with the spaces before them."""
        text = f" {text.replace(SPACE, ' ')}"
        if not self.words_stand_alone:
            return [text.replace(" ", SPACE)]
        if self._lines_stand_alone and "\n" in text:
            return [w.replace(" ", SPACE) for w in _WORDS_AND_LINES.findall(text)]
        if "  " in text or text[-1] == " ":
            return [w.replace(" ", SPACE) for w in _WORDS.findall(text)]
        return [SPACE + w for w in text[1:].split(" ")]

    def spaces(self, n: int) -> list[str]:
        """How a run of spaces is segmented: its pieces rank last and alike, so they merge from the left."""
        if n not in self._runs:
            done: list[str] = []
            for _ in range(n):
                done.append(SPACE)
                while len(done) > 1 and done[-2] + done[-1] in self.ids:
                    done[-2:] = [done[-2] + done[-1]]
            if len(self._runs) > 1_000:
                self._runs.clear()
            self._runs[n] = done
        return self._runs[n]

    def leading_spaces(self, word: str) -> int:
        """Spaces before a word that merging leaves for last; 0 where they are segmented with the word."""
        return len(word) - len(word.lstrip(SPACE)) if self.kind == "bpe" and word.startswith(SPACE * 2) else 0

    def size(self, piece: str) -> int:
        """How many ids a piece of a segmentation takes."""
        return 1 if piece in self.ids or not self.byte_ids else len(piece.encode("utf-8", "replace"))

    def encode_piece(self, piece: str) -> list[int]:
        known = self.ids.get(piece)
        if known is not None:
            return [known]
        return [self.byte_ids[b] for b in piece.encode("utf-8", "replace")] if self.byte_ids else [self.unknown_id]

    # -- which pieces merging leaves side by side --------------------------------

    def rank(self, piece: str) -> float:
        return -self.scores[piece] if piece in self.scores else math.inf

    def _may_follow(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves the second piece as it is after the first."""
        if len(self._neighbours) >= MAX_NEIGHBOURS:
            self._neighbours.clear()
        known = self._neighbours[pair] = self._stays_apart(*pair)
        return known

    def _stays_apart(self, left: str, right: str) -> bool:
        after = self._merge_edges(right)
        if after is None:
            return False
        before = self._merge_edges(left) if left else ((), ())
        if before is None:
            return False
        for x, x_from, x_to in before[1]:
            for y, y_from, y_to in after[0]:
                merged = self.rank(x + y)
                # Equal ranks merge from left to right, so a merge inside the left piece wins the tie.
                if max(x_from, y_from) < min(x_to, y_to) and merged < x_to and merged <= y_to and merged < math.inf:
                    return False
        return True

    def _merge_edges(self, piece: str) -> tuple | None:
        """What stood at a piece's left and right edge while it was merged, each with the ranks between which it stood.

        None when merging the piece's characters does not give the piece.
        """
        if piece in self._edges:
            return self._edges[piece]
        parts, now = list(piece), -1.0
        first, last, first_from, last_from = [], [], -1.0, -1.0
        while len(parts) > 1:
            rank, at = min((self.rank(a + b), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                self._edges[piece] = None
                return None
            now = max(now, rank)
            if at == 0:
                first.append((parts[0], first_from, now))
                first_from = now
            if at == len(parts) - 2:
                last.append((parts[-1], last_from, now))
                last_from = now
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        first.append((piece, first_from, math.inf))
        last.append((piece, last_from, math.inf))
        self._edges[piece] = (tuple(first), tuple(last))
        return self._edges[piece]
