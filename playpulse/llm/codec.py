"""Encoding documents to SentencePiece ids and decoding them.

A text is split into words, and the ids of each word are worked out once and
remembered.  Very long words are walked with bounded memory: the encoder keeps the boundaries within one longest
piece, which are all that the next character can build on, and follows their
backpointers: where all of them pass through one boundary, nothing later can
change what stands before it, so those ids are final and are let go.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.pieces import SPACE, PieceVocabulary, shared_length

#: Characters of remembered words; the memory starts afresh when it is full.
WORD_MEMORY_CHARS = 2_000_000
#: Texts whose new words are worked out together.
TEXTS_PER_WALK = 1_000

ENCODED = "doc_id long, ids array<int>, n_tokens long, decoded_sha256 string, round_trip boolean"


def final_pieces(text: str, vocabulary: PieceVocabulary) -> Iterator[str]:
    """The pieces of ``text`` in order, each given out as soon as no later character can change it."""
    longest = vocabulary.longest
    pieces, scores, base = [""], [0.0], 0
    for upto in range(4 * longest, len(text) + 4 * longest, 4 * longest):
        upto = min(upto, len(text))
        vocabulary.extend(text, upto, pieces, scores, base)
        ends = {len(pieces) - 1} if upto == len(text) else set(range(max(0, len(pieces) - longest), len(pieces)))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(pieces[end]) if end else 0)
        settled = at = ends.pop()
        path = []
        while at:
            path.append(pieces[at])
            at -= len(pieces[at])
        yield from reversed(path)
        del pieces[:settled], scores[:settled]
        base += settled


def encode_words(words: Iterable[str], vocabulary: PieceVocabulary) -> Iterator[tuple[str, list[int]]]:
    """Ids of distinct parts that ``PieceVocabulary.split`` gives.

    Short words go in order, so each builds on the boundaries that it shares with the one before.
    """
    before, pieces, scores, known = "", [""], [0.0], vocabulary.ids
    for word in sorted(words):
        run = vocabulary.leading_spaces(word)
        core = word[run - 1 :] if run else word
        if len(core) > 4 * vocabulary.longest:
            found = list(final_pieces(core, vocabulary))
        else:
            kept = shared_length(before, core) + 1
            del pieces[kept:], scores[kept:]
            vocabulary.extend(core, len(core), pieces, scores)
            before, found, at = core, [], len(core)
            while at:
                found.append(pieces[at])
                at -= len(pieces[at])
            found.reverse()
        if run:
            found = vocabulary.spaces(run) + found[1:] if found[0] == SPACE else vocabulary.spaces(run - 1) + found
        try:
            yield word, list(map(known.__getitem__, found))
        except KeyError:
            yield word, [i for piece in found for i in vocabulary.encode_piece(piece)]


class Codec:
    """Encodes and decodes texts, remembering the ids of words it has met."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self._seen: dict[str, bytes] = {}
        self._chars = 0
        self._spelled = {i: piece.replace(SPACE, " ").encode("utf-8") for piece, i in vocabulary.ids.items()}
        self._spelled |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; none for an empty one."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        parts = [self.vocabulary.split(text) if text else [] for text in texts]
        if self._chars > WORD_MEMORY_CHARS:
            self._seen.clear()
            self._chars = 0
        seen = self._seen
        for word, ids in encode_words(set().union(*parts).difference(seen), self.vocabulary):
            seen[word] = array("i", ids).tobytes()
            self._chars += len(word)
        return [np.frombuffer(b"".join(map(seen.__getitem__, words)), np.int32) for words in parts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids; the space that encoding puts before a text goes, and unknown ids read as U+FFFD."""
        spelled = self._spelled
        try:
            data = b"".join(map(spelled.__getitem__, ids))
        except KeyError:
            data = b"".join(spelled.get(i, b"\xef\xbf\xbd") for i in ids)
        return data.removeprefix(b" ").decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def _codec_of(shared) -> Codec:
    """The codec of a broadcast vocabulary: a Python worker keeps it, with the words it knows, from task to task."""
    if id(shared.value) not in _codecs:
        _codecs.clear()
        _codecs[id(shared.value)] = Codec(shared.value)
    return _codecs[id(shared.value)]


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Each row's ids (``doc_id, ids, n_tokens``) with a check that they decode to the text.

    A null or empty text has no ids.  ``decoded_sha256`` is the digest of the
    decoded text; ``round_trip`` is false only where the text holds the
    character that stands for a space in the vocabulary, or a character the
    vocabulary can't spell.
    """
    from hashlib import sha256

    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        codec = _codec_of(shared)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), TEXTS_PER_WALK):
                part = [t or "" for t in texts[at : at + TEXTS_PER_WALK]]
                ids = codec.encode_all(part)
                decoded = [codec.decode(i.tolist()) for i in ids]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(part)),
                        pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                        pa.array(np.diff(ends).astype(np.int64)),
                        pa.array([sha256(d.encode("utf-8")).hexdigest() for d in decoded]),
                        pa.array([d == t for d, t in zip(decoded, part)]),
                    ],
                    ["doc_id", "ids", "n_tokens", "decoded_sha256", "round_trip"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)
