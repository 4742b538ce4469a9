"""Counting the tokens of documents without encoding them.

Most words of a corpus share their beginnings.  The distinct words of a batch
are walked in order, which visits the trie they form depth first: only the path
to the current word is held, the best segmentation of each shared prefix is
worked out once, and a word's count is what stands at its last character.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playpulse.llm.pieces import SPACE, PieceVocabulary, shared_length

#: Texts whose words are walked together; a walk shares more the more words it has.
CHARS_PER_WALK = 8_000_000


def count_words(words: Iterable[str], vocabulary: PieceVocabulary) -> dict[str, int]:
    """Token count of each distinct word (a part that ``PieceVocabulary.split`` gives)."""
    runs = {w: n for w in words if (n := vocabulary.leading_spaces(w))}
    cores = {w: w[runs[w] - 1 :] if w in runs else w for w in words}
    counts: dict[str, int] = {}
    lone_space: dict[str, bool] = {}
    before, pieces, scores, sizes = "", [""], [0.0], [0]
    for word in sorted(set(cores.values())):
        kept = shared_length(before, word) + 1
        del pieces[kept:], scores[kept:], sizes[kept:]
        vocabulary.extend(word, len(word), pieces, scores)
        for end in range(kept, len(word) + 1):
            sizes.append(sizes[end - len(pieces[end])] + vocabulary.size(pieces[end]))
        counts[word] = sizes[-1]
        before = word
    for word in {cores[w] for w in runs}:
        lone_space[word] = _starts_with_lone_space(word, vocabulary)
    for word, n in runs.items():
        alone = lone_space[cores[word]]
        spaces = vocabulary.spaces(n if alone else n - 1)
        counts[word] = counts[cores[word]] - alone + sum(map(vocabulary.size, spaces))
    return counts


def _starts_with_lone_space(word: str, vocabulary: PieceVocabulary) -> bool:
    pieces, scores = [""], [0.0]
    vocabulary.extend(word, len(word), pieces, scores)
    at = len(word)
    while at > len(pieces[at]):
        at -= len(pieces[at])
    return pieces[at] == SPACE


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``doc_id, n_tokens`` for each row: as many as encoding gives; 0 for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        vocabulary = shared.value
        for batch in batches:
            totals, waiting, chars = [], [], 0
            texts = batch.column(1).to_pylist()
            for i, text in enumerate(texts):
                waiting.append(vocabulary.split(text) if text else [])
                chars += len(text or "")
                if chars >= CHARS_PER_WALK or i == len(texts) - 1:
                    counts = count_words(set().union(*waiting), vocabulary)
                    totals += [sum(map(counts.__getitem__, words)) for words in waiting]
                    waiting, chars = [], 0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(totals, np.int64))], ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_tokens long")
