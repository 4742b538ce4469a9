"""Telling the language of documents from words first, and from ever shorter character n-grams where words are unknown."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playpulse.llm.rows import keep_rows
from playpulse.sources.publish import materialize

UNDETERMINED = "und"

#: Words and n-grams of each length that a model keeps for each language, if not told otherwise.
WORDS_PER_LANGUAGE = 10_000
GRAMS_PER_LANGUAGE = 5_000
LONGEST_GRAM = 3

#: Distinct entries a task counts before it passes them on.
COUNTER_ENTRIES = 400_000
#: Scores of words, one for each language, that a task remembers.
REMEMBERED_SCORES = 2_400_000

#: Letters with the marks on them, such as the vowel signs of Hindi.
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its borders marked."""
    word = f"<{word}>"
    return [word[i : i + length] for i in range(len(word) - length + 1)]


@dataclass
class LanguageModel:
    """``languages``, the rows of words and (by length) of n-grams, and the log frequencies in each language by row.

    Most entries stand in few languages, so only those are stored: row ``i`` has
    ``gains[starts[i]:starts[i + 1]]`` over ``floors`` of its length, which hold
    for languages without the entry.
    """

    languages: list[str]
    rows: list[dict[str, int]]
    floors: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log frequencies of known words; of others the mean over their longest n-grams of which any is known."""
        found, sizes, lengths = [], [], []
        for word in words:
            row, length = self.rows[0].get(word), 0
            own = [row] if row is not None else []
            for shorter in range(LONGEST_GRAM, 0, -1):
                if own:
                    break
                table, length = self.rows[shorter], shorter
                own = [table[g] for g in grams(word, shorter) if g in table]
            found += own
            sizes.append(len(own))
            # The last floors are for words of which nothing is known.
            lengths.append(length if own else LONGEST_GRAM + 1)
        rows, sizes, width = np.array(found, np.int64), np.array(sizes), len(self.languages)
        stored = self.starts[rows + 1] - self.starts[rows]
        at = np.arange(stored.sum()) + np.repeat(self.starts[rows] - np.cumsum(stored) + stored, stored)
        owner = np.repeat(np.repeat(np.arange(len(words)), sizes), stored)
        gains = np.bincount(owner * width + self.columns[at], self.gains[at], len(words) * width).reshape(len(words), width)
        return self.floors[lengths] + gains / np.maximum(sizes, 1)[:, None]


def count_words(labelled: DataFrame) -> DataFrame:
    """``lang, length, entry, n``: how often each word (length 0) occurs, over ``lang, text``."""

    def count(batches):
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words.setdefault(lang, Counter()).update(_WORDS.findall(text.as_py().lower()))
            if sum(map(len, words.values())) > COUNTER_ENTRIES:
                yield from _entries(words, 0)
                words.clear()
        yield from _entries(words, 0)

    return _summed(labelled.mapInArrow(count, _COUNTS))


def weighted_grams(words: list[tuple[str, int]], length: int) -> dict[str, int]:
    """Counts of the n-grams of words that occur so many times; up to three characters fit in a number."""
    joined = np.frombuffer("".join(f"<{word}>" for word, _ in words).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    times = np.repeat([n for _, n in words], [len(word) + 2 for word, _ in words])
    places = len(joined) - length + 1
    keys, inside = np.zeros(places, np.uint64), np.ones(places, bool)
    for i in range(length):
        part = joined[i : i + places]
        keys = (keys << np.uint64(21)) | part
        if i < length - 1:
            inside &= part != ord(">")
    keys, at = np.unique(keys[inside], return_inverse=True)
    sums = np.bincount(at, times[:places][inside]).astype(np.int64)
    letters = np.stack([(keys >> np.uint64(21 * i)) & np.uint64(2**21 - 1) for i in reversed(range(length))], axis=1)
    text = letters.astype("<u4").tobytes().decode("utf-32-le")
    return {text[i * length : (i + 1) * length]: n for i, n in enumerate(sums.tolist())}


def count_grams(words: DataFrame) -> DataFrame:
    """The same for the n-grams of counted words, each word being split once for the whole corpus."""

    def count(batches):
        for batch in batches:
            words = {}
            for lang, word, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "entry", "n"))):
                words.setdefault(lang, []).append((word, n))
            for length in range(1, LONGEST_GRAM + 1):
                yield from _entries({lang: weighted_grams(found, length) for lang, found in words.items()}, length)

    return _summed(words.mapInArrow(count, _COUNTS))


_COUNTS = "lang string, length int, entry string, n long"


def _entries(counted: dict[str, dict[str, int]], length: int) -> Iterator[pa.RecordBatch]:
    for lang, counts in counted.items():
        n = len(counts)
        columns = [pa.array([lang] * n, pa.string()), pa.array([length] * n, pa.int32()), pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "length", "entry", "n"])


def _summed(partial: DataFrame) -> DataFrame:
    return partial.groupBy("lang", "length", "entry").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, words: int | None, grams: int | None) -> DataFrame:
    """``length, entry`` of the most frequent entries of each language and length; None stands for all.

    Entries that are equally frequent stay or go together, so the limit is met by
    counting how many entries have each frequency, without ranking them.
    """
    frequencies = counts.groupBy("lang", "length", "n").agg(F.count("*").alias("entries"))
    so_far = F.sum("entries").over(Window.partitionBy("lang", "length").orderBy(F.desc("n")))
    limit = F.when(F.col("length") == 0, F.lit(words)).otherwise(F.lit(grams)).cast("long")
    # The highest frequency stays even if more entries than the limit share it.
    top = F.max("n").over(Window.partitionBy("lang", "length"))
    rare = frequencies.withColumns({"so_far": so_far, "top": top}).where((F.col("so_far") > limit) & (F.col("n") < F.col("top")))
    # One row for each language and length.
    cut = materialize(rare.groupBy("lang", "length").agg(F.max("n").alias("too_rare")), "frequency-limits")
    kept = counts.join(cut, ["lang", "length"], "left").where("too_rare IS NULL OR n > too_rare")
    return kept.select("length", "entry").distinct()


def train(docs: DataFrame, usable: Column | None = None, words_kept: int | None = WORDS_PER_LANGUAGE, grams_kept: int | None = GRAMS_PER_LANGUAGE) -> LanguageModel:
    """A model of the rows of ``docs`` that have ``lang`` and ``text`` and are ``usable``.

    All of them are counted.  The model keeps the most frequent entries of each
    language, with their counts in all languages; it grows with the number of
    languages, not with that of documents.  With None instead of a number it
    keeps every entry, and then has to fit the driver and each task.
    """
    known = docs.where(F.lit(True) if usable is None else usable).select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)], np.zeros((LONGEST_GRAM + 2, 0)), np.zeros(1, np.int64), np.empty(0, np.int64), np.empty(0))
    words = materialize(count_words(known), "words-by-language")
    counts = words.union(materialize(count_grams(words), "grams-by-language"))
    chosen = most_frequent(counts, words_kept, grams_kept)
    table = counts.join(chosen, ["length", "entry"], "left_semi").select("lang", "length", "entry", "n").toArrow()
    rows, floors, sizes, columns, gains, size = [], [], [], [], [], 0
    for length in range(LONGEST_GRAM + 1):
        part = table.filter(pc.equal(table["length"], length))
        entries = part["entry"].combine_chunks().dictionary_encode()
        lang = pc.index_in(part["lang"], pa.array(languages, pa.string())).to_numpy()
        n, row = part["n"].to_numpy(), entries.indices.to_numpy()
        names = entries.dictionary.to_pylist()
        rows.append(dict(zip(names, range(size, size + len(names)))))
        size += len(names)
        # An entry that a language lacks counts as half an occurrence there.
        floors.append(np.log(0.5) - np.log(np.bincount(lang, n, len(languages)) + 0.5 * len(names) + 1))
        by_row = np.argsort(row, kind="stable")
        sizes.append(np.bincount(row, minlength=len(names)))
        columns.append(lang[by_row].astype(np.int64))
        gains.append(np.log(2.0 * n[by_row]))
    starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)
    return LanguageModel(languages, rows, np.array([*floors, np.zeros(len(languages))]), starts, np.concatenate(columns), np.concatenate(gains))


class _Scorer:
    """Scores texts, remembering the words met."""

    def __init__(self, model: LanguageModel):
        self.model, self.seen, self.used = model, {}, 0
        self.scores = np.zeros((REMEMBERED_SCORES // max(len(model.languages), 1), len(model.languages)))

    def totals(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        new = list(set().union(*texts).difference(self.seen))
        if self.used + len(new) > len(self.scores):
            self.seen, self.used = {}, 0
            new = list(set().union(*texts))
            if len(new) > len(self.scores):
                self.scores = np.zeros((len(new), self.scores.shape[1]))
        if new:
            self.scores[self.used : self.used + len(new)] = self.model.word_scores(new)
            self.seen.update(zip(new, range(self.used, self.used + len(new))))
            self.used += len(new)
        for words in texts:
            yield self.scores[list(map(self.seen.__getitem__, words))].sum(axis=0) if words else np.zeros(self.scores.shape[1])


class _Predictor:
    """The language of texts and its probability among those of the model."""

    def __init__(self, model: LanguageModel):
        self.model, self.scorer = model, _Scorer(model)

    def __call__(self, texts: list[str]) -> tuple[list[str], list[float]]:
        languages, scores = [], []
        for at in range(0, len(texts), 500):
            parts = [_WORDS.findall(text.lower()) for text in texts[at : at + 500]]
            if not self.model.languages:
                parts = [[] for _ in parts]
            for words, total in zip(parts, self.scorer.totals(parts)):
                odds = np.exp(total - total.max()) if words else np.zeros(1)
                best = int(odds.argmax())
                languages.append(self.model.languages[best] if words else UNDETERMINED)
                scores.append(float(odds[best] / odds.sum()) if words else 0.0)
        return languages, scores


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row; the score is the language's probability among those of the model.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        predictor = _Predictor(shared.value)
        for batch in batches:
            languages, scores = predictor([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(work, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with that language as ``lang`` and all other columns as they are.

    The model is learned from the rows that have a language; without any such
    row nothing can be judged and all rows stay.  Each row is judged by its own
    text, also where rows share a doc_id or have none.
    """
    model = train(docs)
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge():
        predictor = _Predictor(shared.value)

        def decide(texts: list[str]):
            languages, _ = predictor(texts)
            return [lang != UNDETERMINED for lang in languages], {"lang": languages}

        return decide

    return keep_rows(docs, judge)
