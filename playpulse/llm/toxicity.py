"""Scoring the toxicity of documents by weak supervision.

Many simple voters look at a text: lists of insulting words, lists learned from
labelled documents, and patterns of address and shouting.  A generative model
estimates from their votes how reliable each is and which ones say the same
thing twice.  A linear classifier over the words and patterns is then trained
on that model's posterior labels.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the word lists and the classifier are learned from.
TRAINING_ROWS = 40_000
#: Learned words, and how many kinds of toxic documents a word must stand in; copies are of one kind.
LEARNED_WORDS = 2_000
MIN_KINDS = 6
LEARNED_LISTS = 4

# Words that insult a person, and words that express contempt.
INSULTS = "idiot idiots moron morons imbecile cretin loser losers clown scum scumbag bastard jerk dumbass asshole trottel vollidiot arschloch connard abruti crétin idiota imbécil estúpido"
CONTEMPT = "stupid dumb pathetic worthless disgusting trash garbage vermin filth useless despicable ekelhaft erbärmlich wertlos dégoûtant pathétique asqueroso patético"

_WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings, which stand for all forms of a word.
STEMS = (4, 5, 6)
_PATTERNS = [
    re.compile(r"\b(?:shut up|get lost|go to hell|drop dead|kill yourself|nobody likes you|halt die klappe|ta gueule|cállate)\b", re.IGNORECASE),
    re.compile(r"\b(?:you|du|tu|vous)(?:'re| are| bist| es)? (?:\w+ ){0,2}(?:" + "|".join((INSULTS + " " + CONTEMPT).split()) + r")\b", re.IGNORECASE),
    # Four words in capitals; the last four of a longer run will do.
    re.compile(r"(?:\b[A-Z]{3,}\b[ ,]+){3}\b[A-Z]{3,}\b[^!?]{0,40}!"),
    re.compile(r"!{3,}|(?:\?!){2,}"),
]


def entries(text: str) -> set[str]:
    """Distinct words of a text, and the beginnings of longer ones with a star."""
    words = set(_WORDS.findall(text.lower()))
    return words.union(*({f"{word[:n]}*" for word in words if len(word) > n} for n in STEMS))


@dataclass
class LabelModel:
    """How often each voter fires on toxic and on other texts, and how much each vote weighs beside those that go with it."""

    prior: float
    fires: np.ndarray
    weights: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of 0/1 votes."""
        ratios = np.where(votes, np.log(self.fires[1] / self.fires[0]), np.log((1 - self.fires[1]) / (1 - self.fires[0])))
        return 1 / (1 + np.exp(-np.clip(np.log(self.prior / (1 - self.prior)) + ratios @ self.weights, -30, 30)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 50) -> LabelModel:
    """Fit by expectation maximisation to vote patterns with their counts; ``labels`` is 1, 0, or -1 where unknown."""
    known = labels >= 0
    positive = counts[labels == 1].sum() + 1.0
    model = LabelModel(positive / (counts[known].sum() + 2.0), np.full((2, votes.shape[1]), 0.5), np.ones(votes.shape[1]))
    belief = np.where(known, labels, model.prior).astype(float)
    for step in range(rounds):
        shares = np.stack([counts * (1 - belief), counts * belief])
        sums = shares.sum(axis=1)
        fires = (shares @ votes + np.array([[0.05], [0.5]])) / (sums[:, None] + 1.0)
        # What two voters share beyond the label counts once: correlated votes weigh less.
        shared = np.zeros((votes.shape[1],) * 2)
        for label in (0, 1):
            apart = votes - fires[label]
            covariance = (apart * shares[label][:, None]).T @ apart / (sums[label] + 1.0)
            spread = np.sqrt(np.diag(covariance)) + 1e-3
            shared += np.clip(covariance / np.outer(spread, spread), 0, 1) / 2
        np.fill_diagonal(shared, 1.0)
        model = LabelModel(float(np.clip(sums[1] / sums.sum(), 1e-4, 0.9999)), np.clip(fires, 1e-5, 1 - 1e-5), 1 / shared.sum(axis=1))
        now = np.where(known, labels, model.posterior(votes))
        if np.abs(now - belief).max() < 1e-6:
            break
        belief = now
    return model


@dataclass
class Lexicon:
    """Words with the voters they belong to; each word and each pattern is a feature of the classifier."""

    voters: dict[str, int]

    def __post_init__(self) -> None:
        self.features = {word: i for i, word in enumerate(sorted(self.voters))}
        self.n_voters = 2 + LEARNED_LISTS + len(_PATTERNS)
        self.n_features = len(self.features) + len(_PATTERNS)

    @classmethod
    def of(cls, learned: list[str]) -> "Lexicon":
        voters = {word: 2 + crc32(word.encode()) % LEARNED_LISTS for word in learned}
        return cls(voters | dict.fromkeys(CONTEMPT.split(), 1) | dict.fromkeys(INSULTS.split(), 0))

    def read(self, text: str) -> tuple[int, list[int]]:
        """Votes as bits, and the features that a text has."""
        found = self.features.keys() & entries(text)
        votes, features = 0, sorted(map(self.features.__getitem__, found))
        for word in found:
            votes |= 1 << self.voters[word]
        for i, pattern in enumerate(_PATTERNS):
            if pattern.search(text):
                votes |= 1 << (2 + LEARNED_LISTS + i)
                features.append(len(self.features) + i)
        return votes, features


def learn_words(docs: DataFrame, labels: dict[int, int]) -> list[str]:
    """Words and word beginnings that stand mostly in documents labelled toxic, the clearest first."""
    shared = docs.sparkSession.sparkContext.broadcast(labels)

    def count(batches):
        labels, found, kinds = shared.value, (Counter(), Counter()), {}
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if doc in labels:
                    words = entries(text.as_py() or "")
                    found[labels[doc]].update(words)
                    if labels[doc] and words:
                        # Copies and near copies mostly share the smallest hash of their words.
                        kind = 1 << min(crc32(w.encode()) for w in words) % 63
                        for word in words:
                            kinds[word] = kinds.get(word, 0) | kind
            if len(found[0]) + len(found[1]) > 500_000:
                yield _counted(found, kinds)
                found, kinds = (Counter(), Counter()), {}
        yield _counted(found, kinds)

    clean, toxic = list(labels.values()).count(0) + 1, list(labels.values()).count(1) + 1
    counts = _id_and_text(docs).mapInArrow(count, "word string, clean long, toxic long, kinds long")
    counts = counts.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.bit_count(F.bit_or("kinds")).alias("kinds"))
    odds = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
    clear = counts.where((F.col("kinds") >= MIN_KINDS) & (odds >= 20)).orderBy(F.desc(odds), "word").limit(LEARNED_WORDS)
    return [row["word"] for row in clear.collect()]


def _counted(found: tuple[Counter, Counter], kinds: dict[str, int]) -> pa.RecordBatch:
    words = list(found[0].keys() | found[1].keys())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([n.get(w, 0) for w in words], pa.int64()) for n in (*found, kinds))], ["word", "clean", "toxic", "kinds"])


def _id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def read_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, votes, features`` for each row."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def read(batches):
        for batch in batches:
            votes, features = zip(*(shared.value.read(t.as_py() or "") for t in batch.column(1))) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes, pa.int32()), pa.array(features, pa.list_(pa.int32()))], ["doc_id", "votes", "features"])

    return _id_and_text(docs).mapInArrow(read, "doc_id long, votes int, features array<int>")


def fit_classifier(features: list[list[int]], targets: np.ndarray, n_features: int, rounds: int = 300) -> np.ndarray:
    """Weights of a logistic regression on 0/1 features, the last being the intercept."""
    row = np.repeat(np.arange(len(features)), list(map(len, features)))
    column = np.concatenate([np.array(f, np.int64) for f in features]) if features else np.empty(0, np.int64)
    weights, squares = np.zeros(n_features + 1), np.full(n_features + 1, 1e-8)
    for _ in range(rounds):
        scores = weights[-1] + np.bincount(row, weights[column], len(features))
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - targets
        slope = np.append(np.bincount(column, error[row], n_features), error.sum()) + 0.02 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``; ``predicted`` is 1 from a score of 0.5.

    ``labels`` has ``doc_id`` and ``toxic``; only ``usable`` rows of it are
    learned from, at most ``TRAINING_ROWS`` of them.  A null text counts as empty
    and gets the score of a text in which nothing is found.  Without labels the
    word lists and patterns decide alone.
    """
    from playpulse.sources.publish import materialize

    given = labels.where(F.lit(True) if usable is None else usable).where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    sample = given.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).orderBy(F.xxhash64("doc_id"), "toxic").limit(TRAINING_ROWS)
    known = {doc: toxic for doc, toxic in sample.collect()}
    lexicon = Lexicon.of(learn_words(docs, known) if known else [])
    read = materialize(read_texts(docs, lexicon), "toxicity-votes")

    # As many patterns as the voters can form at most, whatever the number of documents.
    marks = read.sparkSession.createDataFrame(list(known.items()), "marked long, toxic int")
    marked = read.join(F.broadcast(marks), F.col("doc_id") == F.col("marked"), "left")
    patterns = marked.groupBy("votes", F.coalesce("toxic", F.lit(-1)).alias("label")).count().collect()
    bits = np.arange(lexicon.n_voters)
    votes, label, n = (np.array(c, np.int64) for c in (zip(*patterns) if patterns else ([0], [-1], [1])))
    model = fit_label_model((votes[:, None] >> bits) & 1, n.astype(float), label)

    rows = marked.where("toxic IS NOT NULL").dropDuplicates(["doc_id"]).select("votes", "features", "toxic").collect()
    if rows:
        votes = (np.array([r["votes"] for r in rows])[:, None] >> bits) & 1
        # A label is evidence beside the votes: people mislabel some texts.
        odds = np.log(0.95 / 0.05) * (2 * np.array([r["toxic"] for r in rows]) - 1)
        belief = np.clip(model.posterior(votes), 1e-6, 1 - 1e-6)
        targets = 1 / (1 + np.exp(-(np.log(belief / (1 - belief)) + odds)))
        weights = fit_classifier([r["features"] for r in rows], targets, lexicon.n_features)
    else:
        weights = np.append(np.full(lexicon.n_features, 4.0), -3.0)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        weights = shared.value
        for batch in batches:
            totals = np.array([weights[f].sum() if f else 0.0 for f in batch.column(1).to_pylist()]) + weights[-1]
            scores = 1 / (1 + np.exp(-np.clip(totals, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return read.select("doc_id", "features").mapInArrow(score, "doc_id long, score double, predicted int")
