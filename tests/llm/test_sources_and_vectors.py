"""Source mixing, the source audit and vector codes on small tables made up for the tests, against brute force."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from playpulse.llm import mixing, source_audit, vector_codes

DOCS = "doc_id long, text string, lang string, source string, size string, item string"


def _documents(n: int) -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeéñ漢", k=rng.randint(1, 20))) for _ in range(60)]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words).title() for _ in range(int(rng.paretovariate(0.8)) % 700))
        rows.append((i, text, rng.choice(["en", "de"]), rng.choice(["b", "b", "b", "b", "a", "z", "é"]), "x", "y"))
    odd = [(n, None, "en", "b"), (n, None, "en", "b"), (n + 1, "", None, None), (n + 2, "-Abc_abc 12ABC\x00abc abd\x1cx", "", None), (None, "lone abc", "xx", "only"), (n + 3, "ab " * 30_000, "de", "a")]
    return rows + [(*r, None, None) for r in odd]


ROWS = _documents(400)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS).repartition(5).cache()


def _audit(rows) -> set[tuple]:
    terms = {}
    of = defaultdict(Counter)
    seen = defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        of[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    out = set()
    for lang in seen:
        terms = [t for t, n in seen[lang].items() if n >= 10]
        groups = {s: c for (own, s), c in of.items() if own == lang}

        def shares(counts):
            total = sum(counts[t] for t in terms)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

        whole = shares(sum(groups.values(), Counter()))
        by_source = {s: shares(c) for s, c in groups.items()}
        for s, p in by_source.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms), other.encode()) for other, q in by_source.items() if other != s]
            own = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in terms if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:10])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_source_audit_equals_brute_force(docs):
    rows = [tuple(r) for r in source_audit.audit_sources(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _audit(ROWS)
    assert {r[2] for r in rows} == {"pair", "term"}
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_equal_terms_stand_in_one_run():
    words = ["abcdefgh", "abcdefghi", "abcdefg", "abcdefghijklmnopq", "abcdefghijklmnop", "b", "abcdefgh", "abcdefghijklmnopq"]
    text = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, lengths = source_audit.term_pointers(text, np.array([0, len(text)]))
    order, new = source_audit.sort_pointers(text, starts, lengths)
    assert [words[i] for i in order] == sorted(words) and new.sum() == len(set(words))


def test_terms_of_joined_documents_stay_apart(monkeypatch, spark):
    monkeypatch.setattr(source_audit, "SHARD_BYTES", 4)
    rows = spark.createDataFrame([(1, "ab", "en", "s", "", ""), (2, "cd", "en", "s", "", ""), (3, "", "en", "s", "", ""), (4, "ab ab", "en", "s", "", "")], DOCS).coalesce(1)
    found = {(r.term, r.n, r.documents) for r in source_audit.term_counts(rows).collect()}
    assert found == {("", 0, 0), ("ab", 3, 2), ("cd", 1, 1)}


def _targets(sizes: dict, share=1.5, most=2.0) -> dict:
    weight = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    total, found, left = share * sum(sizes.values()), {}, set(sizes)
    while left:
        level = (total - sum(found.values())) / sum(weight[s] for s in left)
        full = {s for s in left if level * weight[s] > most * sizes[s]}
        found |= {s: most * sizes[s] if s in full else level * weight[s] for s in full or left}
        left = left - full if full else set()
    return found


def test_mix_reaches_each_sources_target(docs, spark):
    rows = mixing.mix_report(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_report(docs.repartition(3)).collect()), key=str)
    size = {(doc, text): len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text, *_ in ROWS}
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((doc, n) for (doc, text), n in ((r[:2], size[r[:2]]) for r in ROWS))
    by_source = defaultdict(int)
    for doc, text, _, source, *_ in ROWS:
        by_source[source] += size[doc, text]
    targets = _targets(by_source)
    taken, source_of = defaultdict(int), {doc: source for doc, _, _, source, *_ in ROWS}
    for r in rows:
        s = source_of[r.doc_id]
        assert r.source_size == by_source[s] and math.isclose(r.target, targets[s], rel_tol=1e-9)
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[s] += r.taken
    # The longest document holds most of its source, so only whole copies of it fit or don't.
    assert all(abs(taken[s] - t) <= max(2, 0.02 * t) for s, t in targets.items() if s not in ("a", "only"))
    assert mixing.mix_report(docs.limit(0)).count() == 0


def test_mixed_documents_keep_all_columns(docs):
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = F.sum(F.regexp_count("text", F.lit(mixing.WORD)))
    assert mixed.select(words).first()[0] == mixing.mix_report(docs).agg(F.sum("taken")).first()[0]


def _lloyd(rows):
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = [[math.floor(4096 * x) for x in v] for _, v, _ in kept]
    width, codes, errors, books = len(whole[0]) // 8, [[] for _ in kept], [0] * len(kept), []
    for p in range(8):
        parts = [v[p * width : (p + 1) * width] for v in whole]
        book = parts[:16]

        def closest(x):
            return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

        for _ in range(6):
            own = [closest(x)[1] for x in parts]
            groups = [[x for x, o in zip(parts, own) if o == i] for i in range(len(book))]
            book = [[sum(c) // len(g) for c in zip(*g)] if g else e for g, e in zip(groups, book)]
        for k, x in enumerate(parts):
            error, i = closest(x)
            codes[k].append(f"{i:02x}")
            errors[k] += error
        books += [str(c) for e in book for c in e]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        by_label[label] += error
    digest = sha256(",".join(books).encode()).hexdigest()
    return {(i, "".join(c), e, by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, errors)}


@pytest.mark.parametrize("n", [1, 5, 40, 700])
def test_vector_codes_equal_plain_rounds(spark, n):
    rng = random.Random(n)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, 0.02 if i % 3 else 1) for c in rng.choice(centres)], rng.choice([1, 2, None])) for i in range(n)]
    rows += [(n + i, rows[0][1], 1) for i in range(n // 4)]
    odd = [(-1, None, 1), (-2, [None] + [0.0] * 15, 1), (-3, [math.nan] * 16, None), (-4, [math.inf] * 16, 2)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    found = [tuple(r) for r in vector_codes.compression_report(vectors).collect()]
    assert len(found) == len(rows) and set(found) == _lloyd(rows)


def test_no_vectors_give_no_codes(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compression_report(none).count() == 0
    huge = spark.createDataFrame([(1, [3e38] * 8, 1), (2, [-3e38] * 8, 1), (3, [0.0] * 9, 1)], "vec_id long, embedding array<float>, label int")
    assert {r.vec_id for r in vector_codes.compression_report(huge).collect()} == {1, 2}
