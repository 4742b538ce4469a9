"""Corpus operators on small tables made up for the tests, against brute force, round trips and the tokenizer's own library."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from playpulse.llm import codec, decontamination, exact_dedup, language, licenses, personal_data, repeated_spans, simhash, token_counts, toxicity
from playpulse.llm.pieces import PieceVocabulary, default_model_path

SCHEMA = "doc_id long, text string, lang string, keep_id string"
_rng = random.Random(5)
_WORDS = ["".join(_rng.choices("abcdefgh", k=_rng.randint(2, 7))) for _ in range(300)]
LONG = " ".join(_rng.choices(_WORDS, k=6000))
PASSAGE = " ".join(_rng.choices(_WORDS, k=60))

# Empty, null, very long, repeated and near-equal texts, repeated rows, and a missing id.
ROWS = [
    (1, None, None, "x"), (2, "", "en", None), (3, LONG, "en", "x"), (4, LONG, "en", "x"), (5, PASSAGE, "en", "x"),
    (6, f"intro {PASSAGE} end", None, "x"), (7, LONG + " more", "en", "x"), (8, "x" * 3000, "de", "x"), (9, "ab cd", "de", "x"),
    (9, "ab cd", "de", "x"), (None, "ab cd", "de", "x"), (10, "1 2 3 !", "de", "x"), (11, "ñandú  é 漢字\r\n😀 ", "de", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load(default_model_path())


def test_encoding_equals_the_library_and_round_trips(docs, empty, vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    texts = {doc: text or "" for doc, text, *_ in ROWS}
    rows = codec.encode_documents(docs, vocabulary).collect()
    counts = {tuple(r) for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert len(rows) == len(ROWS) and all(r.round_trip for r in rows)
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in rows)
    assert counts == {(r.doc_id, r.n_tokens) for r in rows}
    assert codec.encode_documents(empty, vocabulary).count() == token_counts.count_tokens(empty, vocabulary).count() == 0


def test_unigram_segmentation_is_the_best_of_all():
    scores = {"▁": -2.0, "a": -1.5, "b": -1.6, "ab": -2.5, "aba": -3.0, "▁a": -2.2, "bb": -2.9}
    own = PieceVocabulary({p: i + 1 for i, p in enumerate(scores)}, scores)

    def best(text):
        return max((best(text[: -len(p)]) + s for p, s in scores.items() if text.endswith(p)), default=-1e9) if text else 0.0

    for _ in range(50):
        word = "▁" + "".join(_rng.choices("ab", k=_rng.randint(1, 40)))[:14]
        assert sum(scores[p] for p in codec.final_pieces(word, own)) == pytest.approx(best(word))


def test_exact_copies_keep_one_row_of_each_text(docs, empty):
    found = {r.doc_id: r for r in exact_dedup.exact_copies(docs, keep="largest").collect()}
    assert (found[3].keep_id, found[3].group_size, found[3].kept, found[4].kept) == (4, 2, False, True)
    assert (found[1].keep_id, found[None].keep_id, found[9].group_size) == (2, 9, 3)
    assert found[8].text_sha256 == sha256(b"x" * 3000).hexdigest()
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t, *_ in ROWS})
    assert exact_dedup.exact_copies(empty).count() == exact_dedup.drop_exact_copies(empty).count() == 0


def test_a_trie_gives_back_every_text_also_when_it_spills():
    texts = [bytes(_rng.choices(b"ab", k=_rng.randint(0, 9))) for _ in range(500)]
    trie = exact_dedup.RadixTrie()
    for i, text in enumerate(texts):
        trie.insert(text, i)
    found = [*trie.spill(), *trie.drain()]
    assert sorted(found) == sorted((t, texts.index(t), texts.count(t)) for t in set(texts))


def test_near_duplicates_equal_brute_force(spark, docs, empty):
    prints = [_rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in _rng.sample(range(64), k)) for p in prints for k in (1, 3, 4, 5)]
    rows = [(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "id long, fingerprint long"), 4).collect()

    def groups(pairs):
        parent = list(range(len(prints)))

        def top(x):
            return x if parent[x] == x else top(parent[x])

        for a, b in pairs:
            parent[max(top(a), top(b))] = min(top(a), top(b))
        return [top(i) for i in range(len(prints))]

    assert groups(links) == groups((i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[1].fingerprint == "0" * 16 and found[2].component_id == 1 and found[4].component_id == found[7].component_id == 3
    assert simhash.drop_near_duplicates(docs).where("doc_id IN (3, 4, 7)").count() == 1
    assert simhash.near_duplicates(empty).count() == 0


def _without_repeats(rows):
    """Bytes removed and the digest of the rest, by looking up every window."""
    seen, expected = set(), {}
    for doc, text in sorted({(d if d is not None else -1, t or "") for d, t, *_ in rows}):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(data[i : i + 100])
        expected[doc] = (int(gone.sum()), sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest())
    return expected


def _left(docs):
    return {-1 if r.doc_id is None else r.doc_id: (r.n_removed, r.kept_sha256) for r in repeated_spans.remove_repeats(docs).collect()}


def test_repeated_passages_equal_brute_force(docs, empty):
    found = _left(docs)
    assert found == _without_repeats(ROWS) and found[4][0] == len(LONG)
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_repeats_are_found_across_tasks_and_small_batches(spark, monkeypatch):
    rng = random.Random(8)
    passages = [" ".join(rng.choices(_WORDS, k=40)) for _ in range(6)] + ["ab" * 90, "x" * 150]
    rows = []
    for doc in range(300):
        parts = [rng.choice(passages)[rng.randrange(60) :][: rng.randrange(90, 260)] if rng.random() < 0.6 else " ".join(rng.choices(_WORDS, k=15)) for _ in range(5)]
        rows.append((doc, rng.choice(["", " ", "-"]).join(parts)))
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 3000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert _left(spark.createDataFrame(rows, "doc_id long, text string").repartition(9)) == _without_repeats(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_only_stretches_that_meet_others_go_on():
    # key, digest, doc, start, windows; copies of one place bring nothing, and batches may end anywhere.
    rows = [(1, 1, 1, 0, 5), (2, 1, 1, 9, 5), (2, 1, 2, 9, 5), (2, 1, 2, 9, 5), (3, 1, 1, 0, 5), (3, 2, 1, 7, 5), (3, 2, 4, 7, 5), (3, 4, 5, 0, 5), (4, 1, 1, 0, 5), (4, 1, 1, 0, 5), (5, 1, 1, 3, 5)]
    for size in range(1, 12):
        batches = [repeated_spans._rows(np.array(rows[i : i + size]).T, True) for i in range(0, len(rows), size)]
        out = [tuple(r.values()) for batch in repeated_spans.settle_keys(iter(batches)) for r in batch.to_pylist()]
        assert {r[2:5] for r in out if not r[5]} == {(2, 9, 104), (4, 7, 104)}
        assert sorted(r[:5] for r in out if r[5]) == [(3, 1, 1, 0, 5), (3, 2, 1, 7, 5), (3, 4, 5, 0, 5)]


def test_windows_of_a_frequent_passage_are_dealt_out_by_all_their_bytes(spark):
    # One passage with other text after it in each document: few windows are equal.
    rows = [(doc, (PASSAGE[:110] + f"{doc:010d}").encode(), [(0, 21)]) for doc in range(50)]
    table = spark.createDataFrame(rows, "doc long, content binary, stretches array<struct<start int, windows int>>")
    table = repeated_spans.packed(table.select("doc", "content")).join(table.select("doc", "stretches"), "doc")
    sizes = sorted(r["count"] for r in repeated_spans.marked_windows(table).groupBy("mark").count().collect())
    assert sizes[-1] == 50 and len(sizes) > 50
    whole = {(doc, at, at + 100) for doc in range(1, 50) for at in range(11)}
    assert whole <= {tuple(r) for r in repeated_spans.repeated_windows(table).collect()}


# Addresses and numbers are made up for the test.
@pytest.mark.parametrize(("text", "plain", "hidden"), [
    ("to a.b@mail.example.com, 10.0.0.1", ["a.b@mail.example.com", "10.0.0.1"], []),
    ("999.1.1.1 and 4111 1111 1111 1111", ["4111 1111 1111 1111"], []),
    ("é jo [at] mail (dot) example dot com", [], ["jo [at] mail (dot) example dot com"]),
    ("jо@exаmple.com", [], ["jо@exаmple.com"]),
    ("to jоhn@example.com", ["hn@example.com"], ["jоhn@example.com"]),
    ("to john@mail.example.cоm", ["john@mail.example.c"], ["john@mail.example.cоm"]),
    ("é ann@example.com", ["ann@example.com"], []),
    ("ask first [dot] last [at] host [dot] com", [], ["first [dot] last [at] host [dot] com"]),
    ("ask first dot last at host dot com", [], ["first dot last at host dot com"]),
    ("a dot at noon, x dot y, at example.com", [], []), ("a dot " * 20_000, [], []),
    ("call +one two three four five five five one two three four", [], ["+one two three four five five five one two three four"]),
    ("meet at noon, one two, dot", [], []), ("", [], []), ("1" * 50_000 + "." * 5000, [], []),
])
def test_personal_data(text, plain, hidden):
    found = personal_data.personal_data(text)
    assert [[text[a:b] for a, _, b in part] for part in found] == [plain, hidden]


def test_personal_data_rows(docs, empty):
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(ROWS) and all(r.spans == "" and r.base_sha256 == sha256(b"").hexdigest() for r in rows)
    assert personal_data.find_personal_data(empty).count() == 0


def test_license_notices(spark, docs, empty):
    text = "first line\nLicensed under the Apache License - version 2.0!\nmy license is here\nReleased under the MIT License"
    found = licenses.license_notices(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, r.dice) for r in found} == {(1, 2, "Apache-2.0", 1.0), (1, 4, "MIT", 1.0)}
    assert licenses.license_notices(docs).count() == licenses.license_notices(empty).count() == 0


def test_license_notices_across_lines_and_inside_paragraphs(spark):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 200).split()
    wrapped = "# Copyright\n" + "\n".join("# " + " ".join(mit[i : i + 9]) for i in range(0, len(mit), 9)) + "\n# more words"
    inside = "We wrote it last year. Licensed under the Apache License, Version 2.0. Its manual is released under the MIT License, as all we do."
    rows = [(1, wrapped), (None, inside), (None, "Licensed under the\nApache License, Version 1.1 or none")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.license, r.dice) for r in found} == {(1, 2, "MIT", 1.0), (None, 1, "Apache-2.0", 1.0), (None, 1, "MIT", 1.0)} and len(found) == 3


def test_language_and_its_odd_rows(spark, docs, empty):
    english, german = "the cat and the dog were here with that thing", "der hund und die katze waren nicht hier mit dem ding"
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 5)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dogs"), (2, "die hunde nichts"), (3, "12 !"), (4, None)], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in language.predict(asked, model).collect()}
    assert found == {1: ("en", True), 2: ("de", True), 3: ("und", True), 4: ("und", True)}
    assert language.identify_languages(docs).where("doc_id IN (1, 2, 10)").count() == 0
    assert language.identify_languages(docs).count() == len(ROWS) - 3
    assert language.identify_languages(empty).count() == 0


def test_language_counts_are_whole_and_languages_many(spark, monkeypatch):
    # Made-up languages: "ab" is frequent in both, but only in "x" among the two most frequent words.
    monkeypatch.setattr(language, "WORDS_PER_LANGUAGE", 2)
    rows = [("ab " * 50 + "cd " * 60, "x"), ("ab " * 50 + "ef " * 60 + "gh " * 70, "y")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    scores = model.word_scores(["ab", "cd"])
    expected = np.log([[50 / (110 + 3), 50 / (180 + 3)], [60 / (110 + 3), 0.5 / (180 + 3)]])
    assert np.allclose(scores, expected)
    # Seventy languages, the last the rarest.
    names = [f"{a}{b}" for a in "abcdefg" for b in "klmnopqrst"]
    rows = [(f"{name * 3} {name * 4}", name) for i, name in enumerate(names) for _ in range(2 if i < 69 else 1)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(i, name * 3) for i, name in enumerate(names)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(asked, model).collect()} == dict(enumerate(names))


def test_rows_without_or_with_shared_ids_are_dropped_one_by_one(spark):
    rows = [(None, None, "en"), (None, "12 !", "en"), (None, "a clean text", "en"), (7, "", "en"), (7, "another clean text", "en"), (None, PASSAGE, "en"), (7, PASSAGE, "en")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    clean = ["a clean text", "another clean text"]
    assert sorted(r.text for r in language.identify_languages(table).collect()) == sorted([*clean, PASSAGE, PASSAGE])
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = decontamination.drop_contaminated(table, items)
    assert kept.columns == table.columns and kept.count() == 5 and kept.where(F.col("text").isin(clean)).count() == 2


def test_toxicity_learns_words_from_labels(spark, docs, empty):
    # "grumfl" is an invented insult that only the labels give away.
    rows = [(i, f"{' '.join(_rng.choices(_WORDS, k=30))} {'grumflig' if i % 4 == 0 else 'fine'}") for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(table, labels, F.col("doc_id") % 5 != 0).collect()
    assert all(r.predicted == int(r.doc_id % 4 == 0) for r in found)
    plain = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert len(plain) == len(ROWS) and not any(r.predicted for r in plain)
    assert toxicity.score_toxicity(empty, labels).count() == 0


def _fingerprint(text):
    import xxhash

    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_equal_brute_force():
    for text in [*(r[1] for r in ROWS), "A b\x1cC\td  E f G", "É é Ä"]:
        assert simhash.fingerprint(text) == _fingerprint(text)


def test_each_text_keeps_a_row_when_ids_repeat(spark):
    other = " ".join(_rng.choices(_WORDS, k=300))
    rows = [(3, LONG), (7, LONG), (7, other), (9, other), (None, "alone")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(3, LONG), (7, other), (None, "alone")} and len(kept) == 3


def test_signs_that_are_no_letters_have_no_language(spark):
    rows = [("the cat and the dog", "en"), ("बिल्ली और कुत्ता यहाँ हैं", "hi")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert {"बिल्ली", "कुत्ता"} <= set(model.rows[0])
    asked = spark.createDataFrame([(1, "½ ² ① 12"), (2, "कुत्ता")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(asked, model).collect()} == {1: "und", 2: "hi"}


def test_all_entries_can_be_kept(spark, monkeypatch):
    counts = spark.createDataFrame([("x", 0, w, n) for w, n in zip("abcdef", [9, 7, 7, 5, 1, 1])], "lang string, length int, entry string, n long")

    def kept(limit):
        return "".join(sorted(r.entry for r in language.most_frequent(counts, limit, limit).collect()))

    assert [kept(n) for n in (1, 2, 3, 4, 5, 6, None)] == ["a", "a", "abc", "abcd", "abcd", "abcdef", "abcdef"]


def test_long_texts_take_seconds(spark):
    import time

    # Shouting and addresses are made up for the test.
    began = time.monotonic()
    toxicity.Lexicon.of([]).read("LOUD WORDS " * 90_000)
    plain, hidden = personal_data.personal_data("me@example.com " * 100_000 + "jо@exаmple.com")
    assert len(plain) == 100_000 and len(hidden) == 1
    assert time.monotonic() - began < 30


def test_pipeline_twice_in_a_session_on_clashing_columns(spark, tmp_path):
    import corpus_pipeline

    names = ["kept_id", "rejected_row", "hit_row", "row", "id", "key", "component", "fingerprint", "whole"]
    table = spark.createDataFrame([(*r[:3], *["x"] * len(names)) for r in ROWS], "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == table.columns, name
    first, second = (sorted(map(str, corpus_pipeline.run(spark, str(tmp_path)).collect())) for _ in range(2))
    assert first == second and len(first) == 4


def test_contained_items_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    signs = [" ", ", ", " \u2013 ", "\n", ". "]
    write = lambda words: "".join(w + rng.choice(signs) for w in words)
    texts = [rng.choices(_WORDS[:60], k=rng.choice([0, 1, 3, 8, 60, 900])) for _ in range(60)]
    items = [rng.choices(_WORDS[:60], k=k) for k in (1, 1, 2, 2, 3, 3, 4, 4)]
    for length in (3, 4, 5, 6, 12, 40, 200):
        for changed in (0, 1, length // 10):
            words = rng.choice([t for t in texts if len(t) >= length])
            start = rng.randrange(len(words) - length + 1)
            item = words[start : start + length]
            for at in rng.sample(range(length), changed):
                item[at] = "other"
            items.append(item)

    def runs(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            size = min(5, len(item))
            share = len(runs(item, size) & runs(text, size)) / len(runs(item, size))
            if share >= 0.8:
                want.add((d, i, round(share, 9)))
    docs = spark.createDataFrame([(d, write(t).title()) for d, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, write(t)) for i, t in enumerate(items)] + [(98, "?!"), (99, None)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in found} == want
    assert {len(items[i]) for _, i, _ in want} >= {1, 2, 3, 4, 5, 12, 40, 200}
    # Only items of five words or more remove documents, unless shorter ones are asked for.
    kept = lambda **kw: {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark, **kw).select("doc_id").collect()}
    everything = {*range(len(texts)), 99}
    assert kept() == everything - {d for d, i, _ in want if len(items[i]) >= 5}
    assert kept(min_words=1) == everything - {d for d, *_ in want}
