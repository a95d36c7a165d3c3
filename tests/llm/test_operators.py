"""Every corpus operator against a plain restatement, on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from brewlake.llm import decontaminate, packing, pii, quality_classifier, quality_rules, recurrent_lm, repeats, simhash, suffix_sort, suffix_trees, url_filter

# All texts, names, addresses and numbers below are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp long"


def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 5))) for _ in range(80)]
    passage = " ".join(draw.choices(words, k=70))
    found: dict[int, str | None] = {i: " ".join(draw.choices(words, k=draw.randint(3, 160))) for i in range(40)}
    for i in range(0, 40, 4):
        found[i] = f"{found[i]}\n{passage} {found[i + 1]}"
    found |= {40: None, 41: "", 42: " \t\n", 43: found[0], 44: found[0] + " end", 45: "a " * 900, 46: "x" * 3000, 47: "one"}
    return found


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    return texts()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, None, None, 1) for k, t in corpus.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def covered(units: dict, length: int, repeated) -> dict[int, list[bool]]:
    marks = {}
    for k, u in units.items():
        marks[k] = [False] * len(u)
        for i in range(len(u) - length + 1):
            if repeated(k, u[i : i + length]):
                marks[k][i : i + length] = [True] * length
    return marks


@pytest.mark.parametrize("limit", [20_000, 1])
def test_repeated_passages(docs, corpus, limit, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
    units, first = {k: tuple((t or "").encode().split()) for k, t in corpus.items()}, {}
    for k in sorted(units):
        for i in range(len(units[k]) - 19):
            first.setdefault(units[k][i : i + 20], k)
    marks = covered(units, 20, lambda k, w: first[w] < k)
    expected = {k: (b" ".join(w for w, m in zip(units[k], marks[k]) if not m), sum(marks[k])) for k in units}
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in suffix_trees.without_repeated_passages(docs, 20).collect()} == expected


@pytest.mark.parametrize("limit", [20_000, 1])
def test_repeated_strings(docs, corpus, limit, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_LIMIT", limit)
    units = {k: (t or "").encode() for k, t in corpus.items()}
    times = Counter(u[i : i + 60] for u in units.values() for i in range(len(u) - 59))
    marks = covered(units, 60, lambda k, w: times[w] > 1)
    expected = {k: (bytes(b for b, m in zip(units[k], marks[k]) if not m), sum(marks[k])) for k in units}
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in suffix_sort.without_repeated_strings(docs, 60).collect()} == expected


def test_texts_with_only_short_phrases_in_common_are_not_compared(spark, monkeypatch):
    random_letters = random.Random(3)
    letters = lambda n: "".join(random_letters.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    phrases, compared = [letters(60) for _ in range(12)], []
    texts = ["".join(phrase + letters(45) for phrase in phrases) for _ in range(10)]
    plain = suffix_sort.resolve_by_sorting
    monkeypatch.setattr(suffix_sort, "resolve_by_sorting", lambda texts, length: compared.append(texts.count()) or plain(texts, length))
    found = suffix_sort.without_repeated_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.agg({"n_removed": "sum"}).first()[0] == 0
    assert compared == [0]


def test_merge_of_front_coded_runs_is_a_sort():
    draw = random.Random(1)
    items = [(bytes(draw.choices(b"ab", k=draw.randint(0, 12))), (i,)) for i in range(300)]
    runs = [suffix_sort.read_run(suffix_sort.front_coded(items[i::7])) for i in range(7)]
    merged = list(suffix_sort.merged(runs))
    assert [m[1] for m in merged] == sorted(i[0] for i in items)
    assert all(m[0] == len(os.path.commonprefix([a[1], m[1]])) for a, m in zip(merged, merged[1:]))


def test_near_duplicate_components(docs, corpus):
    prints = {k: simhash.fingerprint((t or "").encode()) for k, t in corpus.items()}
    parent = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    parent[a] = min(parent[a], parent[b])
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()} == parent
    assert {r.doc_id for r in simhash.one_of_each_group(docs).collect()} == set(parent.values())


def test_close_pairs_finds_all_within_three_bits(spark):
    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(40)]
    points = sorted({c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(6)})
    signed = [p - (1 << 64) if p >> 63 else p for p in points]
    found = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a & mask) ^ (b & mask)).bit_count() <= 3}


def test_contained_items(spark, docs, corpus):
    items = {1: " ".join(corpus[5].split()[3:40]), 2: "never seen words in any text here", 3: "ONE", 4: None, 5: ""}
    rows = decontaminate.contained_items(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in rows}
    assert (5, 1) in found and (47, 3) in found and not any(i in (2, 4, 5) for _, i in found)
    assert all(r.containment >= 0.8 for r in rows)


def test_url_rules_and_reputation(spark):
    urls = ["http://A.org/x", "https://www.example.org/es/1?q", "http://example.org/en/17", "http://b.com/de/", "no url", None, "http://notorg/x", "http://x.org"]
    urls += ["http://bad.net/1"] * 30 + ["http://good.net/1"] * 300
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(i, int("good" in (u or ""))) for i, u in enumerate(urls) if i > 7], "page_id long, good int")
    rows = {r.page_id: r for r in url_filter.judged_urls(pages, outcomes).collect()}
    assert [(rows[i].rule, rows[i].verdict) for i in range(4)] == [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    assert (rows[0].host, rows[1].path, rows[4].host, rows[5].host, rows[7].rule) == ("a.org", "/es/1", "", "", None)
    assert rows[6].rule is None and rows[8].verdict == "block" and rows[100].verdict == "allow"
    assert url_filter.judged_urls(pages.limit(0), outcomes).count() == 0
    assert {r.verdict for r in url_filter.judged_urls(pages.where("page_id > 7"), outcomes.limit(0)).collect()} == {"allow"}


def test_surrogates_are_consistent_and_distinct(spark):
    rows = [(1, "Mrs Anna Jones, a.b@mail.example.com, +1 (702) 555-0742."), (2, "+1-702-555-0742 or 4111 1111 1111 1111; Mr Paul Smith"), (3, None), (4, "Version 2.0, nothing else"), (5, "10.1.2.3 10.1.2.3 " + "ab12" * 10)]
    found = {r.doc_id: r for r in pii.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    digits = lambda t: re.sub(r"\D", "", t)
    assert found[3].text is None and found[4].text == rows[3][1] and found[1].n_entities == 3
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1].text)[0]
    assert digits(phone) == digits(found[2].text.split(" or ")[0]) != "17025550742"
    assert found[1].text.startswith("Mrs ") and "Anna" not in found[1].text and re.search(r"Mr \S+n \S+$", found[2].text)
    first, second, secret = found[5].text.split()
    assert first == second != "10.1.2.3" and len(secret) == 40 and "ab12ab12" not in secret


def test_ids_of_very_long_runs_of_spaces():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = packing.tokenizer(file.read())
    expected = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    long = [" " * 1_000_000, "\n" * 1_000_001, " \n\u3000\t" * 250_000, "\n" * 10_001, " " * 10_000]
    for text in [*long, *(f"one{run}two" for run in long), f"a{long[3]}<|endoftext|>{long[4]}.", f"{long[3]}'s{long[3]} 7{long[4]}"]:
        assert packing.token_ids(encoding, text) == expected.encode(text, add_special_tokens=False).ids


def test_ids_of_texts_with_and_without_two_spaces_in_a_row():
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(1)
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoding = packing.Tokenizer(file.read())
    expected = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Texts made up from what the split pattern treats apart.
    parts = [" ", " ", "\n", "\t", "a", "B", "'s", "'ll", "'", "7", "é", "中", "\u3000", "\xa0", "\x85", "\x1c", "<", "<|endoftext|>", "!"]
    for text in ["", *("".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(5000))]:
        assert encoding.ids(text).tolist() == [*expected.encode(text, add_special_tokens=False).ids, packing.END_ID]


def test_mentions_of_one_person_stay_together(spark):
    # Made-up people.
    rows = [
        (1, "Mrs Anna Jones came. Mrs Jones left. Anna Jones called, and Joanna Jones too. Mr Jones?"),
        (2, "Anna Jones has no title here."), (3, "Frau Anna Jones. Госпожа Анна Иванова, господа. Анна Иванова!"),
    ]
    found = {r.doc_id: r.text for r in pii.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    given, family = re.match(r"Mrs (\S+na) (\S+) came", found[1]).groups()
    assert found[1] == f"Mrs {given} {family} came. Mrs {family} left. {given} {family} called, and Joanna Jones too. Mr {family}?"
    assert found[2] == rows[1][1] and "Jones" not in given + family
    first, last = re.match(rf"Frau {given} {family}\. Госпожа (\S+на) (\S+), господа", found[3]).groups()
    assert found[3].endswith(f" {first} {last}!") and "Иванова" not in found[3]


def test_surrogates_end_when_names_and_numbers_run_out(spark, monkeypatch):
    # Two syllables give 16 words of four, for 60 made-up family names; two numbers of a format for 8 phones.
    monkeypatch.setattr(pii, "SYLLABLES", {k: (v[:2] * 8) for k, v in pii.SYLLABLES.items()})
    monkeypatch.setattr(pii, "FORMAT_ATTEMPTS", 1)
    monkeypatch.setattr(pii, "decimal_digits", lambda noise: F.repeat(F.when(F.substring(noise, 1, 1) < "8", "1").otherwise("2"), 42))
    names = [f"Mr {a}{b}" for a in ("Bor", "Cal", "Dun", "Fen", "Gor", "Hal") for b in ("ab", "ec", "id", "of", "ug", "yk", "al", "em", "in", "op")]
    phones = [f"702-555-07{i:02}" for i in range(8)]
    found = pii.with_surrogates(spark.createDataFrame([(i, t) for i, t in enumerate(names + phones)], "doc_id long, text string"), "key").collect()
    texts = [r.text for r in found]
    assert len(set(texts)) == len(texts) == 68 and not set(texts) & set(names + phones)


def test_quality_counts_and_proven_cutoffs(spark, docs, corpus):
    for r in quality_rules.text_counts(docs).collect():
        text = corpus[r.doc_id] or ""
        words = text.encode().split()
        grams = list(zip(words, words[1:], words[2:]))
        times = Counter(grams)
        inside = {i + j for i, g in enumerate(grams) if times[g] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines, r.word_chars) == (len(words), len(inside), len(lines) - len(set(lines)), sum(len(w.decode()) for w in words))
    for n, level in ((0, 0.05), (200, 0.05), (1000, 0.05), (3000, 0.001)):
        seen = np.cumsum([math.comb(n, k) * 0.01**k * 0.99 ** (n - k) for k in range(min(n, 60) + 1)])
        assert quality_rules.allowed_errors(n, 0.01, level) == np.sum(seen <= level) - 1


def test_quality_classifier_on_held_out_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choices(["the", "of", "and", "stone", "river"], k=60)) if i % 4 else "!!## $$ " * draw.randint(5, 30)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    found = {r.doc_id: r.score for r in quality_classifier.scores(docs, model).collect()}
    assert all((found[i] >= 0.3) == (i % 4 > 0) for i in range(300, 400)) and 0 <= found[900] == found[901] <= 1


def test_packing_covers_every_token_once(docs, corpus):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.packed(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 256).collect()
    ids: dict[int, bytes] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(ids.setdefault(r.doc_id, b"")) == 4 * r.start
        ids[r.doc_id] += r.ids
    assert ids == {k: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for k, t in corpus.items()}
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.setdefault(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] += r.length
    assert all(n == 256 or n & (n - 1) == 0 for n in filled.values())


def test_packing_scores_all_terms_of_a_long_document():
    words = [f"word{i}" for i in range(200)]
    index = packing.Index(pa.array([" ".join(words).encode(), *(w.encode() for w in words)]), np.ones(1 << packing.BUCKET_BITS), 2.0)
    assert (index.scores(0) > 0).all()


def test_packing_scores_stay_the_same_when_used_documents_are_left_out():
    draw = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{w}" for w in draw.integers(0, 400, 30) // draw.integers(1, 9)).encode() for _ in range(300)])
    index = packing.Index(texts, draw.random(1 << packing.BUCKET_BITS), 30.0)
    before, unused = [index.scores(row) for row in range(300)], np.ones(300, bool)
    assert 0 < len(index.whole) < len(index.posting_first) - 1
    for left in (150, 40, 0):
        unused[draw.permutation(np.flatnonzero(unused))[left:]] = False
        index.keep(unused)
        assert len(index.posting_row) <= left * 30 and index.whole.shape[1] == left
        assert all((index.scores(row) == np.where(unused, scores, 0)).all() for row, scores in enumerate(before))


def peak_bytes(run) -> int:
    """The most memory that ``run`` holds at once beyond what was there before."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_packing_needs_little_memory_for_many_words_or_short_rows():
    random = np.random.default_rng(7)
    texts = pa.array([" ".join(f"w{w}" for w in random.integers(0, 20_000, 200)).encode() for _ in range(2500)])
    idf = np.ones(1 << packing.BUCKET_BITS)
    packing.Index(texts.slice(0, 5), idf, 200.0)
    assert peak_bytes(lambda: packing.Index(texts, idf, 200.0)) < 75 * 200 * 2500
    tree = packing.TopicTree.of([random.integers(0, 1 << packing.BUCKET_BITS, 20) for _ in range(50)])
    rows = 20_000
    assert peak_bytes(lambda: tree.places(np.arange(rows), random.integers(0, 1 << packing.BUCKET_BITS, rows), rows, random)) < 50_000_000


def test_packing_brings_true_neighbours_together(spark):
    """The ten best neighbours by a plain search over all documents mostly lie close by."""
    random, n = np.random.default_rng(5), 1200
    topic = random.integers(0, 12, n)
    texts = [" ".join(f"t{k}w{w}" if own else f"w{w}" for w, own in zip(random.integers(0, 150, 80), random.random(80) < 0.7)) for k in topic]
    rows, frequencies, n_docs, mean_length = packing.by_topic(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5))
    order = [r.doc_id for r in rows.collect()]
    assert sorted(order) == list(range(n)) and (n_docs, mean_length) == (n, 80)
    place = np.argsort(order)
    words = [Counter(t.split()) for t in texts]
    having = Counter(w for t in words for w in t)
    weight = {w: math.log1p((n - c + 0.5) / (c + 0.5)) for w, c in having.items()}
    index = packing.Index(pa.array([t.encode() for t in texts]), packing.rarity(frequencies, n_docs), mean_length)
    near, found = [], []
    for seed in range(0, n, 60):
        plain = [sum(weight[w] * 2.2 * t[w] / (t[w] + 1.2) for w in words[seed] if w in t) for t in words]
        best = np.argsort(plain)[::-1][:11]
        found += list(np.isin(best, np.argsort(index.scores(seed))[::-1][:11]))
        near += [abs(place[i] - place[seed]) < n / 4 for i in best if i != seed]
    assert np.mean(found) >= 0.9
    assert np.mean(near) >= 0.9


def test_language_model_gradient_and_counts(docs, corpus):
    random_numbers = np.random.default_rng(1)
    start = recurrent_lm.Network.start(random_numbers.integers(1, 50, 13).astype(float), 4, 5)
    network = recurrent_lm.Network(*(p.astype(np.float64) for p in start.parts()))
    words, targets = random_numbers.integers(0, 13, (2, 6, 3))
    value = lambda: network.window_gradient(words, targets, np.zeros((3, 5)), 2)[0]
    for part, slope in zip(network.parts(), network.window_gradient(words, targets, np.zeros((3, 5)), 2)[1].parts()):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        part[at] += 1e-5
        above = value()
        part[at] -= 2e-5
        assert (above - value()) / 2e-5 == pytest.approx(slope[at], rel=1e-4)
        part[at] += 1e-5
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t in corpus.items()}
    counts = Counter(w for k, ws in tokens.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in ws)
    total = sum(counts.values()) + len(counts) + 1
    for r in recurrent_lm.document_scores(docs, docs.where(~recurrent_lm.held_out())).collect():
        assert r.n_tokens == len(tokens[r.doc_id]) and r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in tokens[r.doc_id]))


def test_language_model_predicts_rare_and_common_classes_alike():
    random = np.random.default_rng(3)
    network = recurrent_lm.Network.start(random.integers(1, 50, 401).astype(float), 20, 5)
    states, targets = random.uniform(-1, 1, (900, 5)).astype(np.float32), np.append(random.integers(0, 401, 500), np.full(400, 7))
    for scale in (1, 200):  # the exponentials of the second leave the range of a float
        network.to_class[:-1] *= scale
        expected = []
        for state, word in zip(np.append(states, np.ones((900, 1)), 1), targets):
            steps = [(network.to_class, word // 20)] + [(network.to_word[word // 20], word % 20)] * int(word < 400)
            logits = [(state @ weights, at) for weights, at in steps]
            expected.append(sum(x[at] - x.max() - np.log(np.exp(x - x.max()).sum()) for x, at in logits))
        assert network.log_likelihood(states, targets)[0] == pytest.approx(expected, rel=1e-3, abs=1e-3)


def test_language_model_copies_are_averaged_from_small_pieces(spark):
    random = np.random.default_rng(4)
    changes, squares, weights = random.standard_normal((3, 50, 96)), random.random((3, 50, 1)) * 1e6, random.integers(0, 4, (3, 50))
    pieces = [recurrent_lm.piece(0, 0, *copy) for copy in zip(weights, changes, squares)]
    assert max(p.nbytes for p in pieces) < 2.2 * changes[0].size
    row = recurrent_lm.averaged(spark.createDataFrame([r for p in pieces for r in map(lambda x: tuple(x.values()), p.to_pylist())], recurrent_lm.PIECES)).first()
    total, *means = recurrent_lm.rows_of(row.weights, row.changes, row.squares)
    assert list(total) == list(weights.sum(0))
    for mean, values in zip(means, (changes, squares)):
        expected = (values * weights[:, :, None]).sum(0) / np.maximum(weights.sum(0), 1)[:, None]
        assert mean == pytest.approx(expected, rel=1e-2, abs=2e-3)


def test_language_model_learns_from_every_document(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "LEAST_UPDATES", 1)
    monkeypatch.setattr(recurrent_lm, "ROUND_TOKENS", 4000)
    texts = spark.range(0, 9000, 1, 3).selectExpr("id as doc_id", "cast(concat('w', id % 900) as binary) as text")
    counts = recurrent_lm.word_counts(texts)
    vocabulary = recurrent_lm.Vocabulary.of(*recurrent_lm.common_words(counts))
    network = recurrent_lm.trained(texts, vocabulary, 18_000)
    start = recurrent_lm.Network.start(np.ones(len(network.inputs)), network.to_word.shape[2], network.inner.shape[0])
    assert set(vocabulary.numbers) <= set(np.flatnonzero((network.inputs != start.inputs).any(1)))


def test_language_model_knows_more_words_of_larger_vocabularies():
    for n in (3, 2000, 50_000):
        hashes = np.arange(n, dtype=np.uint64)
        vocabulary = recurrent_lm.Vocabulary.of(hashes, np.full(n, 5))
        assert len(set(vocabulary.look_up(hashes)[0]) - {vocabulary.rest}) == n


def test_language_model_fits_every_token_once(monkeypatch):
    seen = []
    plain = recurrent_lm.Network.window_gradient
    monkeypatch.setattr(recurrent_lm.Network, "window_gradient", lambda self, words, targets, *rest: seen.extend(targets.ravel()) or plain(self, words, targets, *rest))
    network = recurrent_lm.Network.start(np.ones(1025), 32, 8)
    network.fit(np.arange(1003), 0, network.no_squares())
    assert sorted(seen) == list(range(1003))


def test_filters_keep_columns_of_any_name_and_rows_without_an_id(spark, corpus):
    names = (
        "at", "made", "entity", "name", "document_key", "n", "a", "b", "component", "component_id", "fingerprint", "first_id", "kept_id", "found_id",
        "poor_id", "item_id", "labelled", "quality", "score", "id", "features", "spans", "kept", "lang", "anchor", "run", "term",
    )
    rows = [(k, t, *("x" for _ in names)) for k, t in [*corpus.items(), (None, "Write to a.b@mail.example.com " * 3), (47, "one")]]
    wide = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    labels = spark.createDataFrame([(i, i % 2, "x", "x") for i in range(40)], "doc_id long, quality int, text string, labelled string")
    items = spark.createDataFrame([(1, corpus[5], "x"), (None, "one", "x")], "item_id long, text string, doc_id string")
    clean = decontaminate.without_test_items(wide, items)
    assert clean.columns == wide.columns and {r.doc_id for r in clean.collect()} == {None, *corpus} - {4, 5}
    one_each = simhash.one_of_each_group(wide)
    ids = [r.doc_id for r in one_each.collect()]
    assert one_each.columns == wide.columns and None in ids and ids.count(47) == 2 and 43 not in ids
    changed = pii.with_surrogates(wide, "key")
    assert changed.columns == [*wide.columns, "n_entities"] and changed.count() == len(rows)
    assert changed.where("doc_id is null").first().n_entities == 3
    good = quality_classifier.good_documents(wide, labels)
    assert good.columns == wide.columns and good.where("doc_id is null").count() == 1


def test_rows_without_an_id_and_repeated_rows(spark, corpus):
    rows = [*corpus.items(), (None, corpus[5]), (None, "one of a kind"), (None, None), (7, corpus[7])]
    odd = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    plain = spark.createDataFrame(list(corpus.items()), "doc_id long, text string")
    as_rows = lambda df: Counter(tuple(map(str, r)) for r in df.collect())
    passages = suffix_trees.without_repeated_passages(odd, 20)
    assert not as_rows(suffix_trees.without_repeated_passages(plain, 20)) - as_rows(passages)
    strings = suffix_sort.without_repeated_strings(odd, 60)
    for found in (passages, strings):
        assert found.count() == len(rows) and found.where("doc_id is null").agg({"n_removed": "sum"}).first()[0] == 0
    likelihoods = recurrent_lm.document_scores(odd, plain.where("doc_id < 9")).collect()
    tokens = Counter(len((t or "").encode().split()) + 1 for _, t in rows)
    assert Counter(r.n_tokens for r in likelihoods) == tokens
    counts = Counter(w for k in range(9) for w in [*corpus[k].lower().split(), None])
    known = Counter((k, sum(w in counts for w in [*(t or "").lower().split(), None])) for k, t in rows)
    assert Counter((r.doc_id, r.n_known) for r in likelihoods) == known
    assert simhash.near_duplicates(odd).count() == quality_rules.judged(odd, spark.createDataFrame([(None, 1)], "doc_id long, quality int")).count() == len(rows)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.packed(odd, ranks).where("start = 0").count() == len(rows)


def test_surrogates_in_very_long_entities_and_texts(spark):
    # Made up: an address with thousands of parts, and a long run of digits, dots and signs.
    rows = [(1, "a@b" + ".c" * 50_000), (2, "1." * 100_000 + "@" * 1000 + " +" * 1000), (3, "x" * 500_000 + " 10.1.2.3")]
    found = {r.doc_id: r for r in pii.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert found[1].n_entities == 1 and ".c.c" not in found[1].text
    assert found[3].n_entities == 1 and found[3].text.startswith("x" * 500_000 + " ") and "10.1.2.3" not in found[3].text


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = [
        decontaminate.contained_items(empty, items), suffix_trees.without_repeated_passages(empty), suffix_sort.without_repeated_strings(empty),
        simhash.near_duplicates(empty), quality_rules.judged(empty, labels), pii.with_surrogates(empty, "k"), packing.packed(empty, ranks),
        recurrent_lm.document_scores(empty, empty), quality_classifier.scores(empty, quality_classifier.train(empty, labels)),
    ]
    assert [df.count() for df in found] == [0] * len(found)
