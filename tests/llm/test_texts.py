"""Secrets, personal data, leaks, packing, scores and page records.

All credentials, numbers and addresses here are random characters made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import decontaminate, ngram_model, packing, personal_data, secret_scan, warc
from tests.llm.corpus import SCHEMA, lowered, made_up_documents, words


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _digest(spans: list[tuple[int, int, int]], names: tuple[str, ...]) -> str:
    return hashlib.sha256(",".join(f"{names[k]}:{a}:{b}" for a, k, b in sorted(spans)).encode()).hexdigest()


def _shuffled(parts: list[str], n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def _secrets(text: str) -> list[tuple[int, int, int]]:
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]


def test_known_secrets(spark):
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '"', "'", " ", "abc123", "AKIA", "Z9Y8X7W6",
             "0123456789abcdef", "ff", "\n", "é", "😀", "-_./+"]
    texts = _shuffled(parts, 600, 1)
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_scan.scan_documents(frame).collect()}
    for i, text in enumerate(texts):
        spans = _secrets(text)
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(k == j for _, k, _ in spans) for j in range(3))
        assert got[i].base_sha256 == _digest(spans, secret_scan.KINDS), text
    assert got[-1].base_sha256 == _digest([], secret_scan.KINDS) and got[-1].spans == ""


def test_texts_with_very_many_secrets(spark):
    """Random check sums made up for the test: more than are summed up at once, and enough to be slow if copied each time."""
    rng = random.Random(8)
    text = " é ".join("".join(rng.choices("0123456789abcdef", k=32)) for _ in range(8000))
    began = time.monotonic()
    (row,) = secret_scan.scan_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert time.monotonic() - began < 30
    assert row.n_hex == 8000 and row.base_sha256 == _digest(_secrets(text), secret_scan.KINDS)


def _entropy(string: str) -> float:
    return -sum(n / len(string) * math.log2(n / len(string)) for n in Counter(string).values())


def test_entropy_windows(spark):
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    strings = ["".join(rng.choices(letters[: rng.choice([10, 16, 62])] + "0123456789", k=rng.randint(20, 60))) for _ in range(150)]
    strings = [s for s in strings if re.search("[0-9]", s) and re.search("[A-Za-z]", s)]
    frame = spark.createDataFrame([(i, f"é {s} end") for i, s in enumerate(strings)], "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_scan.scan_documents(frame).collect()}
    for i, s in enumerate(strings):
        least = 3.0 if re.fullmatch("[0-9a-fA-F]+", s) else 3.7
        hot = [k for k in range(len(s) - 19) if _entropy(s[k : k + 20]) >= least - 1e-9]
        expected = [f"entropy:{hot[0] + 2}:{hot[-1] + 22}"] if hot else []
        assert [x for x in got[i].split(",") if x.startswith("entropy")] == expected, s


def test_redaction_leaves_the_rest(spark):
    secret = "hunter" + "0123456789" * 2  # made up
    rows = [(1, f"é my password={secret} is out", 99, "x"), (2, "nothing here", 12, None), (3, None, None, None)]
    out = secret_scan.redact_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars int, spans string"))
    assert {tuple(r) for r in out.collect()} == {(1, "é my [secret] is out", 20, "x"), rows[1], rows[2]}


def _personal(text: str) -> list[tuple[int, int, int]]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    def luhn(d: str) -> bool:
        total = 0
        for k, c in enumerate(reversed(d)):
            v = int(c) * (1 + k % 2)
            total += v - 9 if v > 9 else v
        return total % 10 == 0

    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(x) <= 255 for x in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 10 <= len(digits(m)) <= 15]


def test_strict_personal_data():
    for parts in (list("ab.@-_ é"), list("0123.. "), list("0123456789- "), list("+0123456789()-. "), list("a1.@+ -")):
        for text in _shuffled(parts, 3000, 5):
            assert personal_data.strict_spans(text) == sorted(_personal(text)), text


def _labelled(seed: int, n: int) -> tuple[list[list[str]], list[list[int]]]:
    """Sentences with one made-up address, number or plain figure each."""
    rng = random.Random(seed)

    def number(k: int) -> str:
        return "".join(rng.choices("0123456789", k=k))

    makers = [lambda: number(rng.randint(1, 4)), lambda: f"{rng.choice(['ann', 'bo.li', 'x'])}{number(2)}@mail.org",
              lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)), lambda: "-".join(number(4) for _ in range(4)),
              lambda: f"+{number(2)}-{number(3)}-{number(6)}"]
    sentences, tags = [], []
    for _ in range(n):
        kind = rng.randrange(5)
        before, after = (rng.choices(["call", "the", "of", "pay", "host", "mail"], k=rng.randint(1, 4)) for _ in "ab")
        sentences.append([*before, makers[kind](), *after])
        tags.append([0] * len(before) + [kind] + [0] * len(after))
    return sentences, tags


def test_the_field_labels_unseen_sentences():
    sentences, tags = _labelled(1, 300)
    field = personal_data.WordField.trained([personal_data.features(s) for s in sentences], tags)
    unseen, expected = _labelled(2, 300)
    got = field.tags([personal_data.features(s) for s in unseen])
    hits = [g == e for path, truth in zip(got, expected) for g, e in zip(path, truth) if e or g]
    assert sum(hits) / len(hits) > 0.95


def test_personal_data_of_documents(spark):
    texts = [*_shuffled(["ann", "@", "mail.org", " ", "10.0.0.1", "+49 30 1234567", "4111 1111 1111 1111", "é", "word "], 200, 8), None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.find_personal_data(frame).collect():
        spans = _personal(texts[r.doc_id] or "")
        assert r.base_sha256 == _digest(spans, personal_data.KINDS)
        assert {f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans} <= set(r.spans.split(","))
    assert personal_data.find_personal_data(frame.limit(0)).collect() == []


def test_look_alikes_beside_strict_matches(spark):
    # Made-up numbers and addresses.
    sentences, tags = _labelled(1, 300)
    for _ in range(40):
        sentences.append(["call", "303-555-0142", "303-555-0143", "now"])
        tags.append([0, 4, 4, 0])
    texts = ["call +1 (303) 555-0142, 303-555-0143 now", "call 303-555-0143;+13035550142;303-555-0144 now", "see 10.0.0.1, of"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame, (sentences, tags)).collect()}
    assert got == {0: "phone:5:22,likely_phone:24:36",
                   1: "likely_phone:5:17,phone:18:30,likely_phone:31:43", 2: "ip:4:12"}


def test_neighbours_are_items_of_their_own(spark):
    # Made-up numbers. Two side by side are too long for a card; one in four words fails the check sum.
    texts = ["my cards 4465758382889437 4465758382889437 are gone", "my card 4465 7583 8288 9438 is gone",
             "12 a 34 b " * 300 + "please ring 415-555-0199 before six"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame).collect()}
    at = texts[2].index("415")
    assert got == {0: "likely_card:9:25,likely_card:26:42", 1: "likely_card:8:27", 2: f"likely_phone:{at}:{at + 12}"}


def test_look_alikes_deep_in_long_words(spark):
    # Made-up numbers in text without spaces.
    sentences = [["call", "303-555-0142", "now"], ["year", "2014", "was"], ["of", "the", "12"]] * 40
    tags = [[0, 4, 0], [0, 0, 0], [0, 0, 0]] * 40
    texts = ['{"name":"someone","town":"somewhere","street":"a","phone":"303-555-0143"}', "https://host.test/" + "some-path/" * 9 + "303-555-0144"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame, (sentences, tags)).collect()}
    assert got == {i: f"likely_phone:{t.index('303')}:{t.index('303') + 12}" for i, t in enumerate(texts)}


def test_look_alikes_are_found_by_default(spark):
    # Made-up numbers and addresses with unusual separators or typing errors.
    texts = ["please ring 415-555-0199 before six", "my card 4485983356242218 was declined", "mail joe@sample,com today",
             "on 2021-11-05 at 09:30 we had 250 cows"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame).collect()}
    assert got == {0: "likely_phone:12:24", 1: "likely_card:8:24", 2: "likely_email:5:19", 3: ""}


def test_every_character_of_long_words_is_seen():
    for text in _shuffled(["abcdefgh", "0123456789", "-", ".", ",", "é"], 500, 9):
        runs = personal_data.word_runs(text, [])
        seen = {k for run in runs for a, b, _ in run for k in range(a, b)}
        assert {k for k, c in enumerate(text) if c in "0123456789"} <= seen
        assert all(b - a <= personal_data.LONGEST_WORD for run in runs for a, b, _ in run)


def _edits(item: str, text: str) -> int:
    """Least edits between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_leaks_within_the_budget():
    rng = random.Random(4)
    items = [(i, "".join(rng.choices("abcde ", k=rng.randint(15, 70)))) for i in range(12)]
    matcher = decontaminate.Matcher(items)
    for _ in range(300):
        _, item = rng.choice(items)
        edited = list(item)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "a"])
        text = "".join(rng.choices("abcde ", k=rng.randint(0, 40))) + "".join(edited).upper() + "xyz"
        expected = {i for i, t in items if t.strip() and _edits(t, text.lower()) <= len(t) // decontaminate.CHARS_PER_EDIT}
        assert set(matcher.find(text)) == expected


def test_leaked_documents_go(spark):
    benchmark = spark.createDataFrame([(1, "What is the tallest mountain in the valley of made-up names?"), (2, None), (3, " ")],
                                      "item_id long, text string")
    rows = [(1, "so: what is the tallest mountain in the vale of made-up names? yes", "a"), (2, "clean", "b"), (3, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in decontaminate.drop_leaks(frame, benchmark).collect()} == {2, 3}
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(frame, benchmark).collect()] == [(1, 1)]
    assert decontaminate.drop_leaks(frame, benchmark.limit(0)).count() == 3


def test_packing_holds_every_token_once(spark, documents, rows):
    long = [(5000, " ".join(f"w{i}" for i in range(4000)), None), (5001, "<|endoftext|> x   \n\n  y's", None)]
    got = packing.pack_documents(documents.unionByName(spark.createDataFrame(long, SCHEMA)), capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {i for i, _, _ in rows + long}
    for i, text, _ in rows + long:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in got) > 0.85 * 256 * len(sequences)


def test_patterns_cover_the_demand():
    rng = np.random.default_rng(0)
    for _ in range(5):
        demand = rng.integers(0, 2000, 64) * (rng.random(64) < 0.4)
        plans = packing.best_patterns(demand)
        assert (sum((n * p for n, p in plans), np.zeros(64, int)) == demand).all()
        assert all(p @ np.arange(1, 65) <= 64 for _, p in plans)


def test_scores(spark, rows):
    rng = random.Random(2)
    # A word that mostly follows another: the model must use context.
    chains = [(9000 + i, " ".join(f"q{k} r{k}" for k in rng.choices(range(50), k=60)), None) for i in range(60)]
    rows = rows + chains
    held = {i: i % 5 == 1 for i, _, _ in rows}
    frame = spark.createDataFrame([(i, held[i], t) for i, t, _ in rows], "doc_id long, held_out boolean, text string")
    got = {r.doc_id: r for r in ngram_model.score_documents(frame.repartition(3)).collect()}
    tokens = {i: [*words(lowered(t)), None] for i, t, _ in rows}
    counts = Counter(w for i, found in tokens.items() if not held[i] for w in found)
    total, distinct = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in found)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert got[i].base_score == pytest.approx(base)
    unseen = [got[i] for i, _, _ in chains if held[i]]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 100


def test_rare_pairs_keep_their_probability_in_any_corpus():
    weight, none = ngram_model.BACKOFF_WEIGHT, np.array([], np.int64)
    for tokens in (1e3, 5e9, 2.0**63):
        share, single = np.array([0.05, 0.5 / tokens]), np.array([0.05 * tokens, 0])
        trie = ngram_model.Trie(share, single, np.array([1]), np.array([0]), none, none)
        got = trie.log10(np.array([1]), np.array([0]), np.array([0]))
        assert got == pytest.approx(np.log10(weight * share[1] / (single[0] + weight)), abs=2 * ngram_model.STEP)


def test_scores_use_two_words_of_context(spark, rows):
    rng = random.Random(6)
    more = [(9000 + i, " ".join(rng.choices(["a", "b", "c d"], k=80)), None) for i in range(40)]
    texts = {i: (i % 5 == 1, [*words(lowered(t)), None]) for i, t, _ in rows + more}
    frame = spark.createDataFrame([(i, i % 5 == 1, t) for i, t, _ in rows + more], "doc_id long, held_out boolean, text string")
    counts = Counter()
    for held, found in texts.values():
        if not held:
            counts.update((w,) for w in found)
            counts.update(zip([None, *found], found))
            counts.update(zip([None, *found], found, found[1:]))
    total, distinct = (f(v for k, v in counts.items() if len(k) == 1) for f in (sum, lambda x: len(list(x))))
    weight = ngram_model.BACKOFF_WEIGHT

    def chance(gram: tuple) -> float:
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (distinct + 1))
        return (counts[gram] + weight * chance(gram[1:])) / (counts[gram[:-1]] + weight)

    for r in ngram_model.score_documents(frame.repartition(3)).collect():
        found = [None, *texts[r.doc_id][1]]
        expected = sum(math.log10(chance(tuple(found[max(0, k - 2) : k + 1]))) for k in range(1, len(found)))
        assert r.score == pytest.approx(expected, abs=2 * ngram_model.STEP * r.n_tokens)


def test_pointers_keep_their_values():
    for values in ([], [0], [0, 0, 5, 5, 900], np.sort(np.random.default_rng(1).integers(0, 10**6, 5000))):
        values = np.array(values, np.int64)
        assert (ngram_model.MonotonePointers(values)[np.arange(len(values))] == values).all()


def test_page_records(spark):
    rows = [(1, "http://host.test/a", "<title>A &amp; B</title><p>one<b>two</b></p><script>x</script>", "<urn:uuid:7>", "Server: s\nAge: 1"),
            (2, None, None, None, None), (3, "http://host.test/b", "plain < text", None, "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, record_id string, headers string")
    got = defaultdict(dict)
    for r in warc.derivatives(frame, "2025-01-01T00:00:00Z").collect():
        got[r.page_id][r.record_type] = r
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert body == r.content.encode() + b"\r\n\r\n" and f"Content-Length: {len(r.content.encode())}".encode() in head
        assert r.block_digest == warc.digest(r.content.encode())
    assert {k: set(v) for k, v in got.items()} == {i: {"metadata", "conversion"} for i in (1, 2, 3)}
    meta, text = got[1]["metadata"], got[1]["conversion"]
    assert text.content == "A & B\nonetwo" and got[2]["conversion"].content == "" and got[3]["conversion"].content == "plain < text"
    assert meta.refers_to == text.refers_to == "<urn:uuid:7>"
    assert "source-header-server: s" in meta.content and text.record_id in meta.content
    assert meta.source_digest == warc.digest(rows[0][2].encode())
