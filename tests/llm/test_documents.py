"""The document operators on small rows made up here, against plain versions of what they compute."""

from __future__ import annotations

import base64
import collections
import contextlib
import hashlib
import io
import json
import math
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from kestrel.llm import (archives, bpe, fingerprints, mixing, nearest, ngram_join, pseudonyms, quality, secret_scan,
                         toxicity)
from kestrel.llm.components import connected_components
from kestrel.llm.count_tree import pairs_within

ODD_TEXTS = [None, "", "   ", "one", "one two", "x " * 3000, "ü ö ä ß 日本語 🎉", "A b\tC\nd e f g", "a b c d e f g"]


def words(i: int, n: int = 60) -> list[str]:
    return [f"w{i}x{j}" for j in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(words(i)) for i in range(12)]
    texts += [" ".join(words(3)[:-1] + ["end"]), " ".join(["start", *words(3)[1:-1], "end"]), texts[5], texts[5].upper()]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None) for i, t in enumerate(texts + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def empty(docs):
    return docs.where("doc_id < 0")


# --- secrets -------------------------------------------------------------------------------------

def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2)) + content


def test_secrets_by_looks_and_by_structure():
    # all keys and tokens here are made up for the test
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + 1]) * 40) for i in range(8)))
    part = [base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=") for x in ({"alg": "HS256"}, {"a": 1})]
    encoded = base64.b64encode(key).decode()
    text = (f"é Password = \"abcdefghijkl\" AKIA{'Z9' * 8} {'ab' * 8} {part[0]}.{part[1]}.c2ln "
            f"{encoded[:64]}\n{encoded[64:]} {key.hex()}")
    kinds = [(secret_scan.KINDS[k], text[a:b]) for a, b, k in secret_scan.find_secrets(text)]
    assert ("assign", 'Password = "abcdefghijkl') in kinds and ("hex", "ab" * 8) in kinds
    assert ("jwt", f"{part[0]}.{part[1]}.c2ln") in kinds
    assert [t for k, t in kinds if k == "private_key"] == [f"{encoded[:64]}\n{encoded[64:]}", key.hex()]
    broken = base64.b64encode(key[:-9]).decode()  # its outer length no longer fits
    assert not [k for *_, k in secret_scan.find_secrets(broken) if k == 4]
    assert secret_scan.find_secrets(f"{part[1]}.{part[1]}.x token=short") == []
    # the key ends before its run of hex digits does; of spans with the same start the earlier kind comes first
    assert [(a, k) for a, _, k in secret_scan.find_secrets(f"{key.hex()}abab")] == [(0, 2), (0, 4)]


def test_private_keys_in_json_and_indented_blocks():
    # the keys and the token are made up for the test
    def pem(seed: int) -> str:
        key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([i + seed]) * 41) for i in range(8)))
        return base64.encodebytes(key).decode().replace("\n", "")
    one, two = ([k[i:i + 64] for i in range(0, len(k), 64)] for k in (pem(1), pem(101)))
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    token = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (b'{"alg": "HS256"}', b'{"a": 1}', b"sig"))
    for gap in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", "\\n  "):
        for body in ([begin, *one, end], [begin, *two, end]):
            found = secret_scan.find_secrets(text := "key: " + gap.join(body))
            assert [text[a:b] for a, b, k in found if k == 4] == [gap.join(body[1:-1])], gap
        found = secret_scan.find_secrets(text := gap.join(["keys:", "MA" + "x" * 62, *one, *two, "end"]))
        assert [text[a:b] for a, b, k in found if k == 4] == [gap.join(one), gap.join(two)], gap
        assert [k for *_, k in secret_scan.find_secrets(f"a{gap}{token}")] == [3]
    escaped = json.dumps({"key": "\n".join([begin, *one, end])}).replace("/", "\\/")
    assert [k for *_, k in secret_scan.find_secrets(escaped)] == [4]


def test_secret_columns(docs):
    got = secret_scan.scan_secrets(docs)
    assert got.count() == docs.count() and got.where("size(secrets) > 0").count() == 0
    assert secret_scan.scan_secrets(empty(docs)).count() == 0


def test_secrets_counted_by_kind(spark, tmp_path):
    # made-up secrets
    texts = ["é token=abcdefghijkl secret: 123456789012", f"AKIA{'Z9' * 8} {'ab' * 8}", None, ""]
    rows = list(enumerate(texts))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert [tuple(got[i])[1:4] for i in range(4)] == [(2, 0, 0), (0, 1, 1), (0, 0, 0), (0, 0, 0)]
    assert got[0]["spans"] == "assign:2:20,assign:21:41"
    assert all(r["base_sha256"] == hashlib.sha256(r["spans"].encode()).hexdigest() for r in got.values())


# --- archives ------------------------------------------------------------------------------------

def test_arc_versions_become_warc(spark, tmp_path):
    def record(url, date, body, extra=""):
        content = b"HTTP/1.1 200 OK\r\n\r\n" + body
        return f"{url} 192.0.2.1 {date} text/html {extra}{len(content)}\n".encode() + content + b"\n"
    v1 = b"1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
    v2 = b"2 0 x\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    about = b"filedesc://a 0.0.0.0 20000101000000 text/plain %d\n%s\n"
    odd = b"line\r\n\r\nWARC/1.1\r\nhttp://x 1 2 3 4\n"
    os.mkdir(tmp_path / "arc")
    (tmp_path / "arc/1").write_bytes(about % (len(v1), v1) + record("http://a b", "20010101000000", odd)
                                     + record("http://c", "20010101000001", b""))
    (tmp_path / "arc/2").write_bytes(about % (len(v2), v2) + record("http://d", "20010101000002", odd, "200 - - 0 f "))
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.uri: r for r in archives.read_warc(spark, str(tmp_path / "warc")).where("type <> 'warcinfo'").collect()}
    assert {u: (r.type, r.payload_length) for u, r in got.items()} == {
        "http://a b": ("revisit", len(odd)), "http://c": ("response", 0), "http://d": ("response", len(odd))}
    assert got["http://a b"].refers_to == got["http://d"].record_id
    assert got["http://d"].payload == odd and got["http://d"].date == "2001-01-01T00:00:02Z"
    assert got["http://a b"].payload_digest == base64.b32encode(hashlib.sha1(odd).digest()).decode()
    with pytest.raises(ValueError):
        list(archives.arc_captures(io.BytesIO(b"http://a 1 2 t 99\nshort")))


# --- toxicity ------------------------------------------------------------------------------------

def test_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]
    terms, rng = ["stupid", "idiot", "scum"], np.random.default_rng(1)
    automaton = toxicity.TermAutomaton(terms)
    for _ in range(3000):
        word = list(terms[rng.integers(3)])
        for _ in range(rng.integers(3)):
            word[rng.integers(len(word)):][:1] = rng.choice(list("stupidocm"), rng.integers(3))
            word[rng.integers(len(word))] = str(rng.choice(list("stupidocm")))
        word = "".join(word)
        want = 0 if word.startswith(tuple(terms)) else 1 if any(
            len(t) >= 5 and distance(t, word) == 1 for t in terms) else None
        assert automaton.match(word) == want, word


def test_toxicity_is_learned_and_quotation_recognised(spark):
    rng = np.random.default_rng(0)
    rows = []
    for i in range(400):
        text = [f"{c}{rng.integers(500)}word" for c in rng.choice(list("abcdef"), 40)]
        if i % 4 == 0:
            text[rng.integers(40)] = ["horridly", "vileness"][i // 4 % 2]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    learned = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(r[0], r[1]) for r in rows[300:]] + [(-1, None), (-2, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, learned).collect()}
    assert all((score[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:]) and score[-1] == score[-2] < 0.5
    assert {r.score for r in toxicity.score_toxicity(asked, learned.where("toxic is null")).collect()} == {0.0}
    finds = toxicity.ToxicityMeter(["horrid"]).finds(['he said "you are horrid" today', "you are horrid", "horrif"])
    assert [[(e, q) for *_, e, q in f] for f in finds] == [[(0, True)], [(0, False)], [(1, False)]]


def test_terms_that_clean_texts_quote_are_learned(spark):
    # made-up texts: a quarter is toxic; clean ones quote the term as often as toxic ones use it, and two are mislabelled
    rng, rows = np.random.default_rng(1), []
    for i in range(400):
        text = [f"{c}{rng.integers(500)}word" for c in rng.choice(list("abcdef"), 40)]
        if i % 4 == 0:
            text[rng.integers(40)] = "horridly"
        elif i % 4 == 1:
            text[20:20] = ["he", "said", '"you', "are", 'horridly"']
        elif i in (2, 6):
            text[5] = "horridly"
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    learned = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    assert toxicity.learn_terms(learned) == ["horridly"]
    asked = spark.createDataFrame([r[:2] for r in rows[300:]], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, learned).collect()}
    assert all((score[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])


def test_near_copies_do_not_crowd_out_terms(spark):
    # made-up texts: 30 near copies of a long toxic one with 6,000 words of its own, and 30 clean near copies with the term
    rng, rows = np.random.default_rng(2), []
    letters = np.array(list("abcdefghij"))
    own = ["".join(letters[[int(d) for d in f"{i:04d}"]]) + "xx" for i in range(6000)]
    clean = [f"k{i}calm" for i in range(60)] + ["horridly"]
    for i in range(30):
        rows += [(" ".join([*own, f"end{i}"]), 1), (" ".join([*clean, f"end{i}"]), 0)]
    for i in range(80):
        text = [f"{c}{rng.integers(500)}word" for c in rng.choice(list("abcdef"), 40)]
        rows.append((" ".join(text + ["horridly"] * (i % 4 == 0)), int(i % 4 == 0)))
    assert toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int")) == ["horridly"]


@pytest.mark.parametrize("term, used, harmless", [("zub", "{} zub {}", "{} zubber {}"), ("바보", "{} 바보는 {}", "{} 바다 {}"),
                                                  ("笨蛋", "{} 你是笨蛋吗 {}", "{} 你是好人吗 {}")])
def test_short_words_are_learned(spark, term, used, harmless):
    # made-up texts
    rng, rows = np.random.default_rng(3), []
    for i in range(120):
        text = [f"{c}{rng.integers(500)}word" for c in rng.choice(list("abcdef"), 20)]
        rows.append(((harmless if i % 4 else used).format(" ".join(text[:10]), " ".join(text[10:])), int(i % 4 == 0)))
    terms = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert any(term in t for t in terms)
    finds = toxicity.ToxicityMeter(terms).finds([text for text, _ in rows])
    assert [bool(f) for f in finds] == [bool(toxic) for _, toxic in rows]


# --- fingerprints --------------------------------------------------------------------------------

def test_fingerprints_estimate_generalised_jaccard(spark):
    rng, texts = np.random.default_rng(3), []
    for _ in range(60):
        base = [f"t{x}" for x in rng.zipf(1.6, 200) % 90]
        texts.append((" ".join(base), " ".join(base[:rng.integers(200)] + [f"t{x}" for x in rng.zipf(1.6, 60) % 90])))
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)] + [(-1, "", None), (-2, " a A\t", "a a")],
                                 "id long, a string, b string")
    prints = fingerprints.fingerprints(rows, ["id"], ["a", "b"])
    got = {r.id: r.near for r in prints.select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = []
    for i, (a, b) in enumerate(texts):
        a, b = collections.Counter(a.split()), collections.Counter(b.split())
        errors.append(got[i] - sum((a & b).values()) / sum((a | b).values()))
    assert got[-1] == got[-2] == 1.0
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.12


def test_word_weights_are_counted_within_a_row(spark):
    """Repeated, missing and blank words and texts; rows with the same key count as one text."""
    rows = [(1, "b a B  a\ta ", "a c"), (2, None, "x"), (3, " ", None), (4, "p q", "p"), (4, "p", "r"), (None, "n", "")]
    texts = spark.createDataFrame(rows, "id long, a string, b string")
    weights = fingerprints._weights(texts, ["id"], ["a", "b"])
    names = {r.h: r.w for r in spark.createDataFrame([(w,) for w in "abcxpqrn"], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    got = {(r.id, names.get(r.term)): (r.n0, r.n1) for r in weights.collect()}
    assert got == {(1, "a"): (3, 1), (1, "b"): (2, 0), (1, "c"): (0, 1), (2, "x"): (0, 1), (3, None): (None, None),
                   (4, "p"): (2, 1), (4, "q"): (1, 0), (4, "r"): (0, 1), (None, "n"): (1, 0)}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        fingerprints.fingerprints(texts, ["id"], ["a", "b"]).explain()
    assert not re.search(r"Aggregate\(keys=\[[^]]*term", plan.getvalue())      # no task keeps the words of all its rows


def test_next_text_crosses_groups_and_wraps(spark):
    ids = [5, 6, 5000, 5001, 90000]
    rows = spark.createDataFrame([(i, None if i == 6 else f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(rows).where("not guest").collect()}
    assert got == {5: "", 6: "t5000", 5000: "t5001", 5001: "t90000", 90000: "t5"}


# --- pseudonyms ----------------------------------------------------------------------------------

def test_pseudonyms_keep_format_and_link_values():
    # all numbers and addresses here are made up for the test
    key = b"key for this test"
    text = "Jo.b7@mail.example.com 4565410125667261 10.2.33.144 +1 (988) 555-2485 1984-02-29 DE89 3704 0044 0532 0130 00"
    new, counts = pseudonyms.pseudonymise(text, key)
    shape = [re.sub(r"\d", "9", re.sub("[a-z]", "a", t)) for t in (text.lower(), new.lower())]
    assert shape[0] == shape[1] and not set(text.split()[:3]) & set(new.split())
    assert {k for k, n in counts.items() if n} == {"email", "card", "ip", "phone", "date", "iban"}
    card = new.split()[1]
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.pseudonymise("x " + text, key)[0] == "x " + new
    plain = "version 2.10.1, 4565410125667262, 300.1.1.1, 1984-02-30"
    assert pseudonyms.pseudonymise(plain, key)[0] == plain


@pytest.mark.parametrize("number", [
    "06 12 34 56 78", "06.12.34.56.78", "0612345678", "030 1234567", "030/1234567", "(030) 1234567", "030 123 45 67",
    "0171 2345678", "01712345678", "06221 54321", "020 7946 0958", "07700 900123", "612 345 678", "612 34 56 78",
    "555 123 4567", "(555) 123-4567", "555-123-4567"])
def test_national_phone_numbers(number):
    # all numbers here are made up for the test
    new, counts = pseudonyms.pseudonymise(f"Tel. {number}, 12 x", b"key for this test")
    assert counts["phone"] == 1 and number not in new
    assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"Tel. {number}, 99 x") and new.endswith(", 12 x")
    assert (new[5:].lstrip("(")[0] == "0") == (number.lstrip("(")[0] == "0")


@pytest.mark.parametrize("forms", [
    ["+1 988 555 2485", "+19885552485", "988-555-2485", "988 555 2485", "(988) 555-2485", "+1 (988) 555-2485"],
    ["+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "+33612345678", "06 12 34 56 78", "0612345678"],
    ["+49 30 1234567", "+49 (0)30 1234567", "+49301234567", "030 1234567", "030/1234567"],
    ["+61 2 9374 4000", "+61 (0)2 9374 4000", "+61293744000", "+61 2 93 74 40 00", "+61-2-9374-4000"],
    ["+353 1 234 5678", "+353 (0)1 234 5678", "+35312345678", "+353 1 2345678", "+353.1.234.5678"]])
def test_all_forms_of_a_phone_number_share_a_pseudonym(forms):
    # all numbers here are made up for the test
    def core(number: str, code: str) -> str:
        return re.sub(r"\D", "", number).removeprefix(code if number[0] == "+" else "").removeprefix("0")

    code = re.match(r"\+(\d+)[ .-]", forms[0])[1]
    new = [pseudonyms.pseudonymise(f"Tel. {number}, x", b"key for this test")[0][5:-3] for number in forms]
    assert len({core(n, code) for n in forms}) == 1 == len({core(n, code) for n in new})
    assert all(re.sub(r"\d", "9", a) == re.sub(r"\d", "9", b) and a != b for a, b in zip(forms, new))


def test_without_a_key_pseudonyms_hold_for_one_run(spark, small_dir):
    with pytest.warns(UserWarning, match="random"):
        keys = [pseudonyms.secret_key(None) for _ in range(2)]
    assert keys[0] != keys[1] and pseudonyms.secret_key("a key") == b"a key"


def test_pseudonyms_of_odd_documents(spark, docs):
    rows = docs.withColumn("replaced", F.lit("old"))
    out = {r.doc_id: r for r in pseudonyms.pseudonymise_texts(rows, b"key for this test").collect()}
    assert {i: r.text for i, r in out.items()} == {r.doc_id: r.text for r in docs.collect()}
    assert all(sum(r.replaced) == 0 for r in out.values())
    assert pseudonyms.pseudonymise_texts(empty(rows), b"key for this test").collect() == []


def test_other_numbers_are_no_phone_numbers():
    plain = "0.0612345678; 3,0612345678; 112 345 678; 155 123 4567; 00 12 34 56 78; 1 234 567; 01-02-2024; 612.345.678"
    assert pseudonyms.pseudonymise(plain, b"key for this test")[0] == plain


@pytest.mark.parametrize("size", [2, 3, 17, 1000])
def test_permutation_has_no_fixed_points(size):
    moved = [pseudonyms.permute(i, size, b"k" * 16, "t") for i in range(size)]
    assert sorted(moved) == list(range(size)) and all(i != m for i, m in enumerate(moved))


# --- mixing --------------------------------------------------------------------------------------

def plain_targets(sizes, weights, budget, repeats):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = set(), budget * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        room = left - sum(repeats * sizes[s] for s in full)
        share = {s: room * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s for s in rest if share[s] >= repeats * sizes[s]}
        if not over:
            return share | {s: repeats * sizes[s] for s in full}
        full |= over


def test_mix_reaches_targets(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(rng.integers(0, 30))) if i % 50 else None, [None, "a", "b", "c", "big"][min(i % 9, 4)])
            for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = mixing.queue_copies(docs, [3, 1, 2], 1.5).collect()
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want, taken = plain_targets(sizes, [3, 1, 2], 1.5, 2), collections.Counter()
    for c in copies:
        assert math.isclose(c.target, want[c.source])
        taken[c.source] += c.size * c.taken
    assert all(abs(taken[s] - want[s]) <= 60 for s in want) and sum(taken.values()) <= 1.5 * sum(sizes.values())
    again = mixing.queue_copies(docs.repartition(7), [3, 1, 2], 1.5).where("taken").select("id", "pass").collect()
    assert {(c.id, c["pass"]) for c in copies if c.taken} == {tuple(r) for r in again}
    assert mixing.fair_mix(docs.where("doc_id < 0"), [1], 1.0).count() == 0


# --- near copies ---------------------------------------------------------------------------------

def plain_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_copies_equal_brute_force(docs, size, percent):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r[0]: (r[1], r[2]) for r in ngram_join.similar_groups(docs, size=size, percent=percent).collect()}
    assert got == plain_groups(rows, size, percent)


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(6)
    for size in range(1, 15):
        for more in range(size * (100 - percent) // percent + 1):
            for less in range(size):
                if 100 * (size - less) < percent * (size + more) or not more + less:
                    continue
                for _ in range(2000 if size < 7 and percent >= 80 else 5):
                    grams = rng.integers(0, 1 << 64, size + more, np.uint64)
                    a, b = np.sort(grams[:size]), np.sort(grams[less:])
                    assert not set(ngram_join.set_keys(a, percent).tolist()).isdisjoint(
                        ngram_join.set_keys(b, percent).tolist()), (size, more, less)


def test_tree_misses_no_pair():
    rng = np.random.default_rng(2)
    base = rng.poisson(3, (6, 32))
    points = np.maximum(0, base[rng.integers(6, size=300)] + rng.integers(-1, 2, (300, 32)) * (rng.random((300, 32)) < .2))
    points, sizes = points.astype(np.uint16), points.sum(axis=1)
    a, b, _ = pairs_within(points, sizes, 85)
    want = {(i, j) for i in range(300) for j in range(i)
            if 185 * np.minimum(points[i], points[j]).sum() >= 85 * (sizes[i] + sizes[j])}
    assert {(max(i, j), min(i, j)) for i, j in zip(a.tolist(), b.tolist())} == want and len(a) == len(want)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


# --- search, quality, tokens ---------------------------------------------------------------------

@pytest.mark.parametrize("pivots", [7, 150, None])
def test_top_matches_equal_brute_force(spark, pivots):
    rng = np.random.default_rng(4)
    vectors = [rng.normal(size=8).round(2).tolist() for _ in range(150)] + [[0.5] * 8] * 40
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    rows = list(enumerate(vectors + odd))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = {(r[0], r[1]): (r[2], r[3]) for r in nearest.top_matches(df, F.col("vec_id") % 10 == 0, pivots=pivots).collect()}
    x, want = np.floor(256 * np.array(vectors, np.float32).astype(float)), {}
    for q in range(0, len(vectors), 10):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(len(x)) if i != q)[:5]
        want |= {(q, r): (i, -s) for r, (s, i) in enumerate(best, 1)}
    assert got == want
    assert nearest.top_matches(df.where("vec_id < 0"), F.lit(True)).count() == 0


def test_queries_are_copied_once_per_part_of_a_cell(spark, monkeypatch):
    """Large cells are cut into parts; vectors in all directions, long ones too, and ids that repeat."""
    monkeypatch.setattr(nearest, "_TILE", 16)
    rng = np.random.default_rng(5)
    for scale in (256.0, 1e5):       # the second needs double precision
        x = np.vstack([rng.normal(size=(1500, 8)), np.full((300, 8), 0.5)]).astype(np.float32).astype(float)
        ids = [i - i % 7 // 6 for i in range(len(x))]
        df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<float>").repartition(6)
        found = nearest.top_matches(df, F.col("vec_id") % 50 == 2, k=4, scale=scale, pivots=3)
        y = np.floor(scale * x)
        want = {}
        for q in {i for i in ids if i % 50 == 2}:
            own = [i for i, other in enumerate(ids) if other == q]
            want[q] = sorted(((-int(y[o] @ y[i]), ids[i]) for o in own for i in range(len(x)) if ids[i] != q))[:4]
        got = {}
        for r in found.orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert got == want


def test_search_does_not_join_blocks_with_blocks(spark):
    """A block of queries reaches each part once; joined rows would grow with the square of the blocks."""
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(4000, 16)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(20)
    plan = nearest.top_matches(df, F.col("vec_id") % 50 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_quality_shrinks_small_sites(spark):
    rows = [("big", "a", 1.0)] * 500 + [("big", "b", 0.0)] * 500 + [("small", "a", 0.0)] * 2
    evidence = spark.createDataFrame(rows, "host string, path string, p double")
    rate = {(r.host, r.path): r.rate for r in quality.site_posteriors(evidence, ["host", "path"]).collect()}
    assert rate["big", "a"] > 0.95 and rate["big", "b"] < 0.05 and 0.3 < rate["small", "a"] < 0.5


def test_quality_measures_stay_within_memory():
    texts = pa.array(["Some words, 10 % of them LOUD. " * 20 + str(i) for i in range(40_000)] + ODD_TEXTS)   # 25 MB
    tracemalloc.start()
    measures = quality.text_measures(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    alone = np.concatenate([quality.text_measures(texts.slice(i, 1)) for i in (0, 39_999, *range(40_000, len(texts)))])
    assert np.array_equal(measures[[0, *range(39_999, len(texts))]], alone)


def test_quality_of_odd_documents(spark, docs):
    good, bad = "calm plain words about many different things", "$$$ BUY NOW @@@ %%% !!! ### BUY BUY"
    more = spark.createDataFrame([(100 + i, f"{bad if i % 2 else good} {i}", None, "s1", 0) for i in range(40)], docs.schema)
    labels = spark.createDataFrame([(100 + i, 1 - i % 2) for i in range(30)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = docs.unionByName(more).withColumn("text_score", F.lit("replaced"))
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(rows, labels, ["source", "lang"]).collect()}
    assert len(scores) == rows.count() and all(0 <= x <= 1 for x in scores.values())
    assert all((scores[100 + i] >= 0.5) == (i % 2 == 0) for i in range(30, 40))
    assert quality.score_quality(empty(docs), labels, ["source", "lang"]).collect() == []


def test_tokens_equal_reference_library_and_survive_edits():
    with open(bpe.default_rank_path().removeprefix("file://"), "rb") as file:
        ranks = bpe.read_ranks(file.read())
    own = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, texts = bpe.Encoder(ranks), [t or "" for t in ODD_TEXTS] + ["I'll don't  \n\n x", "=" * 700, "<|endoftext|>"]
    ids = encoder.encode(texts)
    assert ids.to_pylist() == [own.encode_ordinary(t) for t in texts]
    assert [t.decode() for t in encoder.decode(ids).to_pylist()] == texts
    assert encoder.decode(pa.array([[ids[4][0].as_py()], None, []], pa.list_(pa.int32()))).to_pylist() == [b"one", None, b""]
    table = bpe.PrefixTable(encoder.vocabulary, b"unbelievable")
    table.append(b"ness")
    table.replace(2, 4, b"th")
    assert table.ids() == bpe.PrefixTable(encoder.vocabulary, b"unthlievableness").ids()
    assert table.ids(6) == bpe.PrefixTable(encoder.vocabulary, b"unthli").ids()


def test_pipeline_runs_and_later_stages_keep_its_columns(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    assert set(out.columns) == {"doc_id", "lang", "source", "n_chars", "token_ids"} and out.count() > 50
