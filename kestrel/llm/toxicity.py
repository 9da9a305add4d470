"""Toxicity of texts from a learned lexicon, also where its terms are misspelled or inflected.

The lexicon holds word beginnings that labelled toxic texts use far more often than others, and short
words that are matched whole. A
Levenshtein automaton runs over the lexicon's trie: each of its states is the set of trie nodes that
a word may have reached, with the edits spent so far. Words around each find tell whether the term is
quoted or reported rather than used. A logistic model weighs what was found.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.quality import fit_logistic
from kestrel.llm.shingles import mix, shingle_sets
from kestrel.sources.tables import read_table

_SIGNS = "\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"  # written without blanks
_SYLLABLES = re.compile(f"[\uac00-\ud7a3{_SIGNS}]")    # scripts in which one letter can be a word
_HAS_SIGNS = re.compile(f"[{_SIGNS}]")
_WORD = re.compile(r"\w+")
# where words are not separated, one of up to four letters may begin at each letter
_SIGN_WORD = re.compile(f"(?=([{_SIGNS}]{{1,4}}|[^\\W{_SIGNS}]+))(?:[{_SIGNS}]|[^\\W{_SIGNS}]+)")
_START = re.compile(r"[^\W\d_]{1,12}")
_WINDOW = 6             # words before and after a find that are read for its context
_LEAST_FUZZY = 5        # shorter terms are matched without edits
_KEPT_WORDS = 500_000   # words whose match a task remembers
_ROWS = 1000
_SEEN_AGAIN = 0.3       # what a toxic text counts for after one more of its terms has been picked
# words that report what someone else said
REPORTING = {"said", "says", "quote", "quoted", "quotes", "wrote", "called", "calls", "term", "word", "slur",
             "sagte", "zitat", "nannte", "dit", "citation", "mot", "dijo", "cita", "palabra"}
_QUOTES = re.compile("[\"“”„«»]")


def _words(text: str) -> list[str]:
    return (_SIGN_WORD if _HAS_SIGNS.search(text) else _WORD).findall(text)


def _placed_words(text: str) -> list[tuple[int, int, str]]:
    """Start, end and letters of each word."""
    if _HAS_SIGNS.search(text):
        return [(*m.span(1), m[1]) for m in _SIGN_WORD.finditer(text)]
    return [(*m.span(), m[0]) for m in _WORD.finditer(text)]


def _is_whole(term: str) -> bool:
    """Whether a term only matches the same word, not longer ones: it is short and of an alphabet."""
    return len(term) < 4 and not _SYLLABLES.match(term)


def _is_quoted(text: str, places: list[tuple[int, int, str]], i: int) -> bool:
    """Whether word ``i`` of a text stands in quotation marks or near a word that reports."""
    near = places[max(0, i - _WINDOW):i + _WINDOW + 1]
    before, after = text[near[0][0]:places[i][0]], text[places[i][1]:near[-1][1] + 1]
    return (len(_QUOTES.findall(before)) % 2 == 1 and bool(_QUOTES.search(after))) or any(w in REPORTING for *_, w in near)


class TermAutomaton:
    """Matches whole words against a lexicon with at most one edit; states are built when first reached."""

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._ends: dict[int, int] = {}      # last node of a term: its length
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            self._ends[node] = len(term)
        self._names: dict[frozenset, int] = {}
        self._reached: list[frozenset] = []
        self._next: list[dict[str, int]] = []
        self._start = self._name(frozenset([(0, 0)]))

    def _name(self, reached: frozenset) -> int:
        """Number of a state; -1 if no term can follow, -2 if a term has been read without edits."""
        if not reached:
            return -1
        if any(edits == 0 and node in self._ends for node, edits in reached):
            return -2
        if reached not in self._names:
            self._names[reached] = len(self._reached)
            self._reached.append(reached)
            self._next.append({})
        return self._names[reached]

    def _step(self, state: int, letter: str) -> int:
        out = set()
        for node, edits in self._reached[state]:
            for label, child in self._children[node].items():
                if label == letter:
                    out.add((child, edits))
                elif not edits:
                    out.add((child, 1))                          # another letter in its place
                if not edits and letter in self._children[child]:
                    out.add((self._children[child][letter], 1))  # the letter before is missing
            if not edits:
                out.add((node, 1))                               # one letter too many
        self._next[state][letter] = found = self._name(frozenset(out))
        return found

    def match(self, word: str) -> int | None:
        """0 if the word begins with a term, 1 if it is one edit away from a longer term, else None."""
        state = self._start
        for letter in word:
            following = self._next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if state < 0:
                return 0 if state == -2 else None
        for node, edits in self._reached[state]:
            ends = [node] if edits else self._children[node].values()
            if any(self._ends.get(end, 0) >= _LEAST_FUZZY for end in ends):
                return 1
        return None


class ToxicityMeter:
    """What a text holds of the lexicon: terms used, terms quoted and misspelled terms, as measures."""

    def __init__(self, terms: list[str]):
        self._whole = {term for term in terms if _is_whole(term)}
        self.automaton = TermAutomaton([term for term in terms if term not in self._whole])
        self._seen: set[str] = set()
        self._found: dict[str, int] = {}

    def finds(self, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        """For each text its finds: start and end in code points, edits, and whether it is quoted."""
        if len(self._seen) >= _KEPT_WORDS:
            self._seen, self._found = set(), {}
        lowered = [text.lower() for text in texts]
        words = [_words(text) for text in lowered]
        new = set().union(*words).difference(self._seen)
        self._seen |= new
        self._found.update(dict.fromkeys(new & self._whole, 0))
        self._found.update((word, edits) for word in new - self._whole if (edits := self.automaton.match(word)) is not None)
        return [[] if self._found.keys().isdisjoint(held) else self._placed(text) for text, held in zip(lowered, words)]

    def _placed(self, text: str) -> list[tuple[int, int, int, bool]]:
        places, out = _placed_words(text), []
        for i, (start, end, word) in enumerate(places):
            edits = self._found.get(word)
            if edits is not None:
                out.append((start, end, edits, _is_quoted(text, places, i)))
        return out

    def measures(self, texts: pa.Array) -> np.ndarray:
        out = []
        for i in range(0, len(texts), _ROWS):
            for finds in self.finds([text or "" for text in texts.slice(i, _ROWS).to_pylist()]):
                used = sum(1 for *_, edits, quoted in finds if not edits and not quoted)
                quoted = sum(1 for *_, edits, quoted in finds if not edits and quoted)
                fuzzy = sum(edits for *_, edits, quoted in finds if not quoted)
                out.append((used > 0, np.log1p(used), np.log1p(quoted), np.log1p(fuzzy)))
        return np.array(out, np.float64).reshape(-1, 4)


def _beginnings(text: str) -> set[str]:
    """What a text uses of words, without those it quotes or reports: their first 4 to 12 letters.

    Shorter words are taken whole; in scripts of syllables or signs, beginnings have 1 to 12 letters.
    """
    text = text.lower()
    words = set(_words(text))
    if _QUOTES.search(text) or not REPORTING.isdisjoint(words):
        places = _placed_words(text)
        words = {word for i, (*_, word) in enumerate(places) if not _is_quoted(text, places, i)}
    short = {word for word in words if len(word) < 4 and word.isalpha()}
    starts = {m[0] for word in words - short if (m := _START.match(word))}
    found = short | {start[:n] for start in starts for n in range(4, len(start) + 1)}
    if not text.isascii():
        found |= {word[:n] for word in short | starts if _SYLLABLES.match(word) for n in range(1, min(4, len(word)))}
    return found


def _sketches(texts: pa.Array) -> pa.Array:
    """The least of each text's three-word shingles in each of 48 orders; similar texts agree in many."""
    orders = mix(np.arange(1, 49, dtype=np.uint64))[:, None]
    return pa.array([mix(grams ^ orders).min(axis=1).tobytes() if len(grams) else None
                     for grams in shingle_sets(texts, 3)], pa.binary())


def copy_shares(sketches: list[bytes | None], labels: list[int]) -> np.ndarray:
    """What each text counts for, so that near copies with the same label count as one text together.

    Texts are near copies if their sketches agree in at least 60 %, or if near copies link them.
    """
    known = np.array([i for i, x in enumerate(sketches) if x is not None], np.int64)
    values = np.frombuffer(b"".join(sketches[i] for i in known), np.uint64).reshape(-1, 48)
    label, root = np.array(labels, np.uint64)[known], list(range(len(sketches)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for at in range(0, 48, 4):
        keys = mix(mix(values[:, at:at + 4] + np.arange(4, dtype=np.uint64)).sum(axis=1, dtype=np.uint64) + label)
        order = np.argsort(keys, kind="stable")
        a, b = order[:-1], order[1:]
        a, b = a[keys[a] == keys[b]], b[keys[a] == keys[b]]
        near = (values[a] == values[b]).mean(axis=1) >= 0.6
        for x, y in zip(known[a[near]].tolist(), known[b[near]].tolist()):
            root[top(x)] = top(y)
    groups = np.array([top(i) for i in range(len(root))], np.int64)
    return 1 / np.bincount(groups, minlength=len(root))[groups]


def _use_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (text, toxic, share): how many toxic and how many clean texts use each beginning."""
    for batch in batches:
        counts: dict[str, list[float]] = {}
        for text, toxic, share in zip(*(batch[name].to_pylist() for name in ("text", "toxic", "share"))):
            for term in _beginnings(text or ""):
                counts.setdefault(term, [0.0, 0.0])[1 - toxic] += share
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array([c[0] for c in counts.values()], pa.float64()),
                               pa.array([c[1] for c in counts.values()], pa.float64())], ["term", "bad", "clean"])


def _overlap(a: str, b: str) -> bool:
    """Whether one of two different terms begins with the other and can match the same word."""
    a, b = sorted((a, b), key=len)
    return b.startswith(a) and not _is_whole(a)


def learn_terms(sample: DataFrame, least_gain: float = 2.0, least_ratio: float = 5.0) -> list[str]:
    """Word beginnings, and whole short words, that toxic texts use far more often than others.

    ``sample`` has columns text and toxic; equal texts count once, and so do near copies together. Uses
    that are quoted or reported do not count. A candidate's share of the toxic texts is at least ``least_ratio`` times its share of
    the clean ones. Terms are picked one by one, each time the one that gains most: the toxic texts
    that use it, less the clean ones. A toxic text counts less with every term picked that it already
    holds, so words that merely come along with its terms are passed over. It ends when a term gains
    less than ``least_gain`` texts. All candidates, and their places in the toxic texts, reach the
    driver, so the sample should be bounded.
    """
    texts = sample.groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    texts = (texts.withColumn("id", F.xxhash64("text"))
             .repartition(sample.sparkSession.sparkContext.defaultParallelism, "id").cache())
    rows = texts.select("id", "toxic", F.arrow_udf(_sketches, "binary")("text").alias("sketch")).orderBy("id").collect()
    shares = copy_shares([row["sketch"] for row in rows], [row["toxic"] for row in rows])
    toxic = np.array([row["toxic"] for row in rows], bool)
    odds = (shares[~toxic].sum() + 1) / (shares[toxic].sum() + 1)
    share_of = {row["id"]: share for row, share in zip(rows, shares.tolist()) if share < 1}

    @F.arrow_udf("double")
    def share(ids: pa.Array) -> pa.Array:
        return pa.array([share_of.get(i, 1.0) for i in ids.to_pylist()], pa.float64())

    shared = texts.withColumn("share", share(F.col("id")))
    found = (shared.mapInArrow(_use_counts, "term string, bad double, clean double").groupBy("term")
             .agg(F.round(F.sum("bad"), 6).alias("bad"), F.round(F.sum("clean"), 6).alias("clean"))
             .where((F.col("bad") >= least_gain)
                    & ((F.col("bad") + 0.1) * float(odds) >= least_ratio * (F.col("clean") + 0.1))).collect())
    counts = {row["term"]: (row["bad"], row["clean"]) for row in found}
    # of beginnings that the same texts use, the longest says most
    alike = {term[:-1] for term in counts if not _is_whole(term[:-1]) and counts.get(term[:-1]) == counts[term]}
    terms = sorted(counts.keys() - alike)
    if not terms:
        texts.unpersist()
        return []

    @F.arrow_udf("array<int>")
    def held(column: pa.Array) -> pa.Array:
        numbers = {term: i for i, term in enumerate(terms)}
        return pa.array([[numbers[t] for t in _beginnings(text or "") if t in numbers] for text in column.to_pylist()],
                        pa.list_(pa.int32()))

    uses = shared.where("toxic = 1").select("share", held(F.col("text")).alias("held")).toArrow()
    texts.unpersist()
    places, weights = uses["held"].combine_chunks(), uses["share"].to_numpy().copy()
    numbers, rows = places.flatten().to_numpy(), pc.list_parent_indices(places).to_numpy()
    order = np.argsort(numbers, kind="stable")
    texts_of = np.split(rows[order], np.cumsum(np.bincount(numbers, minlength=len(terms)))[:-1])
    # gains only fall, so the last known one is a bound
    queue = [(-np.inf, -len(term), term, i) for i, term in enumerate(terms)]
    picked: set[str] = set()
    while queue:
        _, size, term, i = heapq.heappop(queue)
        gain = weights[texts_of[i]].sum() - counts[term][1]
        if gain < least_gain - 1e-6 or any(_overlap(term, t) for t in picked):
            continue
        if queue and (-gain, size, term) > queue[0][:3]:
            heapq.heappush(queue, (-gain, size, term, i))
            continue
        weights[texts_of[i]] *= _SEEN_AGAIN
        picked.add(term)
    return sorted(picked)


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """Adds ``score``, from 0 (harmless) to 1 (toxic), to every row of ``docs``.

    ``labelled`` has columns doc_id, text and toxic (0 or 1; others are ignored). Terms and weights
    are learned from at most ``sample_rows`` of its rows, chosen by a hash of the id. Null and empty
    texts score like texts without finds. Without labelled texts every score is 0. A column named
    ``score`` is replaced.
    """
    sample = (labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", "text", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).cache())
    terms = learn_terms(sample)

    @F.arrow_udf("array<double>")
    def measures(texts: pa.Array) -> pa.Array:
        return pa.array(list(ToxicityMeter(terms).measures(texts)), pa.list_(pa.float64()))

    rows = sample.select(measures(F.col("text")), "toxic").collect()
    sample.unpersist()
    if not rows:
        return docs.withColumn("score", F.lit(0.0))
    weights = fit_logistic(np.array([r[0] for r in rows]).reshape(-1, 4), np.array([float(r[1]) for r in rows]))
    meters: list[ToxicityMeter] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not meters:
            meters.append(ToxicityMeter(terms))
        return pa.array(1 / (1 + np.exp(-np.clip(meters[0].measures(texts) @ weights[:-1] + weights[-1], -30, 30))))

    return docs.withColumn("score", score(F.col(text_col)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str, sample_rows: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from at most ``sample_rows`` labels of four fifths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # the labels are chosen before they meet their texts, so only the sample's texts move
    labels = (read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).where(F.col("toxic").isin(0, 1))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    scored = score_toxicity(docs, docs.join(F.broadcast(labels), "doc_id"), sample_rows=sample_rows)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
