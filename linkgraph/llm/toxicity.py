"""Toxicity by the nearest labelled examples.

Texts are compared by TF-IDF cosine over all words that labelled examples have.
Terms that set toxic examples apart, whole words and word beginnings, so that
inflected forms meet, weigh more.  Every text is compared with every example:
common terms by a matrix product, the others through an inverted index, so the
result is the exact nearest neighbours.  They vote by similarity, a copy above all
others, and the votes are weighted back to the label's real share and drawn towards
it, which makes scores comparable; the examples that voted are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.workers import small_batches

ship_by_value(__name__)

WORD = re.compile(r"[^\W_]+")
STEMS = range(3, 8)  # letters of a word's beginning
#: How much more a telling term weighs.
TELLING = 16.0
#: Terms that more than this share of the examples have are kept as a matrix.
COMMON = 1 / 16
#: A term must be this much commoner in toxic examples, in this many texts,
#: and the difference must be beyond chance among all the terms tried (log-likelihood ratio).
MIN_RATIO, MIN_SUPPORT, MIN_EVIDENCE = 5.0, 5, 25.0
#: Examples taken of either label.
EXAMPLES = 3000


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _terms(word: str) -> tuple[str, ...]:
    return (word, *(word[:n] + "-" for n in STEMS if n < len(word)))


def _evidence(a: int, b: int, n: int, m: int) -> float:
    """Log-likelihood ratio of a term found in a of n texts and b of m others."""
    both = (a + b) / (n + m)
    part = lambda k, size: (k * np.log(k / size / both) if k else 0) + ((size - k) * np.log((1 - k / size) / (1 - both)) if k < size else 0)
    return 2 * (part(a, n) + part(b, m)) if both < 1 else 0.0


def _without_copies(texts: list[str]) -> list[str]:
    """The texts without near copies of earlier ones, so that copies don't make their words telling.

    Two texts are copies if one of four min-hashes of their word triples agrees.
    """
    kept, seen = [], set()
    for text in texts:
        words = _words(text)
        triples = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))]
        own = {int((np.array(triples, np.uint64) * np.uint64(2 * k * 0x9E3779B97F4A7C1 + 1)).min()) for k in range(1, 5)}
        if not own & seen:
            kept.append(text)
        seen |= own
    return kept


def telling_terms(toxic: list[str], clean: list[str]) -> dict[str, int]:
    """Terms that set toxic texts apart, numbered."""
    toxic, clean = _without_copies(toxic), _without_copies(clean)
    found_in = lambda texts, wanted: Counter(
        t for text in texts for t in {t for w in set(_words(text)) for t in _terms(w)} if wanted is None or t in wanted
    )
    first = found_in(toxic, None)
    supported = {t for t, n in first.items() if n >= MIN_SUPPORT}
    inside = first, found_in(clean, supported)
    n, m = len(toxic), len(clean)
    chosen = [
        t for t in supported
        if (inside[0][t] + 0.5) / (n + 1) >= MIN_RATIO * (inside[1][t] + 0.5) / (m + 1)
        and _evidence(inside[0][t], inside[1][t], n, m) >= MIN_EVIDENCE
    ]
    return {t: i for i, t in enumerate(sorted(chosen))}


class NearestExamples:
    """Exact TF-IDF cosine search over all labelled examples."""

    def __init__(self, examples: list[tuple[int, str, int]], toxic_share: float, neighbours: int = 15):
        split = [[t for _, t, y in examples if y == label] for label in (1, 0)]
        telling, self.neighbours = telling_terms(*split), neighbours
        self.heads = {t[:STEMS[0]].rstrip("-") for t in telling}
        self.terms = telling | {w: i for i, w in enumerate(sorted({w for _, t, _ in examples for w in _words(t)} - telling.keys()), len(telling))}
        weight = {1: toxic_share / max(1, len(split[0])), 0: (1 - toxic_share) / max(1, len(split[1]))}
        counts = [self.counts(text) for _, text, _ in examples]
        share = np.zeros(len(self.terms))
        for (_, _, y), found in zip(examples, counts):
            share[list(found)] += weight[y]
        self.idf = 1 - np.log(np.maximum(share, 1e-9))
        self.idf[:len(telling)] *= TELLING
        self.prior = toxic_share
        self.ids = [doc_id for doc_id, _, _ in examples]
        self.toxic = np.array([y for _, _, y in examples], bool)
        self.votes = np.array([weight[y] for _, _, y in examples])
        self.votes /= self.votes.mean()
        vectors = [self.vector(c) for c in counts]
        term = np.concatenate([t for t, _ in vectors])
        example = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        value = np.concatenate([w for _, w in vectors])
        size = np.bincount(term, minlength=len(self.terms))
        common = np.flatnonzero(size > COMMON * len(examples))
        self.row = np.full(len(self.terms), -1)
        self.row[common] = np.arange(len(common))
        self.matrix = np.zeros((len(common), len(examples)), np.float32)
        inside = self.row[term] >= 0
        self.matrix[self.row[term[inside]], example[inside]] = value[inside]
        order = np.flatnonzero(~inside)
        order = order[np.argsort(term[order], kind="stable")]
        self.example, self.value = example[order], value[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))

    def counts(self, text: str | None) -> Counter:
        """How often the text has each known term, by number."""
        found, get, size = Counter(), self.terms.get, STEMS[0]
        for w, n in Counter(_words(text)).items():
            for t in _terms(w) if w[:size] in self.heads else (w,):
                if (i := get(t)) is not None:
                    found[i] += n
        return found

    def vector(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        terms = np.fromiter(counts, int, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
        return terms, weights / max(np.sqrt((weights**2).sum()), 1e-9)

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine of every vector with every example."""
        dense = np.zeros((len(vectors), len(self.matrix)), np.float32)
        for own, (terms, weights) in zip(dense, vectors):
            common = self.row[terms] >= 0
            own[self.row[terms[common]]] = weights[common]
        result = dense @ self.matrix
        for own, (terms, weights) in zip(result, vectors):
            begin, size = self.first[terms], self.first[terms + 1] - self.first[terms]
            at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
            own += np.bincount(self.example[at], self.value[at] * np.repeat(weights, size), len(self.ids))
        return result

    def best(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples most alike and their cosines, best first; ties in order of the examples."""
        k = min(self.neighbours, len(cosines))
        near = np.flatnonzero(cosines >= max(np.partition(cosines, -k)[-k], 1e-9))
        ids = near[np.argsort(-cosines[near], kind="stable")][:k]
        return ids, cosines[ids]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.best(self.cosines([(terms, weights)])[0])

    def scores(self, texts: list[str | None]) -> list[tuple[float, list[int]]]:
        """How likely each text is toxic, and the examples that say so."""
        found = []
        for cosines in self.cosines([self.vector(self.counts(t)) for t in texts]):
            ids, cosine = self.best(cosines)
            votes = cosine.astype(float)**2 / np.maximum(1 - cosine, 1e-3) * self.votes[ids]
            score = (votes[self.toxic[ids]].sum() + 0.1 * self.prior) / (votes.sum() + 0.1)
            found.append((float(score), [self.ids[i] for i in ids[:3]]))
        return found


def labelled_examples(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> tuple[list, float]:
    """At most `examples` rows of either label (doc_id, text, toxic), and the share of toxic labels.

    The rows are picked by a hash of their id, so they don't follow the table's order.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    picked = None
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
        picked = some if picked is None else picked.union(some)
    # at most 2 * examples ids, so the join broadcasts them and reads the documents in place
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").collect()
    return sorted((r.doc_id, r.text or "", r.toxic) for r in rows), counts.get(1, 0) / max(1, sum(counts.values()))


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Score every document by its nearest labelled examples.

    Returns (doc_id, score, evidence): the likelihood of label 1, from 0 to 1, and
    the doc_ids of up to three nearest examples.  Only texts are compared.  Texts
    without a word of any example, empty and null ones among them, score as the
    share of toxic labels.  Without labels every score is 0.5.
    """
    spark = docs.sparkSession
    rows, share = labelled_examples(docs, labels, examples)
    model = spark.sparkContext.broadcast(NearestExamples(rows, share) if rows else None)
    small_batches(spark)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = model.value.scores(texts) if model.value else [(0.5, [])] * len(texts)
            scores, evidence = zip(*found) if found else ((), ())
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                                  ["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, evidence array<long>")
