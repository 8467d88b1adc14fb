"""Secrets in texts, with a random forest to sort out false findings.

Any long run of characters that keys are made of is a candidate.  What tells a
key from a checksum, a number or a placeholder is learned from findings that
people have judged: how long it is, how its characters follow each other, how
much of it known words cover, the path of the document and the words around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.shipping import ship_by_value
from linkgraph.llm.workers import small_batches

ship_by_value(__name__)

CANDIDATE = r"[A-Za-z0-9+/_=\-]{16,}"
#: Judged findings used for training, at most.
EXAMPLES = 20_000
#: Words looked at on either side, and buckets that words and paths are hashed to.
NEIGHBOURS, BUCKETS = 2, 64
MEASURES = 7  # numbers that describe a candidate
SURROUNDINGS = re.compile(r"[^\W_]+|[=:]")
FINDING = "doc_id long, begin long, candidate string, around array<string>, path string"
FINDING_TYPE = pa.schema([("doc_id", pa.int64()), ("begin", pa.int64()), ("candidate", pa.string()), ("around", pa.list_(pa.string())), ("path", pa.string())])


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Every candidate with a digit: (doc_id, begin, candidate, around, path).

    `begin` counts characters; `around` holds the words next to the candidate,
    marked with their side.  Null texts have none.
    """
    small_batches(docs.sparkSession)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(CANDIDATE)
        for batch in batches:
            rows = []
            for doc_id, text, where in zip(*(c.to_pylist() for c in batch.columns)):
                for m in pattern.finditer(text):
                    if any(c.isdigit() for c in m[0]):
                        before = SURROUNDINGS.findall(text[max(0, m.start() - 40):m.start()].lower())[-NEIGHBOURS:]
                        after = SURROUNDINGS.findall(text[m.end():m.end() + 40].lower())[:NEIGHBOURS]
                        rows.append((doc_id, m.start(), m[0], ["before " + w for w in before] + ["after " + w for w in after], where or ""))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, FINDING_TYPE.types)], FINDING_TYPE)

    return docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", "text", F.col(path).cast("string")).mapInArrow(find, FINDING)


class CandidateMeasures:
    """What candidates look like, against the ordinary words seen around judged findings."""

    def __init__(self, surroundings: list[list[str]]):
        words = Counter(w.split(" ", 1)[1] for around in surroundings for w in around)
        self.dictionary = {w for w in words if len(w) >= 3}
        pairs = Counter(p for w in words for p in zip(w, w[1:]))
        first = Counter(a for a, _ in pairs.elements())
        self.follows = {p: np.log((n + 0.5) / (first[p[0]] + 20)) for p, n in pairs.items()}
        self.rare = float(np.log(0.5 / 20))

    def numbers(self, candidate: str) -> list[float]:
        text, n = candidate.lower(), len(candidate)
        kind = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in candidate]
        covered, i = 0, 0
        while i < n:  # longest known word at each place
            size = next((k for k in range(min(12, n - i), 2, -1) if text[i:i + k] in self.dictionary), 0)
            covered, i = covered + size, i + max(1, size)
        return [
            float(n),
            sum(a != b for a, b in zip(kind, kind[1:])) / n,
            float(np.mean([self.follows.get(p, self.rare) for p in zip(text, text[1:])])),
            covered / n,
            kind.count("d") / n,
            kind.count("u") / n,
            len(set(text)) / min(n, 36),
        ]


def _measure(findings: DataFrame, measures) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [measures.value.numbers(c or "0") for c in batch.column("candidate").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(numbers, pa.list_(pa.float64()))], [*batch.schema.names, "numbers"])

    from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
    from pyspark.ml.functions import array_to_vector

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in findings.schema) + ", numbers array<double>"
    words = F.concat("around", F.array(F.concat(F.lit("path "), F.coalesce("path", F.lit("")))))
    rows = findings.mapInArrow(add, schema).withColumn("context", words).withColumn("shape", array_to_vector("numbers"))
    rows = VectorSizeHint(inputCol="shape", size=MEASURES, handleInvalid="optimistic").transform(rows)
    hashed = HashingTF(inputCol="context", outputCol="words", numFeatures=BUCKETS).transform(rows)
    return VectorAssembler(inputCols=["shape", "words"], outputCol="features").transform(hashed)


def scan_secrets(docs: DataFrame, judged: DataFrame, path: str = "source", trees: int = 30) -> DataFrame:
    """Candidates of all documents with the forest's verdict.

    `judged` holds findings as `find_candidates` gives them with `is_secret` (0 or
    1); at most 20,000 of them are used, picked by hash.  Returns (doc_id, begin,
    length, candidate, probability, is_secret).  With judged findings of one kind
    only, or none, nothing can be told apart and every candidate is reported.
    """
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import vector_to_array

    spark = docs.sparkSession
    columns = ["doc_id", "begin", "candidate", "around", "path"]
    rows = (
        judged.where("candidate is not null and is_secret in (0, 1)").select(*columns, F.col("is_secret").cast("int"))
        .orderBy(F.xxhash64("candidate", "begin"), "doc_id").limit(EXAMPLES).collect()
    )
    found = find_candidates(docs, path)
    result = lambda p: ("doc_id", "begin", F.length("candidate").cast("long").alias("length"), "candidate", p.alias("probability"), (p >= 0.5).alias("is_secret"))
    if len({r.is_secret for r in rows}) < 2:
        return found.select(*result(F.lit(1.0)))
    measures = spark.sparkContext.broadcast(CandidateMeasures([r.around or [] for r in rows]))
    training = _measure(spark.createDataFrame(rows, f"{FINDING}, is_secret int").withColumn("around", F.coalesce("around", F.array())), measures)
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=trees, maxDepth=8, seed=1).fit(training)
    return forest.transform(_measure(found, measures)).select(*result(vector_to_array("probability")[1]))
