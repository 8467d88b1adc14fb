"""Document quality from its text, its site and the section of the site it is in.

A logistic classifier gives each text's own evidence.  Sites, and sections within
them, get posterior quality rates by hierarchical empirical Bayes: the rate of a
section is drawn towards its site's, and a site's towards the corpus's, the more
the fewer documents there are; how strongly is estimated from how much the rates
differ.  A document's score is its own evidence on the odds of its section.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import materialize

#: Labelled documents the classifier is fitted on, at most.
EXAMPLES = 20_000


def text_features() -> Column:
    """Numbers that tell running text from junk, as an array; null and empty texts give an ordinary row."""
    text = F.coalesce("text", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.array_remove(F.split(text, r"\s+"), "")
    count = F.greatest(F.size(words), F.lit(1))
    lines = F.split(text, "\n")
    share = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / size
    return F.array(
        F.log1p(F.size(words)),
        share(r"[#*$%&|<>!=_~^]+"),
        share(r"\p{Lu}+"),
        share(r"\d+"),
        share(r"[.?,;:]+"),
        F.size(F.array_distinct(words)) / F.pow(count, F.lit(0.8)),
        F.least(size / count, F.lit(40.0)),
        F.size(F.array_distinct(lines)) / F.size(lines),
    ).cast("array<double>")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression by Newton's method."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([np.clip((x - mean) / spread, -8, 8), np.ones(len(x))])
    w = np.zeros(z.shape[1])
    penalty = np.diag([*([ridge * len(x) / 100] * x.shape[1]), 1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w[:-1] / spread, float(w[-1] - (w[:-1] * mean / spread).sum())


def _pull(groups: DataFrame) -> float:
    """How many documents the `prior` of a group (n documents, of them `good`) weighs as much as.

    That is the variance within groups over the variance between them, by the
    method of moments.
    """
    rate = F.col("good") / F.col("n")
    seen = groups.agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"),
        F.sum(F.col("n") * F.pow(rate - F.col("prior"), F.lit(2))).alias("between"),
        F.sum(F.col("good") * (1 - rate)).alias("within"),
    ).first()
    if not seen.n:
        return 1.0
    within = max(seen.within / seen.n, 1e-6)
    between = max((seen.between - seen.groups * within) / seen.n, 1e-6)
    return min(max(within / between, 1.0), 1e6)


def _rate(good: Column, n: Column, prior: Column, pull: float) -> Column:
    """The posterior quality rate of a group, drawn towards its prior."""
    return (good + pull * prior) / (n + pull)


def classify_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", examples: int = EXAMPLES) -> DataFrame:
    """Quality of every document.

    Returns (doc_id, evidence, site_rate, section_rate, score, kept); the rates are
    those of the other documents there.  Repeated rows count as often as they come.  `site` and
    `section` name columns of `docs`; nulls in them form a site or section of
    their own.  `labels` has doc_id and quality (0 or 1); at most `examples` of
    its rows are used.  With labels of one kind only, every document is kept.
    """
    picked = labels.where("doc_id is not null and quality in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "quality")), "doc_id").select(text_features().alias("x"), "quality").collect()
    x, y = np.array([r.x for r in rows]), np.array([r.quality for r in rows], float)
    weights, start = fit_logistic(x, y) if len(set(y.tolist())) == 2 else (np.zeros(8), 3.0)
    evidence = F.aggregate(
        F.zip_with(text_features(), F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(start), lambda s, v: s + v
    )
    bounded = F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "evidence"))
    judged = materialize(
        docs.select("doc_id", F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                    F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"), evidence.alias("evidence"))
        .withColumn("evidence", bounded).withColumn("p", 1 / (1 + F.exp(-F.col("evidence"))))
    )
    overall = min(max(judged.agg(F.avg("p")).first()[0] or 0.5, 1e-6), 1 - 1e-6)
    total = lambda name: (F.count("*").alias(f"{name}_n"), F.sum("p").alias(f"{name}_good"))
    group = lambda name, prior: (F.col(f"{name}_n").alias("n"), F.col(f"{name}_good").alias("good"), prior.alias("prior"))
    sites = judged.groupBy("site").agg(*total("site"))
    site_pull = _pull(sites.select(*group("site", F.lit(overall))))
    sections = judged.groupBy("site", "section").agg(*total("section")).join(sites, "site")
    section_pull = _pull(sections.select(*group("section", _rate(F.col("site_good"), F.col("site_n"), F.lit(overall), site_pull))))
    # the document itself is left out of both rates, so that its own evidence counts once
    others = lambda name, prior, pull: _rate(F.col(f"{name}_good") - F.col("p"), F.col(f"{name}_n") - 1, prior, pull)
    rated = (
        judged.join(sections, ["site", "section"])
        .withColumn("site_rate", others("site", F.lit(overall), site_pull))
        .withColumn("section_rate", others("section", F.col("site_rate"), section_pull))
    )
    odds = lambda p: F.log(p / (1 - p))
    rate = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), "section_rate"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + odds(rate) - odds(F.lit(overall)))))
    return rated.select(
        "doc_id", "evidence", "site_rate", "section_rate", score.alias("score"), (score >= 0.5).alias("kept")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """`docs` without the documents that `classify_quality` rejects; rows with a null doc_id stay."""
    rejected = classify_quality(docs, labels, site, section).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
