"""Text quality by a sparse ensemble of rules.

Small decision trees are grown on plain statistics of labelled texts.  Every
path from a root becomes a rule, a conjunction of limits on statistics, and a
lasso logistic regression keeps the few rules that matter (Friedman and
Popescu, "Predictive learning via rule ensembles", 2008).  The kept rules are
compiled into one Spark expression, so scoring needs neither Python nor the
model library.

Cases: null and empty texts get a score like any other, from statistics of
zero.  Labels other than 0 and 1 and rows without a label teach nothing.
Where only one label is known, its value is every text's score; with none it
is 0.5.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows used for learning; more are drawn down by a hash of their id.
MAX_ROWS = 20_000
TREES, DEPTH = 12, 3
#: Strength of the lasso penalty.
PENALTY = 0.002

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a text, all of them numbers of at least 0."""
    text = F.coalesce(text, F.lit(""))
    chars = F.char_length(text)
    words = F.regexp_count(text, F.lit(r"\S++"))

    def left_out(pattern: str) -> Column:
        return chars - F.char_length(F.regexp_replace(text, pattern, ""))

    repeats = F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))"))
    return {
        "n_words": words.cast("double"),
        "word_length": chars / F.greatest(words, F.lit(1)),
        "upper_share": left_out(r"\p{Lu}++") / F.greatest(chars, F.lit(1)),
        "symbol_share": left_out(r"[^\p{L}\p{N}\s]++") / F.greatest(chars, F.lit(1)),
        "digit_share": left_out(r"\p{N}++") / F.greatest(chars, F.lit(1)),
        "repeat_share": repeats / F.greatest(words, F.lit(1)),
    }


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """All paths of the trees in a forest's printed form, without repeats."""
    path: list[tuple[str, str, float]] = []
    rules: dict[Rule, None] = {}
    for line in description.splitlines():
        if m := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1]) - 4
            path[depth:] = [(names[int(m[2])], m[3], float(m[4]))]
            rules[tuple(path)] = None
    return list(rules)


def holds(rule: Rule, statistics: Column | None = None) -> Column:
    """1 where all limits of a rule hold, else 0; the statistics are columns or fields of a struct."""
    out = F.lit(True)
    for name, sign, limit in rule:
        value = F.col(name) if statistics is None else statistics[name]
        out = out & (value <= limit if sign == "<=" else value > limit)
    return out.cast("double")


@dataclass
class RuleEnsemble:
    """Weighted rules; ``base`` is the log-odds where none holds."""

    base: float
    weights: list[tuple[Rule, float]]

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Add ``score_col``, 0 to 1, to every document; a column of that name is replaced."""
        kept = docs.drop(score_col)
        statistics = F.struct(*[v.alias(k) for k, v in text_statistics(F.col(text_col)).items()])

        def score(own: Column) -> Column:
            odds = F.lit(self.base)
            for rule, weight in self.weights:
                odds = odds + weight * holds(rule, own)
            return 1 / (1 + F.exp(-odds))

        # Bound to a lambda's variable, the statistics are worked out once for all rules, in a filter too.
        return kept.withColumn(score_col, F.transform(F.array(statistics), score)[0])


def learn_rules(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = MAX_ROWS) -> RuleEnsemble:
    """Fit the rules on at most ``max_rows`` labelled documents, drawn by a hash of ``doc_id``."""
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    statistics = text_statistics(F.col("text"))
    names = list(statistics)
    # The sample's size is fixed, so it can go to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", *[v.alias(k) for k, v in statistics.items()])
    rows = docs.sparkSession.createDataFrame(rows.toPandas(), "label double, " + ", ".join(f"{n} double" for n in names)).coalesce(4).persist()
    means = rows.agg(F.avg("label")).first()[0]
    if means is None or means in (0.0, 1.0):
        rows.unpersist()
        return RuleEnsemble({None: 0.0, 0.0: -20.0, 1.0: 20.0}[means], [])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, minInstancesPerNode=5, seed=5, featureSubsetStrategy="0.7")
    model = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = tree_rules(model.toDebugString, names)
    if not rules:
        rows.unpersist()
        rules = [((names[0], ">", 0.0),)]
    columns = [f"r{i}" for i in range(len(rules))]
    table = rows.select("label", *[holds(r).alias(c) for r, c in zip(rules, columns)])
    table = VectorAssembler(inputCols=columns, outputCol="features").transform(table).select("label", "features")
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False).fit(table)
    rows.unpersist()
    return RuleEnsemble(float(fitted.intercept), [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w])
