"""Model evaluation, matching and weighted quantiles against brute force; the pipeline classifier."""
import math
import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from sealframe.operators.classifier import BoostedTreeClassifier
from sealframe.operators.evaluation import evaluate
from sealframe.operators.matching import nearest


def evaluated(rows):
    """rows, positives, auc, logloss and error of (label, margin) pairs, pair by pair."""
    good, bad = [m for y, m in rows if y == 1], [m for y, m in rows if y != 1]
    won = sum((a > b) + (a == b) / 2 for a in good for b in bad)
    p = [(y == 1, 1 / (1 + math.exp(-m))) for y, m in rows]
    loss = sum(-math.log(q if y else 1 - q) for y, q in p) / len(p)
    return len(rows), len(good), won / len(good) / len(bad) if good and bad else None, loss, sum((q > 0.5) != y for y, q in p) / len(p)


def test_evaluation_equals_counting_all_pairs(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["a", "b", "", None]), float(pick.random() < 0.4), pick.randrange(-12, 12) / 4) for _ in range(400)]
    rows += [("only", 0.0, 0.0), ("only", 0.0, -1.5), ("a", 1.0, None)]
    df = spark.createDataFrame(rows, "owner string, label float, margin float")
    got = {r.owner: tuple(r)[1:] for r in evaluate(df, "owner").collect()}
    rows = rows[:-1]  # the row without a margin does not count
    want = {o: evaluated([r[1:] for r in rows if r[0] == o]) for o in ("a", "b", "", "only")} | {None: evaluated([r[1:] for r in rows])}
    assert got.keys() == want.keys() and got["only"][2] is None
    for owner, values in want.items():
        pairs = zip(got[owner], values)
        assert all(a == b if b is None else a == pytest.approx(b, rel=1e-6) for a, b in pairs)
    assert evaluate(df.limit(0), "owner").count() == 0


def test_nearest_equals_trying_every_row(spark):
    pick = random.Random(4)

    def people(count, start):
        return [(start + n, pick.choice([30, 31, 32, None]), pick.choice([None, math.nan] + [pick.randrange(0, 200) / 8] * 9)) for n in range(count)]

    rows, others = people(150, 0), [p for p in people(60, 1000) if p[1] != 32] + [(None, 30, 7.0), (2000, 30, 7.0), (2000, 30, 7.0)]
    schema = "id bigint, age int, bmi double"
    got = nearest(spark.createDataFrame(rows + rows[:2], schema), spark.createDataFrame(others, schema), "age", "bmi", "id")
    got = sorted((r.id, r.match and (r.match.id, r.match.bmi)) for r in got.collect())

    def best(row):
        _, age, bmi = row
        near = [(abs(bmi - b), i is None, i or 0, b) for i, a, b in others if a == age and b is not None and b == b] if bmi is not None and age else []
        found = min(near, default=None)
        return found and found[0] == found[0] and (None if found[1] else found[2], found[3]) or None

    assert got == sorted((r[0], best(r)) for r in rows + rows[:2])


def test_classifier_in_pipelines_and_cross_validation(spark, tmp_path):
    pick = random.Random(8)
    rows = [(a := pick.random(), b := pick.random(), float((a > 0.5) != (b > 0.3)), "kept") for _ in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, label double, p string")
    trees = BoostedTreeClassifier(rounds=1)
    stages = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), trees])
    model = stages.fit(df)
    scored = model.transform(df)
    assert scored.columns == ["a", "b", "label", "p", "features", "probability", "prediction"]
    assert scored.where("prediction = label").count() > 380
    model.save(str(tmp_path / "model"))
    again = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert again.select("probability").collect() == scored.select("probability").collect()
    stages.save(str(tmp_path / "stages"))
    assert Pipeline.load(str(tmp_path / "stages")).getStages()[1].getOrDefault("rounds") == 1
    grid = ParamGridBuilder().addGrid(trees.maxDepth, [1, 3]).build()
    chosen = CrossValidator(estimator=stages, estimatorParamMaps=grid, numFolds=2, seed=1,
                            evaluator=MulticlassClassificationEvaluator(metricName="logLoss")).fit(df)
    assert chosen.avgMetrics[1] < chosen.avgMetrics[0]  # one split cannot tell the two labels apart
