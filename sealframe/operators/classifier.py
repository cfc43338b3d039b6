"""Boosted trees as stages of Spark's machine-learning pipelines.

The estimator takes a column of sparse features (index to value) or of ML vectors, so it works behind a
``VectorAssembler``, and its probabilities are vectors, so Spark's evaluators and ``CrossValidator`` read them.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealframe.operators.scoring import TreeModel, model_from_rows, with_margin
from sealframe.operators.training import NODE_SCHEMA, BoostParams, fit


def sparse_features(df: DataFrame, name: str) -> Column:
    """The column ``name`` as a map of index to value; of an ML vector, NaN entries are absent and zeros are there."""
    if not isinstance(df.schema[name].dataType, VectorUDT):
        return F.col(name)
    values = vector_to_array(F.col(name), "float32")
    entries = F.map_from_entries(F.transform(values, lambda value, at: F.struct(at, value)))
    return F.map_filter(entries, lambda at, value: ~F.isnan(value))


class _Columns(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    """The columns that estimator and model share."""


class BoostedTreeClassifier(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fits boosted trees to labels 1 and 0 (any label but 1 counts as 0)."""

    rounds = Param(Params._dummy(), "rounds", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits from root to leaf", TypeConverters.toInt)
    eta = Param(Params._dummy(), "eta", "share of each tree's step that is taken", TypeConverters.toFloat)
    gamma = Param(Params._dummy(), "gamma", "least gain of a split", TypeConverters.toFloat)
    minChildWeight = Param(Params._dummy(), "minChildWeight", "least hessian sum of a leaf", TypeConverters.toFloat)
    regLambda = Param(Params._dummy(), "regLambda", "penalty on squared leaf values", TypeConverters.toFloat)

    def __init__(self, **params: object):
        super().__init__()
        p = BoostParams()
        self._setDefault(rounds=p.rounds, maxDepth=p.max_depth, eta=p.eta, gamma=p.gamma,
                         minChildWeight=p.min_child_weight, regLambda=p.reg_lambda)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BoostedTreeModel:
        value = self.getOrDefault
        p = BoostParams(rounds=value("rounds"), max_depth=value("maxDepth"), eta=value("eta"), gamma=value("gamma"),
                        min_child_weight=value("minChildWeight"), reg_lambda=value("regLambda"))
        rows = dataset.select(F.col(self.getLabelCol()).cast("float").alias("label"),
                              sparse_features(dataset, self.getFeaturesCol()).alias("features"))
        booster, _, binned = fit(dataset.sparkSession, rows, p)
        binned.unpersist()
        return self._copyValues(BoostedTreeModel(booster.to_model(), booster.node_rows()))


class BoostedTreeModel(Model, _Columns, MLReadable, MLWritable):
    """Adds each row's probabilities of 0 and 1, and the likelier label (0 if both are as likely).

    ``write`` stores the trees readable by anyone; ``model_store.save_booster`` keeps a model sealed.
    """

    def __init__(self, trees: TreeModel, nodes: list[tuple]):
        super().__init__()
        self.trees, self.nodes = trees, nodes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = dataset.select(F.struct("*").alias("row"), sparse_features(dataset, self.getFeaturesCol()).alias("features"))
        p = F.col("p").cast("double")
        new = {self.getProbabilityCol(): array_to_vector(F.array(1 - p, p)), self.getPredictionCol(): (p > 0.5).cast("double")}
        kept = [F.col(f"row.`{c}`") for c in dataset.columns if c not in new]
        return with_margin(rows, self.trees, "p", probability=True).select(*kept, *[c.alias(name) for name, c in new.items()])

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: BoostedTreeModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        trees = self.model.trees
        shape = {"num_feature": trees.num_feature, "weights": trees.weights, "base": trees.base}
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, extraMetadata=shape)
        self.sparkSession.createDataFrame(self.model.nodes, NODE_SCHEMA).write.parquet(f"{path}/trees")


class _ModelReader(MLReader):
    def load(self, path: str) -> BoostedTreeModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        nodes = self.sparkSession.read.parquet(f"{path}/trees").collect()
        trees = model_from_rows(nodes, metadata["num_feature"])
        trees.weights, trees.base = metadata["weights"], metadata["base"]
        model = BoostedTreeModel(trees, nodes)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
