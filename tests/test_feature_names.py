"""Feature names: compared whenever a model scores, with the differences named."""
import datetime as dt

import pytest
from sealframe.operators.scoring import Node, with_leaves, with_margin
from sealframe.plans.models import feature_mismatch


def test_models_compared_with_the_one_before(spark, tmp_out):
    day = [dt.datetime(2026, 1, d, h) for d, h in ((1, 5), (1, 5), (3, 0), (4, 0), (9, 1))]
    models = [(12, day[0]), (7, day[1]), (1, day[2]), (2, day[3]), (3, day[4])]  # 2 has no map
    maps = {7: ["a", "b"], 12: ["b", "a"], 1: ["b", "a"], 3: ["B", "a ", "a"]}
    rows = [(m, 2 * i, n) for m, names in maps.items() for i, n in enumerate(names)]  # indices with gaps
    spark.createDataFrame(models, "model_id bigint, created_at timestamp").write.parquet(f"{tmp_out}/models.parquet")
    spark.createDataFrame(rows + rows[:2], "model_id bigint, feat_index int, name string").write.parquet(f"{tmp_out}/feature_maps.parquet")
    assert sorted(map(tuple, feature_mismatch(spark, tmp_out).collect())) == [
        (1, 12, True, [], []), (3, 1, False, ["B", "a "], ["b"]), (12, 7, False, [], [])]
