"""Balancing joins training rows by merging: none of them reach the Spark driver."""

from pitchside.operators.features import CANDIDATES
from pitchside.plans import models


def test_markets_are_balanced_one_after_the_other(spark, sf_small, tmp_path, monkeypatch):
    features = models.stored_features(spark, sf_small, str(tmp_path))
    train = models.split_rows(features).where("split = 'train'")
    columns = ["market", "league", "label", *CANDIDATES]
    together = models.balanced_rows(train).select(*columns).collect()
    balanced, asked = models.balanced_rows, []
    monkeypatch.setattr(models, "balanced_rows", lambda rows, markets, store: asked.append(markets) or balanced(rows, markets, store))
    table = models.training_table(spark, train, str(tmp_path))
    assert asked == [["wdw"], ["dc"]]
    assert sorted(map(str, together)) == sorted(map(str, table.where("market <> 'ou25'").select(*columns).collect()))
    assert table.where("market = 'ou25'").count() == train.count()
