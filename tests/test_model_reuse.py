from lintel.models import training_set
from lintel.models.training_set import PRICE
from lintel.queries import study


def test_first_tuning_validates_rows_once_and_caches_model(spark, monkeypatch):
    listings_df = spark.range(90).selectExpr(
        "id listing_id", "true is_train", "sin(id) beds_rs", "1e5 + id price_value"
    )
    calls, original = [], training_set._training_rows
    monkeypatch.setattr(
        training_set,
        "_training_rows",
        lambda *args: calls.append(args) or original(*args),
    )
    monkeypatch.setattr(study, "_LAST_TUNED", {})
    monkeypatch.setattr(study.QueryContext, "table", listings_df)
    first_model = study.QueryContext(spark, "unused").tuned(PRICE, "ridge")
    assert len(calls) == 1
    assert study.QueryContext(spark, "unused").tuned(PRICE, "ridge") is first_model
