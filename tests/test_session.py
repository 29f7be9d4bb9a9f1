import pytest

from lintel.queries import study as studies
from lintel.queries.study import QueryContext

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


@pytest.mark.parametrize(("own", "expected"), [(None, "8000"), ("20000", "20000")])
def test_feature_fitting_sets_huge_method_limit_unless_configured(
    spark, monkeypatch, own, expected
):
    session = spark.newSession()
    session.conf.unset(HUGE_METHOD_LIMIT_KEY)
    if own:
        session.conf.set(HUGE_METHOD_LIMIT_KEY, own)
    monkeypatch.setattr(QueryContext, "read", lambda self, table: None)
    monkeypatch.setattr(QueryContext, "clean", None)
    monkeypatch.setattr(
        studies,
        "fit_features",
        lambda *tables, drop: (None, session.conf.get(HUGE_METHOD_LIMIT_KEY)),
    )
    assert QueryContext(session, "unused").table == expected
