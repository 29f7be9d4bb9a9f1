import numpy as np
import pyarrow as pa

from lintel.operators.quantiles import SORT_LIMIT_SETTING, compute_column_quantiles
from lintel.support.arrays import apply_numpy_udf
from tests.helpers import INF, NAN

PROBABILITIES = [0.0, 0.25, 1 / 3, 0.5, 0.999, 1.0]


def test_columns_above_sort_limit_are_scanned_once(spark, setting):
    rows_read = spark.sparkContext.accumulator(0)

    def transform_and_count_rows(ids):
        rows_read.add(len(ids))
        return np.exp(ids / 100)

    df = spark.range(5000).select(
        apply_numpy_udf(transform_and_count_rows, "double", "id").alias("x")
    )
    with setting(SORT_LIMIT_SETTING, 100):
        actual = compute_column_quantiles(df, ["x"], PROBABILITIES)
    np.testing.assert_allclose(
        actual["x"],
        np.quantile(np.exp(np.arange(5000) / 100), PROBABILITIES),
        rtol=1e-12,
    )
    assert rows_read.value == 5000


def test_quantiles_above_sort_limit_match_full_sort(spark, setting):
    rng = np.random.default_rng(0)
    columns = {
        "with gaps": [*rng.lognormal(12, 1, 2996), NAN, INF, -INF, None],
        "ties": rng.integers(0, 3, 3000),
        "constant": np.full(3000, 7.25),
        "outliers": np.r_[rng.normal(0, 1e-9, 2997), -1e300, 1e150, 1e300],
        "neighbours": np.r_[np.zeros(1400), np.full(1597, 5e-324), -np.zeros(3)],
        "void": pa.nulls(3000, pa.float64()),
    }
    df = spark.createDataFrame(pa.table(columns))
    expected = compute_column_quantiles(df, list(columns), PROBABILITIES)
    with setting(SORT_LIMIT_SETTING, 0), setting(
        "spark.sql.execution.arrow.maxRecordsPerBatch", 10
    ):
        assert compute_column_quantiles(df, list(columns), PROBABILITIES) == expected
