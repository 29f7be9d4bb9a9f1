import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lintel.errors import MissingInputError
from lintel.features.areas import AreaClusters
from lintel.features.assembly import (
    FeatureModel,
    fit_features,
    get_scaled_feature_names,
)
from lintel.features.terms import SVD_COLUMNS, TextSvdModel, get_top_terms
from lintel.features.word_lists import WordList
from lintel.queries import features, features_sql
from lintel.queries import listings as listing_queries
from lintel.support.frames import create_small_df
from tests.helpers import assert_same_rows, column, listings, run_sql


def _make_listings_with_remarks(spark, *remarks):
    return listings(spark, *[{"listing_remarks": text} for text in remarks])


@pytest.fixture(scope="module")
def stop_words(spark) -> WordList:
    return WordList.of(create_small_df(spark, [["the"]], "word string"))


def test_term_counts_match_python_reference(spark, stop_words):
    remarks = [
        "The oak--THE floor; a café_2 oak\u00a0floor",
        "oak/floor café_2 x 12x14",
        None,
        "!!",
        "12x14\noak",
    ] * 2
    term_counts = Counter()
    doc_frequencies = Counter()
    for text in remarks:
        words = [
            word for word in re.findall(r"\w\w+", (text or "").lower()) if word != "the"
        ]
        terms = words + [" ".join(bigram) for bigram in zip(words, words[1:])]
        term_counts.update(terms)
        doc_frequencies.update(set(terms))
    actual = get_top_terms(
        _make_listings_with_remarks(spark, *remarks).coalesce(2), stop_words
    ).collect()
    assert {row.term: row[1:3] for row in actual} == {
        term: (term_counts[term], doc_frequencies[term]) for term in term_counts
    }


def test_text_dimensions_match_dense_svd(spark, tables, study):
    split = (
        study.clean.select("listing_id", "is_train")
        .toPandas()
        .set_index("listing_id")
        .sort_index()
    )
    weights = run_sql(features_sql.TEXT_TERM_WEIGHTS, tables).to_pandas()
    matrix = (
        weights.pivot(index="listing_id", columns="term")
        .reindex(split.index)
        .fillna(0)
        .to_numpy()
    )
    components = np.linalg.svd(matrix[split.is_train], full_matrices=False).Vh[:20]
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    actual = (
        features.text_dimensions(spark, tables)
        .toPandas()
        .set_index("listing_id")
        .sort_index()
    )
    np.testing.assert_allclose(actual, matrix @ components.T, atol=1e-9)


@pytest.mark.parametrize(
    ("remarks", "first"),
    [(["oak floor", "Oak floor", ""], [1, 1, 0]), (["oak", "the"], [0, 0])],
)
def test_svd_dimensions_beyond_matrix_rank_are_zero(spark, stop_words, remarks, first):
    listings_df = _make_listings_with_remarks(spark, *remarks)
    actual = (
        TextSvdModel.fit(listings_df, stop_words)
        .transform(listings_df)
        .orderBy("listing_id")
        .select(*SVD_COLUMNS)
        .toPandas()
    )
    assert (
        actual.nlp_dim_1.tolist() == pytest.approx(first)
        and not actual.to_numpy()[:, 1:].any()
    )


def test_geo_clusters_are_converged_sorted_and_compact(spark, tables):
    rows = features.geo_clusters(spark, tables).toPandas()
    points = rows[["latitude", "longitude"]]
    centroid_columns = ["centre_latitude", "centre_longitude"]
    centroids = rows.groupby("geo_cluster")[centroid_columns].first().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 20 and centroids.tolist() == sorted(centroids.tolist())
    assert (rows.geo_cluster == distances.argmin(axis=1)).all()
    assert (
        rows.geo_desirability
        == rows.groupby("geo_cluster").geo_cluster.transform("size")
    ).all()
    train_points = points[rows.is_train]
    assert (
        np.linalg.norm(
            train_points.groupby(rows.geo_cluster).mean() - centroids, axis=1
        ).max()
        < 0.1
    )
    assert (
        distances.min(axis=1)[rows.is_train].mean()
        < 0.01 * train_points.var(ddof=0).sum()
    )

    prices = (
        listing_queries.cluster_prices(spark, tables).orderBy("geo_cluster").toPandas()
    )
    np.testing.assert_allclose(prices[centroid_columns], centroids)
    assert prices.n_listings.tolist() == np.bincount(rows.geo_cluster).tolist()


@pytest.mark.parametrize("distinct", [1, 20, 21])
def test_cluster_count_is_capped_by_distinct_points(spark, distinct):
    listings_df = spark.range(600).selectExpr(
        f"pow(2, -least(id, {distinct - 1})) latitude", "0D longitude", "true is_train"
    )
    assert len(AreaClusters.fit(listings_df).centres) == min(distinct, 20)
    assert (
        AreaClusters.fit(listings_df.withColumn("is_train", F.lit(False)))
        .transform(listings_df)
        .dropna()
        .isEmpty()
    )


def test_clustering_handles_extreme_coordinate_outlier(spark):
    listings_df = spark.range(100).selectExpr(
        "if(id = 0, 1e200, id) latitude", "0D longitude", "true is_train"
    )
    assert sum(AreaClusters.fit(listings_df).sizes) == 100


def test_scaled_features_are_finite_and_centred(study):
    feature_names = get_scaled_feature_names(study.table)
    rows = study.table.select("is_train", *feature_names).toPandas()
    assert len(feature_names) == 45 and np.isfinite(rows[feature_names]).all(axis=None)
    quartiles = (
        rows[rows.is_train][feature_names].quantile([0.25, 0.5, 0.75]).to_numpy()
    )
    assert np.abs(quartiles[1]).max() < 1e-9
    assert set(np.round(quartiles[2] - quartiles[0], 9)) == {0, 1}


def test_features_are_independent_of_test_set_prices_and_row_order(study):
    price = F.when(F.col("is_train"), F.col("price_value")).otherwise(77_000.0)
    perturbed_df = study.clean.withColumns(
        {"price_value": price, "log_price": F.log1p(price)}
    ).repartition(9, "zip")
    _, features_df = fit_features(
        perturbed_df,
        study.read("sentiment_lexicon"),
        study.read("stop_words"),
        study.fit_market,
    )
    columns = ["listing_id", *get_scaled_feature_names(study.table)]
    assert_same_rows(features_df.select(columns), study.table.select(columns))


def test_reloaded_model_produces_same_features(spark, study, tmp_path):
    with pytest.raises(MissingInputError, match="feature state"):
        FeatureModel.load(spark, str(tmp_path))
    study.plain_features.save(str(tmp_path))
    study.features.save(str(tmp_path))
    FeatureModel.load(spark, str(tmp_path)).save(str(tmp_path))
    columns = ["listing_id", *get_scaled_feature_names(study.table)]
    features_df = FeatureModel.load(spark, str(tmp_path)).transform(study.clean)
    assert_same_rows(
        features_df.select(columns), study.table.select(columns), tolerance=0
    )
