import numpy as np
import pytest

from lintel.llm import queries
from lintel.llm.examples import is_held_out
from lintel.llm.language_model import LanguageModel
from lintel.llm.languages import identify_languages
from lintel.operators.lookup import BROADCAST_BYTES_SETTING
from lintel.support.frames import create_small_df
from tests.llm.corpora import add_conflicting_columns

# All pages and URLs in this file are synthetic.
SENTENCES = {
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft zurück in den wald",
    "en": "the quick brown fox jumps over the lazy dog and then runs back into the woods",
    "fr": "le renard brun et rapide saute par dessus le chien paresseux puis retourne à la forêt",
}


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def make_site_rows(first_id, host, language, count):
    html = f'<html lang="{language}"><p>{SENTENCES[language]}</p>'
    return [(first_id + n, f"https://{host}/{n}", html) for n in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    examples = [*SENTENCES.items(), ("en", None), (None, "x")]
    return LanguageModel.fit(
        create_small_df(spark, examples, "lang string, text string")
    )


def test_each_signal_determines_language_when_others_are_missing(spark, model, setting):
    german, english, french = SENTENCES.values()
    cases = {
        1: ("http://user@Forum.Wald.example:80/a", None, "de"),
        2: ("http://shop.wald.example", "", "de"),
        3: ("http://unseen.fr/", "<p>12345</p>", "fr"),
        4: (None, None, "en"),
        5: (None, "<html xml:lang='FR-ca'>", "fr"),
        6: ("no address", '<meta content="fr" http-equiv="Content-Language">', "fr"),
        7: ("https://woods.test/", f'<html lang="en"><p>{german}</p>', "de"),
        8: (
            "https://woods.test/",
            f"<script>{english * 9}</script><!-- {french * 9} -->{german}",
            "de",
        ),
        9: (
            "https://woods.test/",
            f"{'<p>1</p>' * 100_000}<html lang='xx'>{german}",
            "de",
        ),
    }
    rows = [(n, url, html) for n, (url, html, _) in cases.items()]
    rows += make_site_rows(100, "forum.wald.example", "de", 20) + make_site_rows(
        200, "woods.test", "en", 60
    )
    rows += make_site_rows(300, "b.test", "fr", 20)
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [*rows, rows[0], (None, *rows[0][1:])]),
        "host",
        "language",
        "votes",
    )
    result = identify_languages(pages_df, model).collect()
    by_id = {row.page_id: row for row in result}
    assert len(result) == len(rows) + 2 and by_id[None].language == "de"
    assert {n: by_id[n].language for n in cases} == {
        n: language for n, (_, _, language) in cases.items()
    }
    assert (by_id[1].host, by_id[1].text_language, by_id[7].declared) == (
        "forum.wald.example",
        None,
        "en",
    )
    with setting(BROADCAST_BYTES_SETTING, 0):
        assert {
            row.page_id: row for row in identify_languages(pages_df, model).collect()
        } == by_id


def test_priors_are_smoothed_over_domain_hierarchy(spark, model):
    rows = [
        *make_site_rows(10, "a.one.test", "de", 3),
        *make_site_rows(20, "b.one.test", "fr", 2),
        *make_site_rows(30, "two.test", "en", 4),
    ]
    prior = (np.array([3, 4, 2]) + 1) / 12
    for votes in ([0, 4, 0], [0, 0, 2], [3, 0, 0]):
        prior = (votes + 5 * prior) / (sum(votes) + 5)
    rows.append((1, "http://a.one.test", None))
    empty_page = (
        identify_languages(make_pages_df(spark, rows), model)
        .filter("page_id = 1")
        .first()
    )
    assert (empty_page.language, empty_page.confidence) == (
        "de",
        pytest.approx(prior[0], abs=1e-6),
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_pages_df(spark, []), model).collect() == []
    untrained_model = LanguageModel.fit(
        create_small_df(spark, [], "lang string, text string")
    )
    assert (
        identify_languages(
            make_pages_df(spark, make_site_rows(1, "a.test", "en", 1)), untrained_model
        )
        .first()
        .language
        == "und"
    )


def test_text_model_is_accurate_on_held_out_documents(spark, tables):
    docs = queries.table(spark, tables, "documents")
    fitted_model = LanguageModel.fit(docs.filter(~is_held_out()))
    held_out = docs.filter(is_held_out()).toArrow()
    predictions = np.array(fitted_model.languages)[
        fitted_model.evidence(held_out["text"].combine_chunks()).argmax(axis=1)
    ]
    assert (predictions == held_out["lang"].to_numpy()).mean() >= 0.95


def test_query_assigns_language_to_every_page(spark, tables):
    predictions = queries.page_languages(spark, tables).collect()
    assert len(predictions) == queries.table(spark, tables, "pages").count()
    assert np.mean([row.language == row.declared for row in predictions]) >= 0.95
