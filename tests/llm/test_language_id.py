"""Language identification tests. All pages and hosts are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, create_df, collect_tuples
from tillboard.llm import queries
from tillboard.llm.frames import read_table
from tillboard.llm.language_id import identify_languages, train_trigram_model

TEXTS = {
    "de": "Der schnelle Fuchs springt über den faulen Hund und läuft dann durch den dunklen Wald.",
    "en": "The quick fox jumps over the lazy dog and then runs through the dark forest with it.",
    "fr": "Le renard rapide saute par-dessus le chien paresseux et court dans la forêt sombre.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang.upper() + "-x") for lang, text in TEXTS.items()]
    rows += [
        (2, None, "en"),
        (3, "abc", "other"),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    return train_trigram_model(documents(spark, rows, lang="string"))


def create_pages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, page_id="bigint", url="string", html="string")
    )


def test_falls_back_to_weaker_signals_when_stronger_are_missing(cluster, model):
    def make_site_pages(host, lang, count):
        return [(0, f"http://{host}/", f'<html lang="{lang}"><p>{TEXTS[lang]}')] * count

    crawl_rows = make_site_pages("fr.club.com", "fr", 30) + make_site_pages(
        "de.club.com", "de", 15
    )
    crawl_rows += make_site_pages("big.com", "en", 99)
    cases = [
        (
            "http://big.com/",
            f"<html lang=en><script>{TEXTS['en']}</script>{TEXTS['de']}",
            "de",
        ),
        (
            "http://big.com/",
            f"<nav>{TEXTS['en'] * 3}</nav><main>{TEXTS['fr']}</main>",
            "fr",
        ),
        ("http://new.com/", "<html LANG='de-CH'>", "de"),
        ("http://new2.com/", '<meta content="fr" http-equiv="Content-Language">', "fr"),
        ("HTTP://DE.club.com:80/x", "", "de"),
        ("http://shop.club.com/", None, "fr"),
        ("http://unseen.at/", "123", "de"),
        (None, None, "en"),
    ]
    rows = crawl_rows + [(n, url, html) for n, (url, html, _) in enumerate(cases, 1)]
    result = {
        row[0]: row[1]
        for row in collect_tuples(
            identify_languages(create_pages_df(cluster, rows), model)
        )
    }
    assert [result[n + 1] for n in range(len(cases))] == [lang for *_, lang in cases]


def test_uses_all_articles_and_falls_back_to_full_page_when_empty(spark, model):
    teaser = TEXTS["en"]
    story = TEXTS["de"] * 3
    menu = TEXTS["fr"] * 9
    cases = [
        f"<article>{teaser}</article><nav>{menu}</nav><ARTICLE id=2>{story}</ARTICLE >",
        f"<article><article>{teaser}</article>{story}</article><footer>{menu}</footer>",
        f"<main>{'<article>' * 9}{teaser}{'</article>' * 9}{story}</main>",
        f"<main>{teaser}</article><article>{story}</main>{menu}",
        f"<main></main><p>{story}</p>",
        f"<p>{story}</p><main> <img src=a>&nbsp;1 </main>",
        f"<main-menu>{menu}</main-menu><article>{story}",
        f"{'<article></article>' * 50_000}<article>{story}</article>{menu}",
    ]
    rows = [(n, "http://site.fr/", html) for n, html in enumerate(cases)]
    result = identify_languages(create_pages_df(spark, rows), model)
    actual = result.select("page_id", "language", "text_language")
    assert row_multiset(actual) == row_multiset(
        (n, "de", "de") for n in range(len(cases))
    )


def test_assigns_language_to_every_edge_case_row(cluster, model):
    rows = [(page_id, text, text) for page_id, text in EDGE_CASE_ROWS] + [
        (1, "", "<!-- <" * 50_000)
    ]
    result = collect_tuples(identify_languages(create_pages_df(cluster, rows), model))
    assert row_multiset(row[:1] for row in result) == row_multiset(
        row[:1] for row in rows
    )
    assert all(row[1] in TEXTS and 0.33 <= row[2] <= 1 for row in result)


def test_empty_tables(spark, model):
    assert collect_tuples(identify_languages(create_pages_df(spark, []), model)) == []
    empty_model = train_trigram_model(documents(spark, [], lang="string"))
    result = identify_languages(create_pages_df(spark, [(1, "a.b", "c")]), empty_model)
    assert collect_tuples(result)[0][:3] == (1, "und", 1)


def test_text_only_accuracy_on_holdout_set(spark, sample):
    docs = read_table(spark, sample, "documents")
    is_holdout = F.crc32("text") % 4 == 0
    holdout_df = docs.filter(is_holdout).selectExpr(
        "doc_id AS page_id", "'' AS url", "text AS html"
    )
    result = collect_tuples(
        identify_languages(holdout_df, train_trigram_model(docs.filter(~is_holdout)))
    )
    labels = dict(read_parquet_rows(sample, "documents", "doc_id", "lang"))
    assert sum(labels[row[0]] == row[1] for row in result) > 0.97 * len(result)


def test_page_languages_match_url_paths_on_sample(spark, sample):
    urls = dict(read_parquet_rows(sample, "pages", "page_id", "url"))
    result = collect_tuples(queries.page_languages(spark, sample))
    assert len(result) == len(urls)
    assert sum(
        bool(re.search(f"/{row[1]}/", urls[row[0]])) for row in result
    ) > 0.97 * len(urls)
