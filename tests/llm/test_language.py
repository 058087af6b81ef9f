import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aneroid.llm import language, queries
from tests.llm.corpus import documents, table
from tests.support import collect_rows, sorted_rows

EVIDENCE_SCHEMA = "key long, text string, declared string, host string"

# Two synthetic languages that share one word.
KA = "kalo mika loka " * 30
RU = "rutz zent turz " * 30
SHARED = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    labelled = [(1, KA + SHARED, "ka"), (2, RU + SHARED, "RU-x")] * 50
    rows_with_nulls = [(3, None, "ka"), (4, "qqq", None)]
    return language.train_text_model(documents(spark, labelled + rows_with_nulls))


def test_identifies_language_of_held_out_documents(spark, fleet_dir):
    docs = queries.load(spark, fleet_dir, "documents")
    trained_model = language.train_text_model(docs.filter("doc_id % 2 = 0"))
    held_out = docs.filter("doc_id % 2 = 1")
    evidence = held_out.selectExpr(
        "lang AS key", "text", "'' AS declared", "'' AS host"
    )
    predictions = language.identify_languages(evidence, trained_model)
    assert (
        predictions.agg(F.expr("avg(int(accepted AND key = language))")).first()[0]
        > 0.98
    )


def test_host_and_declared_language_only_resolve_ambiguous_text(spark, model):
    background = [(0, KA, "ka", "a.mixed.one"), (0, RU, "ru", "b.mixed.one")] * 20
    background += [(0, RU, "ru", "www.shop.two"), (0, KA, "ka", "www.news.three")] * 20
    background += [(0, RU, "ru", "www.blog.three")] * 40 + [(0, KA, "ka", None)] * 40
    cases = [
        (SHARED, None, "a.mixed.one", "ka"),
        (SHARED, None, "b.mixed.one", "ru"),
        (SHARED, None, "new.news.three", "ka"),
        (SHARED, None, "unseen.two", "ru"),
        (SHARED, "KA-GE", None, "ka"),
        (SHARED, "ru", "", "ru"),
        (KA * 2000, "ru", "b.mixed.one", "ka"),
        ("漢字 ΩΨΞ qxjw vvyq " * 9, "ka", "a.mixed.one", "und"),
        ("12 + 34", "ka", "a.mixed.one", "und"),
        (None, None, None, "und"),
    ]
    rows = [(i, *case[:3]) for i, case in enumerate(cases, start=1)]
    predictions = language.identify_languages(
        table(spark, EVIDENCE_SCHEMA, background + rows), model
    )
    actual = sorted_rows(
        predictions.filter("key > 0"), "key", "language", "accepted", "confidence"
    )
    assert [row[1:3] for row in actual] == [
        (case[3], case[3] != "und") for case in cases
    ]
    assert all(confidence > 0.75 for *_, accepted, confidence in actual if accepted)


def trigram_buckets(text):
    padded = (
        b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", (text or "").encode().lower()) + b" "
    )
    trigrams = [
        padded[i : i + 3] for i in range(len(padded) - 2) if padded[i + 1] != ord(" ")
    ]
    codes = [int.from_bytes(b"\0" + trigram, "little") for trigram in trigrams]
    return [code * 0x9E3779B9 % 2**32 >> 16 for code in codes]


def reference_posteriors(rows):
    """Yield each row's posterior over ka, ru and other languages, looping over rows and groups."""
    counts = np.full((2, 2**16), 0.1)
    for language_counts, text in zip(counts, (KA + SHARED, RU + SHARED), strict=True):
        np.add.at(language_counts, trigram_buckets(text), 50)
    probs = counts / counts.sum(axis=1, keepdims=True)
    sqrt_probs = np.sqrt(probs.sum(axis=0))
    und_probs = 0.3 / 2**16 + 0.7 * sqrt_probs / sqrt_probs.sum()
    log_probs = np.log(
        [*(0.89 * probs + 0.1 * probs.mean(axis=0) + 0.01 * und_probs), und_probs]
    )
    scores = np.array(
        [log_probs[:, trigram_buckets(text)].sum(axis=1) / 3 for text, _, _ in rows]
    )
    likelihoods = np.exp(scores - scores.max(axis=1, keepdims=True))
    text_probs = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * scores.any(axis=1)[:, None]
    )
    hosts = [tuple(host.split(".")) if host else () for *_, host in rows]
    for i, (_, declared, _) in enumerate(rows):
        others = text_probs * (np.arange(len(rows)) != i)[:, None]
        prior = (others.sum(axis=0) + 1 / 3) / (others.sum() + 1)
        for depth in range(1, len(hosts[i]) + 1):
            domain_counts = others[
                [parts[-depth:] == hosts[i][-depth:] for parts in hosts]
            ].sum(axis=0)
            prior = (domain_counts + 10 * prior) / (domain_counts.sum() + 10)
        if declared:
            declared_prior = np.where(
                np.arange(3) == {"ka": 0, "ru": 1}.get(declared, 2), 0.9, 0.1 / 3
            )
            declared_counts = others[[row[1] == declared for row in rows]].sum(axis=0)
            prior = (
                prior
                * (declared_counts + 10 * declared_prior)
                / (others.sum(axis=0) + 10)
            )
        yield likelihoods[i] * prior / (likelihoods[i] @ prior)


def test_posteriors_match_reference_with_wrong_and_missing_declarations(spark, model):
    rng = random.Random(5)
    texts = [
        KA,
        RU,
        RU,
        SHARED,
        SHARED,
        "ka",
        "tz",
        "h",
        "kalo rutz",
        "wijk ka",
        None,
        "12",
    ]
    hosts = [None, "one", "shop.one", "a.shop.one", "b.shop.one", "a.news.two"]
    declarations = [None, "ka", "ru", "ru", "nl"]
    rows = [tuple(map(rng.choice, (texts, declarations, hosts))) for _ in range(150)]
    evidence = table(spark, EVIDENCE_SCHEMA, [(i, *row) for i, row in enumerate(rows)])
    actual = language.identify_languages(evidence, model).orderBy("key").collect()
    for result, (text, *_), posterior in zip(
        actual, rows, reference_posteriors(rows), strict=True
    ):
        expected = ("ka", "ru", "und")[posterior.argmax()], pytest.approx(
            posterior.max(), abs=1e-4
        )
        has_letters = text not in (None, "12")
        assert (result.language, result.confidence) == (
            expected if has_letters else ("und", 0)
        )
    assert sum(result.language != result.text_language for result in actual) > 5


def test_ties_are_broken_alphabetically(spark):
    tied_model = language.train_text_model(
        documents(spark, [(1, KA * 99, "zz"), (2, KA * 99, "aa")])
    )
    predictions = language.identify_languages(
        table(spark, EVIDENCE_SCHEMA, [(1, KA)]), tied_model
    )
    assert collect_rows(predictions, "language", "confidence") == [
        ("aa", pytest.approx(0.5))
    ]


def test_mixed_language_text_gets_dominant_language(spark, model):
    evidence = table(spark, EVIDENCE_SCHEMA, [(1, KA * 3 + RU * 2)])
    assert collect_rows(language.identify_languages(evidence, model), "language") == [
        ("ka",)
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert language.identify_languages(
        table(spark, EVIDENCE_SCHEMA, []), model
    ).isEmpty()


def test_unseen_language_is_not_misclassified_as_related_language(spark, fleet_dir):
    dutch = (
        "De kinderen spelen in de tuin en eten daarna een stuk brood met hun vrienden. "
        * 9
    )
    trained_model = language.train_text_model(
        queries.load(spark, fleet_dir, "documents")
    )
    evidence = table(
        spark, EVIDENCE_SCHEMA, [(1, dutch, "nl", "example.nl"), (2, dutch)]
    )
    predictions = language.identify_languages(evidence, trained_model)
    assert collect_rows(predictions, "language", "accepted") == [("und", False)] * 2


def test_query_matches_declared_language_of_sample_pages(spark, fleet_dir):
    predictions = queries.page_languages(spark, fleet_dir)
    pages = queries.load(spark, fleet_dir, "pages")
    assert sorted_rows(predictions, "page_id") == sorted_rows(pages, "page_id")
    matches_declared = "accepted AND language = declared AND text_language = declared"
    assert predictions.agg(F.expr(f"avg(int({matches_declared}))")).first()[0] > 0.95


def test_extracts_visible_text_declared_language_and_host(spark):
    html = "<HTML class=x xml:lang='de-AT'><script>a<b</script><!-- c --><p>Hallo&nbsp;Welt<style>d"
    url = "HTTPS://me@Www.Example.org.:80/a?b=//c"
    pages = [(1, url, html), (2, "no address", ""), (3, None, None)]
    evidence = language.extract_page_evidence(
        table(spark, "page_id long, url string, html string", pages)
    )
    rows = sorted_rows(evidence)
    assert (rows[0][1].split(), *rows[0][2:]) == (
        ["Hallo", "Welt"],
        "de",
        "www.example.org",
    )
    assert rows[1:] == [(2, "", "", ""), (3, None, None, None)]


def test_filter_drops_unidentified_documents_and_corrects_labels(spark, model):
    rows = [
        (1, KA, "ka"),
        (2, RU, "ka"),
        (2, RU, "ka"),
        (None, KA),
        (None, ""),
        (3, None),
    ]
    input_df = documents(spark, rows)
    result = language.filter_identified(input_df, model)
    assert result.columns == input_df.columns
    assert sorted_rows(result, "doc_id", "lang") == [
        (None, "ka"),
        (1, "ka"),
        (2, "ru"),
        (2, "ru"),
    ]


def test_empty_model_rejects_all_documents(spark):
    empty_model = language.TextModel((), np.zeros((0, 2**16), np.float32))
    predictions = language.identify_languages(
        table(spark, EVIDENCE_SCHEMA, [(1, KA, "ka")]), empty_model
    )
    assert collect_rows(predictions, "language", "accepted") == [("und", False)]
