import random

import numpy as np
import pytest

from pathcredit.llm import language, queries, tables
from pathcredit.llm.language import fit_language_model, filter_by_language
from tests.helpers import create_df
from tests.llm.texts import collect_row_counts, documents, with_conflicting_columns

# Synthetic languages. The first two differ only in letter order.
SYLLABLES = {"open": "ka lo mi tu", "closed": "ak ol im ut", "greek": "κα λο μι τυ"}
LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(lang, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    counts = {"open": 300, "closed": 40, "greek": 2}
    rows = [
        (generate_language_text(lang, seed), lang)
        for lang, n in counts.items()
        for seed in range(n)
    ]
    edge_cases = [
        (None, "none"),
        ("", "none"),
        ("1234", "digits"),
        (generate_language_text("open", 1), None),
        rows[0],
    ]
    return with_conflicting_columns(
        create_df(spark, LABELLED_SCHEMA, rows + edge_cases)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_windows=300, steps=200)


def test_classifies_unseen_texts_using_all_windows(spark, model):
    rows = [
        ("open", generate_language_text("open", 999)),
        ("closed", generate_language_text("closed", 999, 5)),
        ("greek", generate_language_text("greek", 999)),
        (
            "closed",
            generate_language_text("open", 1, 2000)
            + " "
            + generate_language_text("closed", 2, 30_000),
        ),
        ("und", None),
        ("und", ""),
        ("und", "12 + 30 = 42 ½ 🙂"),
    ]
    docs_df = documents(spark, [(i, text) for i, (_, text) in enumerate(rows)])
    predictions = sorted(docs_df.select("doc_id", model.identify()).collect())
    assert [prediction.lang for _, prediction in predictions] == [
        lang for lang, _ in rows
    ]
    assert all(0.8 < prediction.score <= 1 for _, prediction in predictions[:4])
    assert all(prediction.score == 0 for _, prediction in predictions[4:])

    filtered_df = filter_by_language(docs_df, model, ["closed", "greek"])
    assert filtered_df.columns == docs_df.columns
    assert set(collect_row_counts(filtered_df, "doc_id")) == {(1,), (2,), (3,)}


def test_fit_ignores_partitioning_and_invalid_rows(labelled, model):
    refitted = fit_language_model(
        labelled.repartition(5), sample_windows=300, steps=200
    )
    assert refitted.languages == ("closed", "greek", "open")
    np.testing.assert_allclose(refitted.network.filters, model.network.filters)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(0)
    network = language.Network(
        *(rng.normal(0, 0.2, param.shape) for param in model.network)
    )
    windows = rng.integers(256, size=(4, language.WINDOW))
    labels = np.array([0, 1, 2, 1])

    def compute_loss(weights):
        return -np.log(weights.probabilities(windows)[np.arange(4), labels]).mean()

    for name, gradient in network.gradient(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_untrained_model_predicts_und_and_drops_only_texts_without_letters(spark):
    untrained_model = fit_language_model(create_df(spark, LABELLED_SCHEMA, []))
    docs_df = documents(spark, [(1, "words"), (2, "42")])
    assert collect_row_counts(docs_df, untrained_model.identify()) == {
        (("und", 0.0),): 2
    }
    assert collect_row_counts(
        filter_by_language(docs_df, untrained_model), "doc_id"
    ) == {(1,): 1}


def test_held_out_accuracy(spark, medium_data):
    predictions_df = queries.language_id(spark, medium_data).filter(
        "held_out AND lang_pred != 'und'"
    )
    eval_df = predictions_df.join(tables.documents(spark, medium_data), "doc_id")
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97
