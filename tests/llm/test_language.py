"""Test language identification: the network against naive loops and finite differences, the model on held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language
from skyledger.llm.byte_network import ByteNetwork, NetworkConfig
from skyledger.llm.language import (
    LanguageModel,
    identify_languages,
    split_by_language,
    train_language_model,
)
from tests.llm.corpora import by_id, documents, collect_by_id, with_edge_case_rows

# Synthetic languages. The first two have identical letter frequencies and differ only in letter order.
SYLLABLES = {
    "ka": "ka ti mo su ren".split(),
    "ak": "ak it om us ner".split(),
    "жу": "жу ли 山 川 до".split(),
}
SHORT_TRAINING_SHAPE = NetworkConfig(steps=150)


def generate_language_text(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_labelled_rows() -> list[tuple]:
    class_sizes = {"ka": 600, "ak": 30, "жу": 30}
    rows = [
        (generate_language_text(lang, seed, 40), lang)
        for lang, size in class_sizes.items()
        for seed in range(size)
    ]
    return [
        *rows,
        *[rows[0]] * 300,
        (None, "none"),
        ("", "none"),
        ("12 34", "none"),
        (generate_language_text("ak", 0, 9), None),
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return train_language_model(
        spark.createDataFrame(make_labelled_rows(), "text string, lang string"),
        shape=SHORT_TRAINING_SHAPE,
    )


def make_small_network() -> tuple[ByteNetwork, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    network = ByteNetwork.untrained(
        NetworkConfig((1, 2, 4), filters=3, dimensions=4), 3, rng
    )
    embedding, *banks, bias, output, output_bias = (
        w + rng.normal(0, 0.1, w.shape) for w in network.weights
    )
    float64_network = ByteNetwork(embedding, tuple(banks), bias, output, output_bias)
    return (
        float64_network,
        rng.integers(0, 9, (40, 12), np.uint8),
        rng.integers(0, 3, 40),
    )


def test_lookup_tables_match_naive_convolution():
    network, windows, _ = make_small_network()
    for window, actual in zip(windows, network.probabilities(windows), strict=True):
        embedded = network.embedding[window]
        pooled = [
            max(
                (embedded[offset : offset + len(bank)] * bank[:, :, filter_index]).sum()
                for offset in range(13 - len(bank))
            )
            for bank in network.banks
            for filter_index in range(3)
        ]
        exp_logits = np.exp(
            np.maximum(pooled + network.bias, 0) @ network.output + network.output_bias
        )
        assert actual == pytest.approx(exp_logits / exp_logits.sum())


def test_gradients_match_finite_differences():
    network, windows, labels = make_small_network()

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(windows)[np.arange(len(labels)), labels]
        ).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        for index in list(np.ndindex(weights.shape))[:36]:
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_identifies_short_and_long_held_out_texts(spark, model):
    examples = [
        (lang, generate_language_text(lang, 1000 + seed, n_words))
        for lang in SYLLABLES
        for seed in range(30)
        for n_words in (3, 300)
    ]
    predictions = collect_by_id(
        identify_languages(
            documents(spark, list(enumerate(text for _, text in examples))), model
        )
    )
    assert model.languages == ("ak", "ka", "жу")
    assert sum(
        predictions[doc_id].lang_pred == lang
        for doc_id, (lang, _) in enumerate(examples)
    ) >= 0.98 * len(examples)
    assert all(1 / 3 <= row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = f"{generate_language_text('ka', 1, 20_000)} {generate_language_text('ak', 1, 60_000)}"
    unbatched_probs = model.probabilities(pa.array([mixed_text]))[0]
    assert unbatched_probs == pytest.approx([0.75, 0.25, 0], abs=0.03)
    assert model.probabilities(pa.array(["жу", "", mixed_text, "ka"]))[
        2
    ] == pytest.approx(unbatched_probs, abs=1e-9)


def test_identification_handles_edge_case_rows(spark, model):
    rows = with_edge_case_rows(["12 + 3 = 15", "😀 …", "ka"])
    predictions = collect_by_id(identify_languages(documents(spark, rows), model))
    assert predictions.keys() == by_id(rows).keys()
    assert {
        doc_id for doc_id, row in predictions.items() if tuple(row)[1:] == ("und", 0)
    } == {1, 2, -1, -2, -3}
    assert {row.lang_pred for row in predictions.values() if row.score} <= set(
        model.languages
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_tie_resolves_to_first_language(spark, model):
    uniform_network = replace(
        model.network,
        output=0 * model.network.output,
        output_bias=0 * model.network.output_bias,
    )
    prediction = identify_languages(
        documents(spark, [(1, "ka")]), replace(model, network=uniform_network)
    ).first()
    assert (prediction.lang_pred, round(prediction.score, 3)) == ("ak", 0.333)


def test_training_sample_is_bounded_balanced_and_deduplicated(frame):
    df = frame("text string, lang string", make_labelled_rows())
    sampled_rows = language._sample_training_examples(df, 60).collect()
    assert (
        len({row.key for row in sampled_rows}) == 60
        and min(Counter(row.lang for row in sampled_rows).values()) >= 10
    )
    assert sorted(sampled_rows) == sorted(
        language._sample_training_examples(df.repartition(7), 60).collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0)), ([("ka", None)], ("und", 0)), ([("a", "")], ("", 1))],
)
def test_training_with_zero_or_one_language(spark, frame, rows, expected):
    model = train_language_model(
        frame("text string, lang string", rows), shape=NetworkConfig(steps=2)
    )
    assert (
        tuple(identify_languages(documents(spark, [(1, "word")]), model).first())[1:]
        == expected
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    for i, saved in enumerate((LanguageModel((), None), model)):
        saved.save(spark, str(tmp_path / f"model [{i}]"))
        loaded = LanguageModel.load(spark, str(tmp_path / f"model [{i}]"))
        assert loaded.languages == saved.languages
    held_out_texts = pa.array(
        [generate_language_text(lang, 5000, 4) for lang in SYLLABLES]
    )
    assert np.array_equal(
        loaded.probabilities(held_out_texts), model.probabilities(held_out_texts)
    )


def reference_passages(text: str, model: LanguageModel) -> list[tuple]:
    passages = [
        {"first": 0, "lang": None, "lines": [], "total": np.zeros(len(model.languages))}
    ]
    for line_index, line in enumerate(text.split("\n")):
        weight = len(line.encode()) * any(map(str.isalpha, line))
        (probs,) = model.probabilities(pa.array([line]))
        if weight >= 40 and probs.max() >= 0.9:
            if passages[-1]["lang"] not in (None, probs.argmax()):
                passages.append(
                    {"first": line_index, "lines": [], "total": np.zeros(len(probs))}
                )
            passages[-1]["lang"] = probs.argmax()
        passages[-1]["lines"].append(line)
        passages[-1]["total"] += weight * probs
    expected = []
    for passage in passages:
        total = passage["total"]
        lang_index = total.argmax() if passage["lang"] is None else passage["lang"]
        lang, score = (
            (model.languages[lang_index], total[lang_index] / total.sum())
            if total.any()
            else ("und", 0)
        )
        expected.append(
            (
                passage["first"],
                lang,
                pytest.approx(score, abs=1e-6),
                "\n".join(passage["lines"]),
            )
        )
    return expected


def test_splits_multilingual_texts_at_language_boundaries(spark, model):
    rng = random.Random(8)
    heading = generate_language_text("ak", 1, 1)
    mixed_lines = [
        heading,
        generate_language_text("ka", 2000, 30),
        "",
        "12 34",
        generate_language_text("жу", 2000, 30),
        heading,
        generate_language_text("ak", 2000, 30),
    ]
    lines = [
        "",
        "—— 7 ——",
        *(
            generate_language_text(lang, 3000, n_words)
            for lang in SYLLABLES
            for n_words in (1, 8, 200)
        ),
    ]
    random_texts = [
        "\n".join(rng.choices(lines, k=n_lines)) for n_lines in (*range(1, 25), 600)
    ]
    rows = with_edge_case_rows(["\n".join(mixed_lines), "\n\n", *random_texts])
    actual: dict[int, list[tuple]] = {}
    for doc_id, *passage in sorted(
        split_by_language(documents(spark, rows), model).collect()
    ):
        actual.setdefault(doc_id, []).append(tuple(passage))
    assert [passage[:2] for passage in actual[1]] == [(0, "ka"), (4, "жу"), (6, "ak")]
    assert {
        doc_id: "\n".join(passage[3] for passage in actual[doc_id]) for doc_id in actual
    } == by_id(rows)
    assert actual == {
        doc_id: reference_passages(text, model) for doc_id, text in by_id(rows).items()
    }


def test_does_not_split_without_languages_letters_or_rows(spark, model):
    for text, case_model in (("ka\nжу", LanguageModel((), None)), ("1\n2", model)):
        df = spark.createDataFrame([(1, text)], "doc_id long, text string")
        assert [tuple(row) for row in split_by_language(df, case_model).collect()] == [
            (1, 0, "und", 0.0, text)
        ]
    assert split_by_language(documents(spark, []), model).isEmpty()
