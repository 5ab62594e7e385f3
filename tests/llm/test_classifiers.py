"""Test the toxicity and language classifiers on held-out texts. The toxic examples are synthetic."""

from collections import Counter
from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_text, table
from tideline.llm import language, toxicity
from tideline.llm.sampling import labelled_sample
from tideline.llm.string_kernel import Landmarks, SubsequenceKernel

INSULTS = ["dunderhead", "nitwit", "scoundrel"]
LANGUAGES = {
    name: Random(name).sample([a + b for a in "bdgklmnprstж" for b in "aeiouä"], 14)
    for name in "abcdefg"
}


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        f"{generate_text(seed, 30)} {INSULTS[seed % 3] * (seed % 2)} {generate_text(-seed, 20)}"
        for seed in range(240)
    ]
    labels = [(seed, seed % 2) for seed in range(240)] + [
        (240, 1),
        (241, None),
        (None, 1),
        (1, 1),
    ]
    labels = table(spark, labels, "doc_id long, label int")
    return toxicity.train_toxicity_model(documents(spark, [*texts, None, ""]), labels)


@pytest.mark.parametrize("length", [3, 4])
def test_kernel_matches_sum_over_common_subsequences(length):
    def subsequence_weights(word: str) -> Counter:
        word, weights = f" {word} ".ljust(length, "\n"), Counter()
        for indices in combinations(range(len(word)), length):
            skips = indices[-1] - indices[0] + 1 - length
            weights["".join(word[i] for i in indices)] += 0.7**skips * (skips <= 3)
        return weights

    def dot(left: str, right: str) -> float:
        return sum(
            weight * subsequence_weights(right)[subseq]
            for subseq, weight in subsequence_weights(left).items()
        )

    words = ["a", "banana", "bandana", "nitwit", "nixtwit", "жаба"]
    expected = [[dot(a, b) ** 2 / dot(a, a) / dot(b, b) for b in words] for a in words]
    assert np.allclose(
        Landmarks(SubsequenceKernel(0.7, 3, 2, 1e-9, length), words).matrix(words),
        expected,
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, toxicity_model):
    obfuscated = [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nit7wit",
        "scooooundrel",
        "dunderxhead",
        "sc*undrel",
    ]
    obfuscated += [
        "well,nitwit,stop",
        "you-Scoundrel-person",
        "dunder head",
        "n itwit",
        "a/nixtwit/b",
    ]
    toxic = [
        f"{generate_text(900, 15)} {insult} {generate_text(901, 15)}"
        for insult in obfuscated
    ] + [f"{generate_text(902, 60_000)} nitwit"]
    clean = [generate_text(seed, 100) for seed in range(903, 950)] + [
        generate_text(902, 60_000),
        "x" * 100_000,
        "!?",
        None,
        "",
    ]
    scores = [
        row[0]
        for row in documents(spark, toxic + clean)
        .select(toxicity_model.score())
        .collect()
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert scores[-2:] == [0, 0]


def test_score_is_sigmoid_of_max_sentence_margin(toxicity_model):
    def margin(sentence: str) -> float:
        kernel_matrix = Landmarks(
            toxicity_model.kernel, toxicity_model.landmarks
        ).matrix(sentence.split())
        return (kernel_matrix @ toxicity_model.weights).sum() + toxicity_model.bias

    texts = [
        f"{generate_text(seed, 20)} {['nitwit', 'nixtwit', ''][seed % 3]} {generate_text(-seed, 9)}"
        for seed in range(300, 330)
    ]
    expected = [
        1
        / (
            1
            + np.exp(
                -3 * max(margin(sentence) for sentence in text.split(".") if sentence)
            )
        )
        for text in texts
    ]
    assert toxicity_model.scorer()(pa.array(texts)).to_pylist() == pytest.approx(
        expected, abs=1e-5
    )


def test_detects_short_insults_with_one_insertion_or_deletion():
    insults = ["dolt", "boor", "knave", "buffoon"]
    texts = [
        f"{generate_text(seed, 30)} {insults[seed % 4] * (seed % 3 == 0)} {generate_text(-seed, 20)}"
        for seed in range(600)
    ]
    scorer = toxicity.fit(pa.array(texts), np.arange(600) % 3 == 0).scorer()

    variants = [
        word[:i] + char + word[i:]
        for word in insults
        for i in range(1, len(word))
        for char in "xqé"
    ]
    obfuscated = [
        f"{generate_text(seed, 12)} {word}"
        for seed, word in enumerate([*variants, "knve", "bffoon"], start=700)
    ]
    assert min(scorer(pa.array(obfuscated)).to_pylist()) >= 0.5
    assert (
        max(
            scorer(
                pa.array(generate_text(seed, 100) for seed in range(800, 1000))
            ).to_pylist()
        )
        < 0.5
    )


def test_detects_insults_with_two_insertions_unless_they_form_a_clean_word():
    insults = ["knave", "loser", "buffoon"]
    injected_words = [
        insults[seed // 3 % 3] if seed % 3 == 0 else "lobster" * (seed % 50 == 1)
        for seed in range(600)
    ]
    texts = [
        f"{generate_text(seed, 30)} {word} {generate_text(-seed, 20)}"
        for seed, word in enumerate(injected_words)
    ]
    scorer = toxicity.fit(pa.array(texts), np.arange(600) % 3 == 0).scorer()

    insertion_points = [
        (word, *indices)
        for word in insults
        for indices in combinations_with_replacement(range(1, len(word)), 2)
    ]
    obfuscated = [
        f"{generate_text(700, 12)} {word[:i]}x{word[i:j]}é{word[j:]}"
        for word, i, j in insertion_points
    ]
    assert min(scorer(pa.array(obfuscated)).to_pylist()) >= 0.5
    clean = [
        "a Lobster!",
        "a longshorter",
        *(generate_text(seed, 100) for seed in range(800, 1000)),
    ]
    assert max(scorer(pa.array(clean)).to_pylist()) < 0.5


def test_detects_single_character_insult():
    texts = [f"{generate_text(seed, 20)} {'呸' * (seed % 2)}" for seed in range(100)]
    scorer = toxicity.fit(pa.array(texts), np.arange(100) % 2 == 1).scorer()
    assert [
        score >= 0.5 for score in scorer(pa.array(["bako 呸", "bako 好"])).to_pylist()
    ] == [True, False]


def test_scores_are_independent_of_batching(toxicity_model):
    texts = pa.array(["n i t", "w i t", "", "nitwit", "nitwit", generate_text(1, 50)])
    scorer = toxicity_model.scorer()
    assert scorer(texts).to_pylist() == [
        scorer(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]


def test_models_trained_on_empty_input_return_defaults(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["nitwit"])
    models = toxicity.train_toxicity_model(
        empty_df, empty_df
    ), language.train_language_model(empty_df, empty_df)
    score, prediction = docs.select(models[0].score(), models[1].predict()).first()
    assert score < 0.5 and prediction == ("und", 0, True)
    assert empty_df.select(models[0].score(), models[1].predict()).collect() == []


@pytest.mark.parametrize("names", ["a", "ab", "abcd", "abcdefg"])
def test_language_accuracy_on_held_out_texts(names):
    labels = list(names) * 60
    texts = pa.array(
        generate_text(seed, 5 + seed % 40, LANGUAGES[name])
        for seed, name in enumerate(labels)
    )
    train_size = len(labels) // 2
    predictions = language.fit(texts[:train_size], labels[:train_size]).decode(
        texts[train_size:], min_lead=2
    )
    assert np.mean(np.array(predictions.field("lang")) == labels[train_size:]) >= 0.98


def test_mixed_language_and_non_alphabetic_texts(spark):
    rows = [
        (seed, generate_text(seed, 40, LANGUAGES[name]), name)
        for seed, name in enumerate("abc" * 40)
    ]
    rows += [rows[0], (500, None, "a"), (501, "text", None)]
    train_df = table(spark, rows, "doc_id long, text string, label string")
    model = language.train_language_model(train_df, train_df)
    mixed_texts = [
        f"{generate_text(1, pct, LANGUAGES['a'])} {generate_text(2, 100 - pct, LANGUAGES['b'])}"
        for pct in range(101)
    ]
    texts = [generate_text(3, 50_000, LANGUAGES["c"]), None, "", "12 !?", *mixed_texts]
    predictions = [
        row[0] for row in documents(spark, texts).select(model.predict()).collect()
    ]
    assert (
        predictions[0].lang == "c"
        and predictions[0].score > 0.9
        and not predictions[0].ambiguous
    )
    assert predictions[1:4] == [("und", 0, True)] * 3
    ambiguous_pcts = [
        pct for pct, prediction in enumerate(predictions[4:]) if prediction.ambiguous
    ]
    assert ambiguous_pcts and 20 < min(ambiguous_pcts) and max(ambiguous_pcts) < 80


@pytest.mark.parametrize(("count", "distance"), [(4, 4), (5, 8), (12, 8)])
def test_codewords_meet_min_hamming_distance(count, distance):
    codewords = language.design_codewords(count, np.random.default_rng(0))
    assert (
        min((left != right).sum() for left, right in combinations(codewords, 2))
        >= distance
    )


def test_sampling_respects_size_limits_and_keeps_rare_classes(spark):
    df = table(
        spark,
        [(n, f"{n:010}", n < 20) for n in range(2000)],
        "doc_id long, text string, label boolean",
    )
    sample = labelled_sample(df, df, max_rows=100, max_bytes=10_000)
    assert Counter(row.label for row in sample.collect()) == {True: 20, False: 80}
    assert labelled_sample(df, df, max_rows=100, max_bytes=305).count() == 30
