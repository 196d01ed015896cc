"""Classifier tests. The languages, insults, obfuscations and low-quality texts are synthetic."""

import itertools
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import queries
from kithgraph.llm.deobfuscation import (
    fit_character_model,
    build_lattice,
    restore_texts,
)
from kithgraph.llm.language import (
    LanguageModel,
    build_codebook,
    fit_language_model,
    identify_languages,
    drop_ambiguous_languages,
)
from kithgraph.llm.quality import score_quality
from kithgraph.llm.toxicity import fit_toxicity_model, score_toxicity
from kithgraph.llm.training import fit_logistic, sample_by_label, sigmoid
from tests.llm.corpora import (
    SYLLABLES_BY_LANG,
    conflicting_columns_preserved,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, stored_rows

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "i d i o t": "idiot",
    "I.D.I.O.T.": "idiot",
    "idiooooot!!": "idiot",
    "$tup1d": "stupid",
    "stu-pid": "stupid",
    "l 0 s 3 r": "loser",
    "w0rthle$$": "worthless",
    "worthlesssss": "worthless",
    "stu pid": "stupid",
    "1d1 0t": "idiot",
    "wor thl ess": "worthless",
}


def labels_table(spark, label_column, labels):
    return spark.createDataFrame(list(labels), f"doc_id BIGINT, {label_column} INT")


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    model = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5), penalty=0.1
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0, 0.5], abs=0.07)


def test_training_sample_is_bounded_balanced_and_weighted(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = docs.selectExpr(
        "doc_id", "CASE WHEN doc_id < 20 THEN 1 WHEN doc_id < 4020 THEN 0 END AS label"
    )
    sample = sample_by_label(docs.union(docs), labels, max_rows=200)
    assert to_multiset(sample.select("label", "weight")) == {
        (0, 40.0): 100,
        (1, 1.0): 20,
    }


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(5)
    rows = [
        (n, random_text(rng, rng.randint(3, 80), lang), lang)
        for n, lang in enumerate(list(SYLLABLES_BY_LANG) * 40)
    ]
    return fit_language_model(
        documents(spark, rows + edge_case_rows()), max_training_rows=120
    )


def test_identifies_languages_of_unseen_texts(spark, language_model):
    rng = random.Random(6)
    input_rows = [
        (n, random_text(rng, 6, lang).title(), lang, None)
        for n, lang in enumerate(list(SYLLABLES_BY_LANG) * 25)
    ]
    docs = with_conflicting_columns(
        documents(spark, input_rows + edge_case_rows()), "score"
    )
    rows = identify_languages(docs, language_model).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        input_rows + edge_case_rows()
    ) and conflicting_columns_preserved(rows)
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.ambiguous) == ("und", 0, True)
        elif row.doc_id != -(2**63):
            assert (
                row.lang_pred == row.lang and 0.5 < row.score <= 1 and not row.ambiguous
            )
    unambiguous_docs = drop_ambiguous_languages(docs, language_model)
    assert unambiguous_docs.columns == docs.columns and unambiguous_docs.count() == sum(
        not row.ambiguous for row in rows
    )


def test_language_prediction_uses_full_text_and_flags_even_mix_as_ambiguous(
    language_model,
):
    rng = random.Random(8)
    prefixed_text = random_text(rng, 2000, "aa") + " " + random_text(rng, 20_000, "dd")
    assert (
        language_model.predict(pa.array([prefixed_text]), 0.1)[0]["lang_pred"].as_py()
        == "dd"
    )
    mixed_texts = pa.array(
        [
            f"{random_text(rng, num_words, 'bb')} {random_text(rng, 400 - num_words, 'cc')}"
            for num_words in range(0, 401, 2)
        ]
    )
    ambiguous_flags = (
        language_model.predict(mixed_texts, 0.1).field("ambiguous").to_pylist()
    )
    assert any(ambiguous_flags[50:150]) and not any(
        ambiguous_flags[:30] + ambiguous_flags[-30:]
    )


@pytest.mark.parametrize("languages", [4, 6, 30])
def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits(languages):
    codewords = build_codebook(languages)
    min_distance = min((a != b).sum() for a, b in itertools.combinations(codewords, 2))
    margins = np.where(codewords, 3.0, -3.0)
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel([], codewords, np.ones(codewords.shape), None)
    assert min_distance >= 4 and model.decode(margins).argmax(1).tolist() == list(
        range(languages)
    )

    margins[:, (min_distance - 1) // 2 : min_distance - 1] *= -1
    model.reliability[:, : min_distance - 1] = 0.001
    assert model.decode(margins).argmax(1).tolist() == list(range(languages))


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0, True)), ("aa", ("aa", 1, False))]
)
def test_language_model_handles_fewer_than_two_languages(spark, lang, expected):
    docs = documents(spark, [(1, "kata", lang)])
    model = fit_language_model(docs)
    assert identify_languages(docs, model).first()[4:] == expected
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(9)
    keywords = [word for insult in INSULTS * 20 for word in (insult, "good", "book")]
    rows = [
        (n, f"{random_text(rng, 20)} {word} {random_text(rng, 20)}")
        for n, word in enumerate(keywords)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(240)] + [
        (None, 1),
        (9000, None),
        (9001, 0),
        (0, 1),
        (10**9, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + edge_case_rows()), labels_table(spark, "toxic", labels)
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, toxicity_model):
    expected = {
        f"Kata {obfuscated} nami, 42.": f"kata {original} nami"
        for obfuscated, original in OBFUSCATIONS.items()
    }
    expected |= {
        "Good book!": "good book",
        "a b": "a b",
        "12 + 3": "",
        "": "",
        None: "",
    }
    restored = restore_texts(
        documents(spark, list(enumerate(expected))), toxicity_model.characters
    )
    assert {row.text: row.restored for row in restored.collect()} == expected


def test_deobfuscation_resolves_non_letter_tokens_and_ambiguous_fragments_by_cost(
    spark,
):
    model = fit_character_model(
        documents(spark, list(enumerate(["lo kata loser idiot ass idi nami"] * 50)))
    )
    expected = {
        "@$$": "ass",
        "4 5 5": "ass",
        "idi 07": "idiot",
        "lo ser": "loser",
        "l0 ser": "loser",
    }
    expected |= {"lo s er": "loser", "lo kata": "lo kata", "idi 2024": "idi"}
    restored = model.restore(
        pa.array([f"kata {obfuscated} nami" for obfuscated in expected])
    )
    assert restored.to_pylist() == [
        f"kata {original} nami" for original in expected.values()
    ]


def test_fragments_are_not_joined_across_texts(toxicity_model):
    texts = ["kata stu", "pid nami", "i d", "i o", "t"]
    assert toxicity_model.characters.restore(pa.array(texts)).to_pylist() == texts


def test_character_model_counts_all_occurrences_with_low_max_grams(spark):
    texts = [random_text(random.Random(seed), 50) for seed in range(20)]
    model = fit_character_model(documents(spark, list(enumerate(texts))), max_grams=30)
    char_counts = Counter(" ".join(texts) + " ")
    assert [model.probability(char) for char in char_counts] == pytest.approx(
        [count / char_counts.total() for count in char_counts.values()], rel=0.01
    )
    for context in (model.START, "  k", "kat", "xyz"):
        assert sum(
            model.probability(context + chr(code)) for code in range(256)
        ) == pytest.approx(1)


def test_character_model_too_large_to_broadcast_gives_same_results(
    spark, toxicity_model
):
    rng = random.Random(12)
    texts = [
        f"{random_text(rng, 9, lang)} {word} ka"
        for word in [*INSULTS, *OBFUSCATIONS]
        for lang in SYLLABLES_BY_LANG
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows()]), "score", "digest"
    )
    broadcast_model = fit_character_model(docs)
    join_model = fit_character_model(docs, max_grams=30)
    assert join_model.probability("idio") == broadcast_model.probability("idio")
    for transform in (
        restore_texts,
        lambda df, char_model: score_toxicity(
            df, replace(toxicity_model, characters=char_model)
        ),
    ):
        broadcast_rows, join_rows = (
            transform(docs, model).collect() for model in (broadcast_model, join_model)
        )
        assert Counter(map(repr, broadcast_rows)) == Counter(map(repr, join_rows))


@pytest.mark.parametrize(
    "observed", ["1d10t", "s t*p1d", "l00se-rr", "k4-t4!n1", "b00ook", "1d1\t0t\tka"]
)
def test_viterbi_finds_minimum_cost_path(toxicity_model, observed):
    model = toxicity_model.characters

    def compute_path_cost(path):
        state, total_cost = model.START, 0.0
        for candidate, channel_cost in [*path, (" ", 0.0)]:
            state, model_cost = model.step(state + candidate)
            total_cost += channel_cost + model_cost
        return total_cost

    best_path = min(itertools.product(*build_lattice(observed)), key=compute_path_cost)
    assert (
        model.decode(observed).split()
        == "".join(candidate for candidate, _ in best_path).split()
    )


def test_detects_insults_in_obfuscated_and_long_texts(spark, toxicity_model):
    rng = random.Random(10)
    toxic_texts = [
        f"{random_text(rng, 30)} {word} {random_text(rng, 5)}"
        for word in [*OBFUSCATIONS, *INSULTS]
    ]
    toxic_texts.append(random_text(rng, 50_000) + " l0ser")
    input_rows = [
        *enumerate(toxic_texts),
        *((100 + n, random_text(rng, 300)) for n in range(30)),
        *edge_case_rows(),
    ]
    rows = score_toxicity(
        with_conflicting_columns(documents(spark, input_rows), "score"), toxicity_model
    ).collect()
    assert len(rows) == len(input_rows) and conflicting_columns_preserved(rows)
    assert all(
        row.predicted == (row.score >= 0.5) == (row.text in toxic_texts) for row in rows
    )
    assert score_toxicity(documents(spark, []), toxicity_model).collect() == []


def test_toxicity_model_learns_all_insults_in_large_vocabulary(spark):
    rng = random.Random(13)
    insults = ["".join(rng.sample("bcdfghjlpqvwxyz", 10)) for _ in range(200)]
    rows = list(enumerate(text for insult in insults * 20 for text in (insult, "good")))
    docs = documents(
        spark, [(doc_id, f"{random_text(rng, 5)} {word}") for doc_id, word in rows]
    )
    model = fit_toxicity_model(
        docs,
        labels_table(
            spark, "toxic", [(doc_id, int(word != "good")) for doc_id, word in rows]
        ),
    )
    scores = model.predict(
        pa.array([f"kata nami {word}" for word in [*insults, "good"]])
    ).to_pylist()
    assert {f"{insult} " for insult in insults} <= set(model.cues["term"].to_pylist())
    assert min(scores[:-1]) > 0.5 > scores[-1]


def test_toxicity_falls_back_to_prior_without_both_classes(spark):
    docs = documents(spark, [(1, "kata"), (2, None)])
    unlabelled_model = fit_toxicity_model(
        docs.limit(0), labels_table(spark, "toxic", [])
    )
    assert {row.score for row in score_toxicity(docs, unlabelled_model).collect()} == {
        0.5
    }
    negative_only_model = fit_toxicity_model(
        docs, labels_table(spark, "toxic", [(1, 0)])
    )
    assert {
        row.predicted for row in score_toxicity(docs, negative_only_model).collect()
    } == {0}


def test_co_training_learns_unlabelled_pattern_from_other_view(spark):
    """Only uppercase text is labelled low quality. The page view identifies repetitive text by its shared source."""
    rng = random.Random(11)

    def make_repetitive_text():
        return " ".join(word for word in random_text(rng, 8).split() for _ in range(5))

    clean_rows = [(n, random_text(rng, 40) + ".", "aa", "books") for n in range(300)]
    uppercase_rows = [
        (300 + n, random_text(rng, 40).upper(), "aa", "spam") for n in range(100)
    ]
    repetitive_rows = [
        (400 + n, make_repetitive_text(), "aa", "spam") for n in range(100)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, clean_rows + uppercase_rows + repetitive_rows + edge_case_rows()
        ),
        "score",
        "page",
    )
    labels = labels_table(
        spark,
        "quality",
        [(n, int(n < 300)) for n in range(0, 400, 4)] + [(None, 0), (1, None)],
    )

    def mean_repetitive_score(rows):
        return np.mean(
            [row.content_score for row in rows if row.doc_id in range(400, 500)]
        )

    baseline, co_trained = (
        score_quality(docs, labels, exchanges=num_rounds).collect()
        for num_rounds in (0, 2)
    )
    assert (
        mean_repetitive_score(co_trained) < 0.1
        and mean_repetitive_score(baseline) > 0.5
    )
    assert Counter(row.doc_id for row in co_trained) == Counter(
        [*range(500), *(row[0] for row in edge_case_rows())]
    )
    assert all(
        row.predicted == (row.doc_id < 300)
        for row in co_trained
        if row.doc_id in range(500)
    )
    assert all(0 <= row.score <= 1 for row in co_trained)


def test_quality_scoring_handles_empty_input_and_missing_labels(spark):
    docs = documents(spark, [(1, "kata"), (2, None)])
    empty_labels = labels_table(spark, "quality", [])
    assert score_quality(docs.limit(0), empty_labels).collect() == []
    assert {row.score for row in score_quality(docs, empty_labels).collect()} == {0.5}
    assert {
        row.predicted
        for row in score_quality(
            docs, labels_table(spark, "quality", [(1, 0)])
        ).collect()
    } == {0}


def test_queries_meet_accuracy_thresholds_on_held_out_documents(spark, medium_dir):
    languages = {row[0]: row[2] for row in stored_rows(medium_dir, "documents")}
    labels = stored_rows(medium_dir, "labels")
    cases = [
        (queries.document_languages, "lang_pred", languages, 0.98),
        (queries.quality_scores, "predicted", {row[0]: row[1] for row in labels}, 0.95),
        (
            queries.toxicity_scores,
            "predicted",
            {row[0]: row[2] for row in labels},
            0.95,
        ),
    ]
    for query, column, ground_truth, min_accuracy in cases:
        rows = query(spark, medium_dir).collect()
        assert {row[:2] for row in rows} == {
            (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in languages
        }
        eval_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
        assert (
            np.mean([row[column] == ground_truth[row.doc_id] for row in eval_rows])
            >= min_accuracy
        )
