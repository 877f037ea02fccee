"""Toxicity features and held-out accuracy. The insults are synthetic test data."""

import pyarrow as pa
import pytest

from farelake.llm import toxicity
from farelake.llm.toxicity_features import FEATURES, LEXICON_SCHEMA, dense_features
from tests.comparing import assert_same_rows
from tests.llm.corpus import generate_text, read_rows


@pytest.mark.parametrize("query", ["toxicity_scores"])
def test_every_document_gets_a_probability(answer, corpus_dir):
    assert_same_rows(
        [row[:1] for row in answer.rows], read_rows(corpus_dir, "documents", "doc_id")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in answer.rows
    )


@pytest.mark.parametrize("query, corpus", [("toxicity_scores", "sample")])
def test_held_out_recall_precision_and_brier_score_meet_thresholds(answer, corpus_dir):
    labels = dict(read_rows(corpus_dir, "labels", "doc_id", "toxic"))
    held_out = [
        (row, labels[row.doc_id])
        for row in answer.rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and label for row, label in held_out)
    assert true_positives >= 0.7 * sum(label for _, label in held_out)
    assert true_positives >= 0.8 * sum(row.predicted for row, _ in held_out)
    assert (
        sum((row.score - label) ** 2 for row, label in held_out) / len(held_out) < 0.05
    )


def test_features_capture_obfuscation_pronouns_and_shouting():
    texts = [
        "",
        "YOU 1d10t!!",
        "idiot",
        "your plan is blorfish",
        "a calm remark",
        "stuuuupid",
    ]
    lexicon = pa.table([["5blorf"], [20.0]], schema=LEXICON_SCHEMA)
    rows = [
        dict(zip(FEATURES, row)) for row in dense_features(pa.array(texts), lexicon)
    ]
    empty, shouted, seed_only, learned, neutral, elongated = rows
    assert not any(empty.values())
    assert (
        shouted["seed_density"]
        == shouted["obfuscation_rate"]
        == shouted["shouting_rate"]
        == 0.5
    )
    assert (shouted["capital_rate"], shouted["exclamation_rate"]) == (3 / 11, 2 / 11)
    assert [
        row["second_person_proximity"] for row in (shouted, seed_only, learned)
    ] == [1, 0, 1 / 3]
    assert (learned["sure_stem_density"], learned["sure_word_density"]) == (0.25, 0)
    assert [name for name, value in neutral.items() if value] == ["log_words"]
    assert elongated["seed_density"] == 1


def test_learns_new_toxic_terms_from_labels(table):
    def make_text(i: int) -> str:
        insults = " ".join(
            f"blorf{suffix}{chr(97 + i % 26)}" for suffix in ("ig", "ung", "er")
        )
        return f"{generate_text(i, 60)} {insults if i % 5 == 0 else ''}"

    docs = table("documents", [(i, make_text(i)) for i in range(400)])
    labels = table("labels", [(i, int(i % 5 == 0)) for i in range(300)])
    model = toxicity.train(docs, labels, max_examples=250, n_trees=4)
    non_toxic_df = toxicity.drop_toxic(docs.where("doc_id >= 300"), model)
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        i for i in range(300, 400) if i % 5
    ]


def test_single_class_labels_fall_back_to_seed_words(table):
    docs = table("documents", [(1, "what an idiot"), (2, "what an idea"), (3, None)])
    model = toxicity.train(docs, table("labels", [(2, 0), (3, None)]))
    assert sorted(row.doc_id for row in toxicity.drop_toxic(docs, model).collect()) == [
        2,
        3,
    ]
