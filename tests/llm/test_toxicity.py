"""Tests for text normalization and lexicon scoring and fitting. The insults are synthetic."""

from collections import Counter

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillroll.llm import queries
from tillroll.llm.kernels.folding import fold
from tillroll.llm.tables import load
from tillroll.llm.toxicity import Lexicon, drop_toxic, fit_lexicon, score_toxicity


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text, folded",
    [
        ("You IDIOT!", " you idiot "),
        ("1d10t, id!ot; $tup1d b@st4rd", " idiot idiot stupid bastard "),
        (
            "іdіоt ＩＤＩＯＴ 𝐢𝐝𝐢𝐨𝐭 ídïo\u0301t id\u200biot",
            " idiot idiot idiot idiot idiot ",
        ),
        ("@someone paid $15 in 2024", " someone paid 15 in 2024 "),
        ("a\n\n\x00b", " a b "),
        ("", " "),
    ],
)
def test_fold_normalizes_text(text, folded):
    assert fold(["x", text, "9"]) == [" x ", folded, " 9 "]


def test_terms_match_whole_words_outside_exception_phrases(spark):
    exceptions = ["knee jerk", "jerk chicken", "a trash can"]
    lexicon = Lexicon({"jerk": 1, "you jerk": 2, "trash": 4}, exceptions)
    cases = {
        "jerk jerk": 2,
        "jerky trashed": 0,
        "You, J3RK!": 3,
        "a knee-jerk reply, jerk": 1,
        "you jerk chicken": 2,
        "trash in a trash can trash": 8,
    }
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(cases))), lexicon
    )
    assert [row.weight for row in scored_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_stem_counts_once_unless_longer_term_matches(spark):
    weights = {"scum*": 1, "scumb*": 2, "scumbag": 4, "you scumbag": 8, "*": 16}
    cases = {
        "scum, 5CUMMY": 2,
        "scumball": 2,
        "you scumbag": 12,
        "descum scu": 0,
        "scumble scummy pond scums": 1,
    }
    lexicon = Lexicon(weights, ["scumble", "pond scum*"])
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(cases))), lexicon
    )
    assert [row.weight for row in scored_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_fit_lexicon_learns_stems_from_rare_terms_only(spark):
    rare_terms = [f"grawlix{suffix}" for suffix in "abcdefghijklmnopqrst"]
    insults = rare_terms + ["jarna", "jarne", "jarni"] * 15
    rows = [
        (n, f"{generate_text(n, 40)} {word}")
        for n, word in enumerate(insults + [""] * 400)
    ]
    labels_df = create_labels_df(spark, [(n, int(n < len(insults))) for n, _ in rows])
    lexicon = fit_lexicon(create_documents_df(spark, rows), labels_df, Lexicon({}))
    assert set(lexicon.weights) == {"grawlix*", "jarna", "jarne", "jarni"}
    unseen_df = create_documents_df(
        spark,
        [(1, generate_text(1, 40) + " grawlixy"), (2, generate_text(2, 40) + " jarnu")],
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, lexicon).collect()] == [2]


def test_scores_are_length_normalized_and_edge_case_rows_are_not_toxic(spark):
    rows = make_edge_case_rows() + [
        (20, "You are an 1d10t."),
        (21, generate_text(1, 500) + " idiot"),
    ]
    scores = collect_rows(
        score_toxicity(create_documents_df(spark, rows)).select("doc_id", "score")
    )
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        1
        > dict(scores)[20]
        > 0.5
        > dict(scores)[21]
        > dict(scores)[1]
        == dict(scores)[5]
        > 0
    )
    non_toxic_rows = collect_rows(drop_toxic(create_documents_df(spark, rows)))
    assert Counter(non_toxic_rows) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in rows if row[0] != 20
    )


def test_fit_lexicon_learns_new_terms_without_overfitting_to_near_duplicates(spark):
    duplicated_text = f"{generate_text('copied', 60)} innocent bystander grawlix"
    rows = [
        (n, generate_text(n, 40) + (" grawlix" if n % 10 == 0 else ""))
        for n in range(100, 400)
    ]
    rows += [
        (n, replace_random_words(duplicated_text, n, n % 20 // 10))
        for n in range(1000, 1400, 10)
    ]
    labels = [(n, int(n % 10 == 0)) for n, _ in rows] + [
        (None, 1),
        (101, None),
        (100, 0),
        (1, 0),
    ]
    lexicon = fit_lexicon(
        create_documents_df(spark, rows + make_edge_case_rows()),
        create_labels_df(spark, labels),
        Lexicon({}),
    )
    unseen_df = create_documents_df(
        spark, [(1, generate_text(1, 50) + " GR4WLIX"), (2, "an innocent bystander")]
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, lexicon).collect()] == [2]


def test_lexicon_is_unchanged_without_training_examples(spark):
    assert (
        fit_lexicon(
            create_documents_df(spark, make_edge_case_rows()),
            create_labels_df(spark, []),
        )
        == Lexicon()
    )
    assert (
        fit_lexicon(create_documents_df(spark, []), create_labels_df(spark, [(1, 1)]))
        == Lexicon()
    )
    assert score_toxicity(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_without_seed_lexicon(spark, large_dir):
    documents_df = load(spark, large_dir)
    labels_df = load(spark, large_dir, "labels")
    lexicon = fit_lexicon(
        documents_df, labels_df.filter(~queries.is_held_out()), Lexicon({})
    )
    scored_df = score_toxicity(documents_df, lexicon).join(
        labels_df.filter(queries.is_held_out()), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.score >= 0.5) for row in scored_df.collect()
    )
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    scores = queries.toxicity_scores(spark, small_dir).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    labels = read_table_rows(small_dir, "labels", ("doc_id", "toxic"))
    flipped_labels_df = create_labels_df(
        spark, [(n, toxic ^ (n in held_out_ids)) for n, toxic in labels]
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    load(spark, small_dir).write.parquet(str(tmp_path / "documents.parquet"))
    recomputed_scores = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert held_out_ids and sorted(recomputed_scores) == sorted(scores)
