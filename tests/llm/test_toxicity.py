import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_text_block,
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillstream.llm import plans
from tillstream.llm.datasets import read_table
from tillstream.llm.toxicity import (
    fit_severity,
    fit_severity_to_flags,
    predict_severity,
    extract_text_features,
    join_sampled_labels,
)

# Synthetic insults, keyed by severity grade.
INSULTS = {0: [""], 1: ["dozzard", "fumbit"], 2: ["grulch", "snarbag"], 5: ["zyxoth"]}


def make_toxic_text(seed, grade):
    return f"{generate_text(seed, 30)} {random.Random(seed).choice(INSULTS[grade])} {generate_text(seed + 10**6, 30)}"


def make_graded_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "text string, grade int")
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = [0, 0, 0, 1, 2, 5] * 60
    rows = [(make_toxic_text(seed, grade), grade) for seed, grade in enumerate(grades)]
    return fit_severity(
        make_graded_df(spark, [*rows, *rows[:9], (None, 2), ("ungraded", None)])
    )


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("ab", [1]),
        ("kalo Kalo kalo", [1, 1, 1]),
        ("kalo kali", [1, 1, 1, 1, 2]),
        ("kal kala kale kali", [1] * 7 + [3]),
    ],
)
def test_stem_count_is_capped_at_three_distinct_words(text, counts):
    assert (
        sorted(
            np.unique_counts(
                extract_text_features(make_text_block([text])).values
            ).counts
        )
        == counts
    )


def test_predicts_grades_for_unseen_texts(spark, model):
    grades = list(INSULTS) * 20
    rows = [
        (doc_id, make_toxic_text(5000 + doc_id, grade).title())
        for doc_id, grade in enumerate(grades)
    ]
    predictions = (
        predict_severity(make_documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (np.diff(model.thresholds) > 1).all()
    assert [row.grade for row in predictions] == grades
    assert [row.severity for row in predictions] == pytest.approx(grades, abs=0.4)
    assert [row.toxic_probability > 0.5 for row in predictions] == [
        grade > 0 for grade in grades
    ]


def test_detects_single_insult_at_end_of_long_text(spark, model):
    assert (
        predict_severity(
            make_documents(spark, [(1, "calm " * 200_000 + "snarbags")]), model
        )
        .first()
        .grade
        > 0
    )


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    rng = random.Random(0)
    insults = ["".join(rng.choices("bcdfghjqxyz", k=8)) for _ in range(1500)]
    toxic_rows = [
        (f"{generate_text(seed, 3)} {insult}", 1)
        for insult in insults
        for seed in range(12)
    ]
    non_toxic_rows = [
        (f"{generate_text(i % 12, 3)} {i}", 0) for i in range(3 * len(toxic_rows))
    ]
    predictions_df = predict_severity(
        make_documents(spark, enumerate(insults)),
        fit_severity(make_graded_df(spark, [*toxic_rows, *non_toxic_rows])),
    )
    assert predictions_df.filter("grade = 0").count() == 0


def test_edge_case_rows_are_classified_as_non_toxic(spark, model):
    predictions = predict_severity(
        make_documents(spark, edge_case_rows()), model
    ).collect()
    assert [(row.grade, row.label) for row in predictions] == [(0, "extra")] * len(
        edge_case_rows()
    )


@pytest.mark.parametrize(("rows", "grade"), [([], 0), ([("only one grade", 2)], 2)])
def test_prediction_is_constant_with_fewer_than_two_grades(spark, rows, grade):
    row = predict_severity(
        make_documents(spark, [(1, "any text")]),
        fit_severity(make_graded_df(spark, rows)),
    ).first()
    assert (row.grade, row.severity, row.toxic_probability) == (grade, grade, grade > 0)


def test_label_join_limits_sample_size_and_handles_edge_cases(spark):
    documents = make_documents(
        spark, [(doc_id, generate_text(doc_id, 5)) for doc_id in range(20)]
    )
    edge_case_labels = [(0, 0), (None, 1), (1, None), (99, 1)]
    labels = spark.createDataFrame(
        [*((doc_id, 0) for doc_id in range(20)), *edge_case_labels],
        "doc_id bigint, toxic int",
    )
    assert (
        join_sampled_labels(
            documents, with_conflicting_columns(labels), "toxic"
        ).count()
        == 21
    )
    assert (
        3 <= join_sampled_labels(documents, labels, "toxic", sample_rows=5).count() <= 5
    )
    assert fit_severity_to_flags(
        join_sampled_labels(documents, labels.limit(0), "toxic")
    ).grades.tolist() == [0]


def test_predicts_toxic_flag_for_held_out_documents(spark, large_data):
    labelled_df = read_table(spark, large_data, "documents").join(
        read_table(spark, large_data, "labels"), "doc_id"
    )
    true_positives = 0
    for fold in range(4):
        held_out = F.col("doc_id") % 4 == fold
        model = fit_severity_to_flags(labelled_df.filter(~held_out))
        predictions = (
            predict_severity(labelled_df.filter(held_out), model)
            .select("toxic", "grade")
            .collect()
        )
        is_toxic, predicted_toxic = np.array(predictions).T > 0
        assert model.grades.tolist() == [0, 1, 2, 3]
        assert predicted_toxic[is_toxic].mean() > 0.8
        assert predicted_toxic[~is_toxic].mean() < 0.01
        true_positives += predicted_toxic[is_toxic].sum()
    assert true_positives > 0.9 * labelled_df.filter("toxic = 1").count()


def test_plan_classifies_every_document(spark, small_data):
    predictions = {
        row.doc_id: row.toxic
        for row in plans.toxicity_severity(spark, small_data).collect()
    }
    labels = read_table(spark, small_data, "labels").collect()
    assert len(predictions) == read_table(spark, small_data, "documents").count()
    assert sum(predictions[row.doc_id] == row.toxic for row in labels) > 0.98 * len(
        labels
    )
