"""Held-out accuracy of the text classifiers, and their behaviour on odd input."""

import numpy as np
import pytest

from boxline.llm import labelled, quality, queries, toxicity


def ranked_right(rows):
    """Share of (1, 0) pairs in which the row labelled 1 scores higher."""
    ones, zeros = ([r.score for r in rows if r.label == c] for c in (1, 0))
    return np.mean([[a > b for b in zeros] for a in ones])


@pytest.mark.parametrize("query,label,least", [("toxicity_scores", "toxic", 0.93), ("quality_scores", "quality", 0.99)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    scored = getattr(queries, query)(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumnRenamed(label, "label")
    rows = scored.join(labels, "doc_id").where("held_out").select("score", "label", "predicted").collect()
    assert ranked_right(rows) >= least
    assert np.mean([r.predicted == r.label for r in rows]) >= 0.95


@pytest.mark.parametrize("query", ["toxicity_scores", "quality_scores"])
def test_every_row_gets_a_score(spark, odd, query):
    rows = getattr(queries, query)(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("method", [toxicity, quality])
def test_odd_texts_and_missing_labels(spark, method):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 1), (3, "a " * 300_000, 2), (None, "b\x01 c", 3)],
                                 "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    one = spark.createDataFrame([(3, 1, 1), (2, None, None)], "doc_id long, toxic int, quality int")
    for labels in (none, one):
        scores = [r[0] for r in docs.select(method.score(docs, method.fit(docs, labels))).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(method.score(docs, method.fit(docs, one))).collect() == []


def test_best_threshold_lies_in_the_gap():
    margins, labels = np.array([-2.0, -1.0, 1.0, 3.0]), np.array([0.0, 0.0, 1.0, 1.0])
    assert labelled.best_threshold(margins, labels) == 0.0
    mixed = np.array([0.0, 1.0, 0.0, 1.0])
    assert labelled.best_threshold(margins, mixed, false_alarm=5.0) == 2.0


def test_coordinate_descent_reaches_the_margin():
    """Separable rows end with a margin of one, and the weights are a sum of the rows."""
    rows = [(np.array([0]), np.array([1.0])), (np.array([1]), np.array([1.0]))]
    weight, bias = quality.dual_coordinate_descent(rows, np.array([1.0, -1.0]), 2, np.array([10.0, 10.0]), 200)
    assert abs(weight[0] + bias - 1) < 1e-3 and abs(weight[1] + bias + 1) < 1e-3


def test_features_of_a_text_do_not_depend_on_its_neighbours():
    texts = [b"One two  THREE!! three three 12%", b"", b"x", b"a | b | c d"]
    number, feature = quality.text_features(texts)
    for n, text in enumerate(texts):
        assert sorted(feature[number == n]) == sorted(quality.text_features([text])[1])


def test_control_characters_do_not_split_a_text():
    texts = [b"one two", b"a \x01 b", b"three four"]  # the control character is made up for the test
    number, feature = quality.text_features(texts)
    assert set(number) == {0, 1, 2}
    for n, text in enumerate(texts):
        assert sorted(feature[number == n]) == sorted(quality.text_features([text])[1])
    model = quality.train(texts * 4, np.array([1.0, 0.0, 1.0] * 4))
    assert np.allclose(model.scores(texts), [model.scores([t])[0] for t in texts])


def test_copies_of_a_text_take_one_place_in_the_sample(spark):
    """Ten copies each of 4000 texts, one row of them repeated: every distinct text is learned, once."""
    rows = [(10 * n + copy, f"text {n}", n % 2) for n in range(4000) for copy in range(10)]
    docs = spark.createDataFrame([r[:2] for r in rows + rows[:1] * 5], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows], "doc_id long, toxic int")
    found = labelled.labelled_texts(docs, labels, "toxic").collect()
    assert len(found) == len({r.text for r in found}) == 4000 and sum(r.label for r in found) == 2000
    assert all(int(r.text.split()[1]) % 2 == r.label for r in found)


@pytest.mark.parametrize("method,label", [(toxicity, "toxic"), (quality, "quality")])
def test_words_of_every_labelled_text_are_learned(spark, method, label):
    """Each text labelled 1 has a word of its own kind; all 2000 kinds are told from ordinary words."""
    rows = [(n, f"w{n // 2}x{n % 2} w{n // 2}x{n % 2} common {'words' if n % 2 else 'terms'}", n % 2) for n in range(8000)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, value) for i, _, value in rows], f"doc_id long, {label} int")
    scored = docs.select("doc_id", method.score(docs, method.fit(docs, labels)).alias("score")).collect()
    assert ranked_right([type("Row", (), {"score": r.score, "label": r.doc_id % 2}) for r in scored[:400]]) > 0.99


def test_parts_are_averaged_by_their_texts(spark):
    rows = spark.createDataFrame([(f"{n}", n % 2) for n in range(1000)], "text string, label int").repartition(7)
    mean = labelled.mean_over_parts(rows, lambda texts, values: np.full(70_000, np.mean([int(t) for t in texts])))
    assert mean.shape == (70_000,) and np.allclose(mean, 499.5)


def test_few_other_rows_pass_for_chosen_ones(spark):
    rows, chosen = spark.range(200_000).toDF("id"), spark.range(0, 200_000, 10).toDF("id")
    passed = {r.id for r in labelled._likely_in(rows, chosen, "id").collect()}
    assert passed.issuperset(range(0, 200_000, 10)) and len(passed) < 40_000
