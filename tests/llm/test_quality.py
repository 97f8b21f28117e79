"""The quality model on made-up ratings that the text explains."""

import random

from skein.llm.quality import fit_grades, grade_documents, select_good


def made_up_documents(count, seed):
    draw = random.Random(seed)
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for key in range(count):
        words, kind = draw.choices(plain, k=draw.randint(20, 80)), draw.choice([0, 1, 2, 2, 2])
        if kind == 0:
            words[3:3] = ["grumblefool", "nastyface"]
        if kind == 1:
            words = [f"{word}###" for word in words]
        rows.append((key, " ".join(words), kind))
    return rows


def test_held_out_accuracy_and_order(spark):
    rated, fresh = made_up_documents(600, 1), made_up_documents(200, 2)
    table = spark.createDataFrame([r[:2] for r in rated], "doc_id bigint, text string")
    grades = spark.createDataFrame([(r[0], r[2]) for r in rated], "doc_id bigint, grade int")
    model = fit_grades(table, grades)
    got = grade_documents(spark.createDataFrame([(k, t, g, "x") for k, t, g in fresh],
                                                "doc_id bigint, text string, grade int, expected_grade string"), model)
    rows = got.collect()
    assert sum((r.top_grade_probability >= .5) == (r.grade == 2) for r in rows) >= .95 * len(rows)
    means = [sum(r.expected_grade for r in rows if r.grade == g) / sum(r.grade == g for r in rows) for g in range(3)]
    assert means[0] < .6 < means[1] < 1.5 < means[2]


def test_selection_with_odd_rows(spark):
    rows = made_up_documents(400, 3)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5000, ""), (5001, "a " * 30000)],
                                 "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(g != 1), int(g == 0)) for k, _, g in rows] + [(None, 1, 0), (3, None, None)],
                                   "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in select_good(docs, labels).collect()}
    good = {k for k, _, g in rows if g == 2}
    assert len(kept & good) >= .95 * len(good)
    assert len(kept & ({k for k, _, g in rows} - good)) <= 5
    assert select_good(docs.limit(0), labels).collect() == []
    assert select_good(docs, labels.limit(0)).count() == docs.count()
