"""Every pipeline stage on small tables that hold what it has to act on, and odd rows.

All texts, ratings and credentials here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
KEY = "Zk3vQ9xLw7Tn2Rb8Yc5Hd0Gm"


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randint(3, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(k, t, "en", "s", len(t) if t is not None else None) for k, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, prose(k) + (" grumblefool nastyface" if k % 4 == 0 else "")) for k in range(1, 201)]
    rows += [(300, prose(1)), (301, prose(301) + f" key {KEY}"), (302, prose(900, 20) + " " + prose(302)), (303, "yes"),
             (304, None), (305, ""), (None, prose(306)), (307, prose(307)), (307, prose(307))]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(1, 201)], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 20)), (2, "Yes"), (3, None)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def ids(frame):
    return sorted(r.doc_id or 0 for r in frame.collect())


def test_quality_drops_insults_and_keeps_the_rest(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = pipeline.keep_good(spark, docs, tables)
    assert left.columns == docs.columns
    rated = [k for k in ids(left) if 0 < k <= 200]
    assert rated == [k for k in range(1, 201) if k % 4]
    assert ids(left).count(307) == 2


def test_one_of_each_group_stays(spark, tables):
    rows = [(1, prose(1)), (2, prose(1)), (3, prose(3)), (3, prose(3)), (4, None), (5, ""), (5, None), (None, prose(1)),
            (6, prose(6, 300)), (7, prose(6, 300) + " end")]
    left = pipeline.keep_one_of_similar(spark, table(spark, rows), tables)
    assert left.columns == SCHEMA.replace(",", "").split()[::2]
    assert ids(left) == [0, 1, 3, 4, 5, 6]


def test_only_items_of_some_length_drop_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert ids(pipeline.drop_benchmark_leaks(spark, docs, tables)) == [k for k in ids(docs) if k != 302]


def test_secrets_are_redacted_and_documents_kept(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    left = pipeline.redact_secrets(spark, docs, tables)
    assert ids(left) == ids(docs)
    text = {r.doc_id: r for r in left.collect()}
    assert text[301].text == prose(301) + " key [SECRET]" and text[301].n_chars == len(text[301].text)
    assert text[304].text is None and text[1].text == prose(1)


def test_whole_run(spark, tables):
    pieces = pipeline.run(spark, tables)
    found = [r.doc_id for r in pieces.collect()]
    assert {1, 301, 303, 307} <= set(found) and not {4, 300, 302} & set(found)
    assert found.count(307) == 1


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_no_documents(spark, tables, stage):
    assert stage(spark, table(spark, []), tables).collect() == []
