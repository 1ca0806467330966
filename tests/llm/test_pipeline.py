"""The stages of the corpus pipeline on small documents made up for the test, with columns named like the operators' own results."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spillway.llm.tables import share_code

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double, spans int, mix string, kept boolean, _key string, _text string"
WORDS = "river bank water level rain storm drain pipe outlet flow gauge north south bridge town field sample report value".split()


@pytest.fixture(scope="module")
def case(spark, tmp_path_factory):
    share_code(spark)
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(300):
        words = [rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(rng.randint(20, 80))]
        if i % 4 == 0:
            words += ["grubface", "mudbrain", "slimehead"] * 3
            rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    rows += [(500, rows[1][1]), (501, rows[1][1] + " more"), rows[2], (600, None), (601, ""), (602, "write to jane@example.com now, river bank"), (None, "rain on the river bank")]
    docs = spark.createDataFrame([(i, t, "en", f"s{n % 3}", len(t or ""), 0.5, 1, "m", True, "k", "t") for n, (i, t) in enumerate(rows)], COLUMNS)
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: -1 if i is None else i)


def test_each_stage_keeps_the_columns(spark, case):
    folder, docs = case
    calm = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert calm.columns == docs.columns
    assert sum(i % 4 == 0 for i in _ids(calm.where("doc_id < 300"))) <= 2 and calm.where("doc_id < 300 and doc_id % 4 <> 0").count() >= 222
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert single.columns == docs.columns and _ids(single) == [None, *range(300), 600, 601, 602]
    clean = corpus_pipeline.redact_personal_data(spark, docs, folder)
    texts = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and len(texts) == docs.select("doc_id").distinct().count()
    assert texts[602].text == "write to <email> now, river bank" and texts[602].n_chars == len(texts[602].text) and texts[600].text is None and texts[602]._text == "t"
    mixed = corpus_pipeline.balance_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and 0.8 * docs.count() < mixed.count() <= docs.count()
    assert {r.mix for r in mixed.collect()} == {"m"}


def test_stages_take_empty_tables(spark, case):
    folder, docs = case
    nothing = docs.where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_whole_run(spark, case):
    folder, _ = case
    found = corpus_pipeline.run(spark, folder)
    assert all(r.restored for r in found.collect()) and 150 < found.count() < 240
