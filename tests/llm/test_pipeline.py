"""Every stage of the corpus pipeline on small made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lines_removed string, kept string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder with made-up documents: plain ones, noise, a near copy, a benchmark item, shared lines and odd rows."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeilmnorst") for _ in range(rnd.randrange(3, 9)))
    plain = lambda n=60: " ".join(word() for _ in range(n)).capitalize() + "."
    item = plain(30)
    texts = {i: plain() for i in range(60)}
    texts |= {i: " ".join(word().upper() + "!!$$" for _ in range(60)) for i in range(60, 100)}
    texts |= {i: f"{texts[i]}\nShare this page with friends" for i in range(20)}
    texts |= {100: texts[30] + " again", 101: f"{plain(20)} {item}", 102: None, 103: "", 104: plain(30_000)}
    rows = [(i, t, "en", f"site{i}", len(t or ""), "a", "b", "c") for i, t in texts.items()]
    rows += [rows[31], (None, plain(), None, None, None, None, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(100)] + [(5, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = lambda df: sorted(r.doc_id for r in df.where("doc_id is not null").select("doc_id").collect())
    every = ids(docs)

    good = cp.drop_low_quality(spark, docs, corpus)
    assert good.columns == docs.columns and not set(ids(good)) & set(range(60, 100))
    assert set(range(60)) | {100, 101, 104} <= set(ids(good)) and good.where("score <> 'a'").count() == 0

    lines = cp.drop_widespread_lines(spark, docs, corpus)
    assert lines.columns == docs.columns and ids(lines) == every and lines.where("lines_removed <> 'b'").count() == 0
    shared = lines.where("text like '%Share this page%'").collect()
    assert [r.doc_id for r in shared] == [0]
    assert lines.where("n_chars <> length(text)").count() == 0 and lines.where("doc_id = 102").first().text is None

    single = cp.drop_near_duplicates(spark, docs, corpus)
    assert single.columns == docs.columns and ids(single) == [i for i in every if i != 100]
    clean = cp.drop_contaminated(spark, docs, corpus)
    assert clean.columns == docs.columns and ids(clean) == [i for i in every if i != 101]
    assert single.where("doc_id is null").count() == clean.where("doc_id is null").count() == 1


def test_documents_that_share_four_fifths_are_near_duplicates(spark, corpus):
    text = lambda end: " ".join([f"w{k}" for k in range(84)] + [f"{end}{k}" for k in range(9)])
    docs = spark.createDataFrame([(1, text("a")), (2, text("b")), (3, "other words")], "doc_id long, text string")
    assert sorted(r.doc_id for r in cp.drop_near_duplicates(spark, docs, corpus).collect()) == [1, 3]


def test_stages_without_documents(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in cp.STAGES:
        assert stage(spark, none, corpus).count() == 0


def test_whole_run_packs_what_is_kept(spark, corpus):
    packed = {r.doc_id for r in cp.run(spark, corpus).select("doc_id").collect()}
    assert set(range(60)) | {104} <= packed and not packed & {*range(60, 102)}
