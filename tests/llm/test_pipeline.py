"""The chain of corpus stages on odd rows, empty tables and the small tables."""

import os

import corpus_pipeline
from cobasket.llm.boosting import CalibratedTrees
from cobasket.llm.decontamination import contamination, drop_contaminated
from cobasket.llm.expressions import numbered, without
from cobasket.llm.jaccard_join import drop_near_copies
from cobasket.llm.personal_data import find_spans, redact
from cobasket.llm.quality_rules import keep_good_documents

# Made-up texts: 40 different words each.
CLEAN = " ".join(f"w{i * 7919 % 9973}x" for i in range(40))
OTHER = " ".join(f"v{i * 7907 % 9967}y" for i in range(40))
PASSAGE = " ".join(f"benchmark{i}" for i in range(14))
COLUMNS = "doc_id long, lang string, source string, n_chars int, text string, row int, doc string, spans int, key int"


def frame(spark, ids_and_texts):
    rows = [(i, None, None, len(t or ""), t, 7, "d", None, 1) for i, t in ids_and_texts]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def test_contaminated_rows_go_whatever_their_id(spark):
    benchmark = spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string")
    docs = frame(spark, [(None, PASSAGE), (None, CLEAN), (1, PASSAGE), (1, OTHER), (2, None), (2, None)])
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted([(None, CLEAN), (1, OTHER), (2, None), (2, None)], key=repr)
    found = [(r["doc_id"], r["n_words"], r["n_hit"]) for r in contamination(docs, benchmark).collect()]
    assert sorted(found, key=repr) == sorted([(None, 14, 14), (None, 40, 0), (1, 14, 14), (1, 40, 0), (2, 0, 0), (2, 0, 0)], key=repr)


def test_one_copy_stays_whatever_its_id(spark):
    docs = frame(spark, [(None, CLEAN), (None, CLEAN), (1, CLEAN), (1, OTHER), (1, OTHER), (3, OTHER + " more"), (4, None), (4, None)])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    left = [t for _, t in texts(kept)]
    assert len(left) == 4 and left.count(CLEAN) == 1 and left.count(None) == 2


def test_bad_rows_go_whatever_their_id(spark):
    docs = frame(spark, [(None, "too short"), (None, CLEAN), (1, "same words " * 40), (1, OTHER), (2, None)])
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert texts(kept) == sorted([(None, CLEAN), (1, OTHER)], key=repr)


def test_private_rows_are_marked_whatever_their_id(spark):
    docs = frame(spark, [(None, "mail a@b.org"), (None, "plain"), (1, "ip 127.0.0.1"), (1, "plain"), (1, None)])
    never = CalibratedTrees()
    marked = redact(docs, never)
    assert marked.columns == docs.columns
    assert texts(marked) == sorted([(None, "mail [EMAIL]"), (None, "plain"), (1, "ip [IP]"), (1, "plain"), (1, None)], key=repr)
    assert {r["n_chars"] for r in marked.where("text = 'ip [IP]'").collect()} == {7}
    assert sorted(len(r["strict"]) for r in find_spans(docs, never).collect()) == [0, 0, 0, 1, 1]


def test_dropping_rows_shuffles_no_text(spark):
    rows = numbered(frame(spark, [(1, CLEAN), (2, OTHER)]))
    left = without(rows, rows.where("doc.doc_id = 1").repartition(2))
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert texts(left) == [(2, OTHER)]


def test_stages_follow_each_other(spark, data_root):
    folder = f"{data_root}/odd"
    docs = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    out = corpus_pipeline.run(spark, folder).collect()
    ids = [r["doc_id"] for r in out]
    assert len(ids) == len(set(ids)) and set(ids) < docs and len(ids) > len(docs) / 2


def test_stages_take_an_empty_table(spark, data_root, scratch):
    for name in ("documents", "benchmark"):
        table = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        table.limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
