"""The corpus pipeline as a whole, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from ordermart.llm.mixing import mix_rows, mixing_plan
from ordermart.session import materialize


def _documents(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(3, 8)))
    text = lambda: " ".join(word() for _ in range(rng.randint(60, 200)))
    rows = [(i, text(), "en", ("web", "web", "web", "books")[i % 4]) for i in range(60)]
    shared = text()
    rows += [(60, text() + " " + shared, "en", "web"), (61, text() + " " + shared, "en", "books"), (62, rows[0][1], "en", "web"),
             rows[1], (63, None, None, None), (64, "", "en", "web"), (65, "too short", "en", ""), (None, text(), None, None)]
    clashing = ["_row", "_spans", "_spans_key", "mix_pass", "mix_block", "row", "key", "doc", "found"]
    return spark.createDataFrame([(*r, *clashing) for r in rows], "doc_id long, text string, lang string, source string, "
                                 + ", ".join(f"{c} string" for c in clashing))


def test_stages_keep_columns_and_the_order_to_train_on(spark):
    docs = materialize(_documents(spark), "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = materialize(stage(spark, docs, ""), "stage")
        assert docs.columns == columns, name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(62), None} and docs.count() == 63
    assert all(r["_row"] == "_row" and r.mix_block == "mix_block" and r.key == "key" for r in kept.values())
    assert kept[60].text and kept[61].text and not set(kept[60].text.split()[-20:]) & set(kept[61].text.split()[-20:])

    order = [r.doc_id for r in mix_rows(docs, mixing_plan(docs)).orderBy("mix_block", "mix_order").select("doc.doc_id").collect()]
    mixed = materialize(corpus_pipeline.mix_sources(spark, docs, ""), "mixed")
    assert mixed.columns == columns
    tokens = corpus_pipeline.tokenise(spark, mixed, "")
    rows = tokens.orderBy("part", "part_row").collect()
    assert [r.doc_id for r in rows] == order and set(order) == set(kept)
    assert all(r.exact and r.n_tokens == len(r.ids) > 0 for r in rows)


def test_whole_run_and_empty_table(spark, tmp_path):
    docs = _documents(spark)
    for name, rows in (("full", docs), ("empty", docs.where("false"))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()} == {*range(62), None}
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
