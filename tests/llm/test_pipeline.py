"""Stages of the corpus pipeline over small rows."""

import os

import numpy as np

import corpus_pipeline
from bidscope.llm.tokens import byte_vocabulary


def test_packed_sequences_hold_the_tokens(spark):
    texts = {1: "one text", 2: "two " * 3000, 3: None, 4: "another, longer text"}
    docs = spark.createDataFrame([*texts.items(), (1, "one text")], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").toPandas()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = byte_vocabulary(file.read())
    word = {n: token for token, n in vocabulary.items()}
    for doc, pieces in rows[rows.doc_id > 1].sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(map(bytes, pieces.ids)), "<u4").tolist()
        assert b"".join(word[n] for n in ids[:-1]).decode() == (texts[doc] or "") and ids[-1] == 0
    assert (rows.doc_id == 1).sum() == 2 and (rows.ids.map(len) == 4 * rows.length).all()
    assert not rows.duplicated(["sequence_id", "offset"]).any()


def test_one_of_each_class_stays_also_without_ids(spark):
    near = lambda name: [" ".join(f"{name}{k}" for k in range(80)) + end for end in ("", " end", " other")]
    rows = [(None, t) for t in near("a") + near("b")] + [(5, near("c")[0]), (None, near("c")[1]), (7, near("c")[2]), (None, None), (8, "")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    got = [(r.doc_id, (r.text or "")[:1]) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(None, "a"), (None, "b"), (5, "c"), (None, ""), (8, "")], key=str)
