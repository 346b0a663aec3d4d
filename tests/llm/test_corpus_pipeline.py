"""The whole corpus pipeline on made-up documents, odd rows included, and the line rules on clean prose."""

import os
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from ctrflow.llm import line_rules, overlap_join, packing

BYTE_BPE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string"


def prose(random, sentences):
    made = [" ".join("".join(random.choice(list("abcdefgh"), random.integers(2, 8))) for _ in range(12)).capitalize() + "." for _ in range(sentences)]
    return " ".join(made)


@pytest.fixture(scope="module")
def rows():
    """Clean prose, copies, a near copy, junk lines, a repeated row, empty and NULL texts, NULL columns."""
    random = np.random.default_rng(2)
    good = [prose(random, 12) for _ in range(40)]
    junk = [" | ".join(["HOME", "$$$", "CLICK", "<<<"] * 20) for _ in range(40)]
    found = [(i, t, "en", f"s{i % 3}", len(t), "k") for i, t in enumerate(good)]
    found += [(100 + i, t, "en", "web", len(t), None) for i, t in enumerate(junk)]
    near = good[1].replace(good[1].split()[30], "changed", 1)
    found += [(200, good[0], None, None, None, None), (201, near, "en", "s1", len(near), "k"), found[2]]
    return [*found, (202, "", "en", "s1", 0, "k"), (203, None, None, None, None, None)]


def test_pipeline_packs_each_clean_text_once(spark, rows, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, *_ in rows if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r["doc_id"] for r in packed} == set(range(40))
    assert all(sum(r["length"] for r in packed if r["doc_id"] == d) == next(r["doc_tokens"] for r in packed if r["doc_id"] == d) for d in range(40))
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch_rows


def test_duplicates_leave_an_input_column_named_like_the_row_key_alone(spark, rows):
    found = overlap_join.keep_one_of_each(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["row_key"] for r in found} == {"k", None} and sum(r["doc_id"] == 2 for r in found) == 1


def test_a_named_source_gets_its_share_however_small_it_is(spark):
    docs = spark.createDataFrame([(i, "small" if i % 10 == 0 else None if i % 10 == 1 else f"s{i % 3}", "word " * 100) for i in range(300)],
                                 "doc_id long, source string, text string")
    shares = {"small": 0.75, None: 0.25}
    pieces = packing.pack(docs, BYTE_BPE, shares, length=256, grain=32, max_queues=2).join(docs.select("doc_id", "source"), "doc_id")
    first = pieces.where("sequence_id < 8").groupBy("source").sum("length").collect()
    assert {r["source"]: r[1] / 2048 for r in first} == pytest.approx({"small": 0.75, None: 0.25}, abs=0.03)


def test_wrapped_prose_and_other_scripts_are_clean(spark):
    random = np.random.default_rng(9)
    text = prose(random, 12)
    danda = "\n".join(" ".join(random.choice(["यह", "एक", "वाक्य", "है", "और", "पुस्तक", "नदी", "घर"], 6)) + " ।" for _ in range(60))
    texts = [text, textwrap.fill(text, 70), danda, "\n".join(["Home News Contact"] * 5 + [text])]
    got = line_rules.apply_line_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_repeat_percent=100).orderBy("doc.doc_id").collect()
    assert [r["kept"] for r in got] == [True] * 4
    assert [r["clean_text"] for r in got] == [*texts[:3], text]
