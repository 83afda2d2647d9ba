"""The corpus pipeline from documents to token ids. All texts here are made up for the tests."""

import numpy as np

import corpus_pipeline
from ticksmith.llm import bpe
from ticksmith.llm.queries import rank_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"


def _documents(spark, folder, rows, labels):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect_and_own_columns_stay(spark, workdir):
    random = np.random.default_rng(2)
    letters = list("abcdefghijklmnop")

    def prose():
        return " ".join("".join(random.choice(letters, 5)) for _ in range(60))

    texts = [prose() if k % 5 else prose().replace(" ", "### ") for k in range(300)]
    texts[2] = texts[1] + " more"
    texts[3] += " write to someone@example.org now"
    texts += ["", None]
    rows = [(k, text, "en", "ab"[k % 2], len(text or ""), f"own {k}", "own") for k, text in enumerate(texts)]
    _documents(spark, workdir, rows, [(k, int(k % 5 > 0)) for k in range(300)])

    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir).checkpoint()
        kept[name] = docs.collect()
        assert docs.columns == [part.split()[0] for part in COLUMNS.split(", ")]
        assert all(row.score == f"own {row.doc_id}" and row.size == "own" for row in kept[name])
    good = {row.doc_id for row in kept["quality_classifier"]}
    assert len(good & set(range(0, 300, 5))) <= 3 and len(good - set(range(0, 300, 5))) >= 237
    assert good - {row.doc_id for row in kept["near_duplicates"]} == {2} & good
    hidden = {row.doc_id: row for row in kept["personal_data"]}
    assert "@" in hidden[3].text and "someone@example.org" not in hidden[3].text
    assert hidden[3].n_chars == len(hidden[3].text)
    words = {name: sum(len((row.text or "").split()) for row in kept["source_mix"] if row.source == name)
             for name in "ab"}
    assert abs(words["b"] - 2 * words["a"]) <= 3 * 61  # nearly all texts have 60 words

    encoded = bpe.decode(corpus_pipeline.run(spark, workdir), rank_path())
    assert encoded.count() == len(kept["source_mix"]) > 0
    assert {bytes(row.decoded).decode() for row in encoded.collect()} <= {row.text or "" for row in hidden.values()}


def test_no_documents(spark, workdir):
    _documents(spark, workdir, [], [])
    assert corpus_pipeline.run(spark, workdir).count() == 0
