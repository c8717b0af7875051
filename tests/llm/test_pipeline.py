"""The corpus pipeline, stage by stage, on a small corpus (all texts and labels are made up)."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in "ba ce di fo gu ha je ki lo mu".split() for b in "rn st lk mp nd xt".split() for c in ("a", "e", "os", "ing")]
JUNK = "click buy win free cash now deal hot".split()
N = 240


def prose(seed, words=WORDS):
    """Six lines of 14 random words."""
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(words, k=14)) for _ in range(6))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good texts, then junk, a copy with one word added, one with a line of another text, a benchmark passage, and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    question = " ".join(random.Random("q").choices(WORDS, k=30))
    texts = {i: prose(i) for i in range(N)} | {1000 + i: prose(1000 + i, JUNK + WORDS[:20]) for i in range(N // 2)}
    texts |= {2000: prose(2000) + "\n" + prose(3).split("\n")[0], 2001: prose(2001) + "\nso " + question + " it goes", 2002: None, 2003: ""}
    schema = "doc_id long, text string, n_chars long, source string"
    docs = spark.createDataFrame([(i, t, len(t or ""), "web") for i, t in texts.items()], schema)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000)) for i in texts if i < 2000]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, texts


def test_each_stage_takes_out_what_it_is_for(spark, corpus):
    folder, docs, texts = corpus
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, folder)
    kept = {r.doc_id for r in good.collect()}
    assert len(kept & {*range(N)}) > 0.97 * N and len(kept & {*range(1000, 2000)}) < 0.1 * N

    lines = {r.doc_id: r for r in stages["line de-duplication"](spark, docs, folder).collect()}
    assert lines[2000].text == prose(2000) and lines[2000].n_chars == len(prose(2000))
    assert all(lines[i].text == texts[i] for i in range(N))

    again = docs.unionByName(docs.filter("doc_id < 5").selectExpr("doc_id + 5000 as doc_id", "text", "n_chars", "source"))
    distinct = [r.doc_id for r in stages["near-duplicate documents"](spark, again, folder).collect()]
    assert len(distinct) == len({*distinct}) and {*range(N)} <= {*distinct} and not {*range(5000, 5005)} & {*distinct}

    clean = {r.doc_id for r in stages["benchmark decontamination"](spark, docs, folder).collect()}
    assert clean == {*texts} - {2001}

    packed = stages["sequence packing"](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {*texts} and max(r.offset + r.length for r in packed) <= 2048


def test_stages_but_the_last_keep_the_columns(spark, corpus):
    folder, docs, _ = corpus
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).dtypes == docs.dtypes


def test_all_stages_in_a_row(spark, corpus):
    folder, _, texts = corpus
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(packed & {*range(N)}) > 0.97 * N and 2001 not in packed and len(packed & {*range(1000, 2000)}) < 0.1 * N
