"""The corpus pipeline on a small made-up corpus in which every stage has something to do."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, workdir):
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(n))
    good = [f"{prose(40)} size = {rng.randrange(10 ** 30)} {prose(40)}" for _ in range(120)]
    leaked, copied = prose(40), good[3].split()
    copied[20] = "other"
    # Credentials made up for this test; the forest needs a few dozen to learn from.
    tokens = {i: "".join(rng.choice("abcdefABCDEF0123456789") for _ in range(40)) for i in range(210, 250)}
    texts = dict(enumerate(good)) | {200: " ".join(copied), 201: good[3], 202: f"{prose(20)} {leaked} size = {10 ** 29} {prose(20)}"} \
        | {i: f"{prose(50)} api_key = {token} {prose(30)}" for i, token in tokens.items()}
    bad = {i: "win!! $$$ " * rng.randint(20, 60) for i in range(300, 420)}
    rows = [(i, t, "en", "web" if i % 3 else "books", len(t)) for i, t in (texts | bad).items()] + [(500, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in [*range(100), *range(230, 250), *range(300, 400)]], "doc_id long, quality int") \
        .write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")

    frames, kept = [docs], docs
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, workdir).cache()
        frames.append(kept)
    _, quality, single, clean, masked, mixed = [{r["doc_id"]: r["text"] for r in f.collect()} for f in frames]
    assert set(texts) <= set(quality) and not set(bad) & set(quality)
    assert set(quality) - set(single) == {200, 201}
    assert set(single) - set(clean) == {202}
    assert masked == {i: t.replace(tokens[i], "<secret>") if i in tokens else t for i, t in clean.items()}
    assert all(f.columns == docs.columns for f in frames[:-1])
    assert set(mixed) <= set(masked) and all(mixed[i] == masked[i] for i in mixed)

    whole = corpus_pipeline.run(spark, workdir)
    count = lambda f: sorted((r["doc_id"], r["finish"]) for r in f.collect())
    assert count(whole) == count(frames[-1])
