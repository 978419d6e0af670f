from __future__ import annotations

import numpy as np

from shoplens.llm import quality as q


def test_every_chunk_counts_and_none_crosses_texts(monkeypatch):
    monkeypatch.setattr(q, "BLOCK", 64)  # long texts then span several blocks
    rng = np.random.default_rng(0)
    net = q.ByteNetwork(*(rng.normal(size=s).astype(np.float32) for s in ((256, q.DEPTH), (q.WIDTH * q.DEPTH, q.FILTERS), (q.FILTERS,))), 0.0)
    texts = [rng.integers(32, 127, n).astype(np.uint8).tobytes() for n in (0, 1, 4, 63, 64, 65, 200, 131)]
    got = net.pooled(texts)
    for text, best in zip(texts, got, strict=True):
        padded = text + bytes(2 * q.WIDTH)
        chunks = [padded[i : i + q.WIDTH] for i in range(0, max(1, len(text)), q.STEP)]
        plain = np.stack([net.table[list(c)].ravel() @ net.filters for c in chunks]).max(0)
        assert np.allclose(best, plain, atol=1e-3)


def test_odd_rows_and_empty_tables(spark):
    net = q.fit_network([("good text here", 1), ("#### $$$$", 0)] * 4, steps=50)
    docs = spark.createDataFrame([(1, "good text here", "x"), (2, "#### $$$$", "x"), (3, None, None), (3, "", "x")], "doc_id long, text string, score string")
    got = q.score_quality(docs, net).collect()
    assert got[0]["score"] > 0.5 > got[1]["score"]
    assert got[2]["score"] == got[3]["score"]
    assert q.score_quality(docs.limit(0), net).count() == 0
    assert q.fit_network([]).probabilities([b"x"])[0] == 0.5


def test_held_out_documents(spark, medium_dir):
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    got = [r for r in q.quality_scores(spark, medium_dir).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in got]) > 0.9
