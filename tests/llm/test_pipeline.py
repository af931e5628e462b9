import os
import random

import numpy as np
import tokenizers

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path, tokenizer_dir):
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    passage = words(60)
    texts = {i: words(80) for i in range(40)}
    texts[50] = texts[3]
    texts[51] = f"{words(70)} {passage} {words(70)}"
    texts[52] = f"{words(70)} {passage} {words(70)}"
    texts[53] = "too short"
    texts[54] = None
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = tokenizers.Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json")).decode
    found = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        found.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    found = {doc: decode(ids[:-1]) for doc, ids in found.items()}
    assert set(found) == {*range(40), 51, 52}
    assert all(found[i] == texts[i] for i in range(40)) and found[51] == texts[51]
    assert found[52] == texts[52].replace(f" {passage} ", "")
