"""The corpus pipeline over a small made-up table: what each stage drops, masks and packs."""

import numpy as np

import corpus_pipeline
from citelens.llm.text_ids import text_encoder, tokenizer_file
from tests.llm.test_texts import words


def test_documents_pass_all_stages(spark, scratch):
    alphabets = {"one": "aeiourstln", "two": "ykqzhwgöäü"}
    rows = [(k, words(k, 80, alphabets[lang]), lang, "kept") for k, lang in enumerate(["one", "two"] * 40)]
    rows += [(100, rows[3][1], None, "copy"), (101, rows[4][1] + " more", "one", "near copy"), (102, "жбф щшц " * 40, None, "unknown"),
             (103, None, "one", "empty"), (104, f"{words(500, 40)} me@mail.example.org {words(501, 40)}", "one", "address")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.known_languages(spark, docs, scratch)
    assert kept.columns == docs.columns and {r.doc_id for r in docs.subtract(kept).collect()} == {102, 103}
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*range(80), 104}
    lengths = {r.doc_id: r.length for r in packed}
    masked = rows[-1][1].replace("me@mail.example.org", "[email]")
    ids = np.frombuffer(text_encoder(tokenizer_file("byte_bpe_50k.tiktoken")).ids(masked), "<u4")
    assert lengths[104] == len(ids) + 1  # and the end mark
    for sequence in {r.sequence_id for r in packed}:
        places = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= 1024
