"""Token ids, packing, shards and vectors: against libraries, round trips and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citelens.llm import byte_pairs, packing, shards, token_matrix, vector_groups, vector_search
from citelens.llm.stored import stored
from citelens.llm.text_ids import SPLIT_PATTERN, read_ranks, special_tokens, text_encoder, tokenizer_file

RNG = random.Random(1)
BITS = [" ", "  ", "\n", "\t", "\x1c", "\x85", "a", "the", "ing", "é", "ß", "1", "23", "'s", "_", "٣", "漢字", "🙂", "...", ",",
        "<|endoftext|>", "\xa0"]
TEXTS = ["".join(RNG.choices(BITS, k=RNG.randint(0, 30))) for _ in range(300)] + ["x" * 3000, " " * 500, None, "", "same", "same"]


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def docs(spark):
    return stored(spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, shard string"), "t")


def test_ids_equal_those_of_the_libraries(ranks):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    other = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    encoder, memory = byte_pairs.rank_encoder(ranks)
    for text in filter(None, TEXTS):
        want = plain.encode_ordinary(text)
        assert np.frombuffer(memory.ids(text), "<u4").tolist() == want
        assert np.frombuffer(text_encoder(ranks).ids(text), "<u4").tolist() == want
        assert other.encode(text, add_special_tokens=False).ids == want
        assert encoder.decode(np.array(want, np.int64)) == text.encode()


def test_edited_texts_have_the_ids_of_the_whole_text(ranks):
    encoder, memory = byte_pairs.rank_encoder(ranks)
    rng = random.Random(8)
    for _ in range(60):
        text = byte_pairs.EditableText(encoder, "".join(rng.choices(BITS, k=20)))
        for _ in range(25):
            start = rng.randint(0, len(text.text))
            end = min(len(text.text), start + rng.choice([0, 0, 1, 5]))
            text.replace(start, end, "".join(rng.choices(BITS, k=rng.randint(0, 3))))
            assert text.ids() == np.frombuffer(memory.ids(text.text), "<u4").tolist()
            text.append(rng.choice(BITS))
            assert text.ids() == np.frombuffer(memory.ids(text.text), "<u4").tolist()


def test_an_append_looks_up_new_prefixes_only(ranks, monkeypatch):
    encoder, _ = byte_pairs.rank_encoder(ranks)
    text, looked_up, real = byte_pairs.EditableText(encoder, "some words " * 200 + "unmista"), [], encoder.last_token
    monkeypatch.setattr(encoder, "last_token", lambda data, size, before: looked_up.append(size) or real(data, size, before))
    text.append("kable")
    assert len(looked_up) == len("kable")


def test_matrix_rows_hold_every_token_once(docs, ranks):
    encoder, found = text_encoder(ranks), {}
    rows = token_matrix.token_matrix(docs, ranks, width=64).collect()
    for row in rows:
        ids, places = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, []).append((start, ids[a:b].tolist()))
    for doc, text in enumerate(TEXTS):
        joined = [i for _, part in sorted(found[doc]) for i in part]
        assert joined == [*np.frombuffer(encoder.ids(text or ""), "<u4").tolist(), 50256]
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert token_matrix.token_matrix(docs.limit(0), ranks).count() == 0


def test_packing_is_gapless_and_tight(docs, ranks):
    pieces = stored(packing.document_pieces(docs, ranks, width=64), "p")
    rows = packing.pack_pieces(pieces, width=64).collect()
    assert len(rows) == pieces.count()
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= sum(r.length for r in rows) / 64 * 1.02 + 2
    assert packing.pack_pieces(stored(pieces.limit(0), "p"), width=64).count() == 0


def test_pieces_have_the_ids_of_the_tokenizer(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), special=special_tokens(path))
    found = {r.doc_id: (r.length, r.ids_crc32) for r in pieces.where("start = 0").collect()}
    for doc, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        if len(ids) <= 1024:
            assert found[doc] == (len(ids), zlib.crc32(ids.tobytes()))


def test_local_search_saves_sequences():
    lengths = [RNG.randint(300, 520) for _ in range(200)]
    start = packing.best_fit(lengths, 1024)
    better = packing.local_search(start, lengths, 1024)
    assert len(better) < len(start)
    assert sorted(i for b in better for i in b) == list(range(200)) and max(sum(lengths[i] for i in b) for b in better) <= 1024


def test_shards_hold_every_row_once(docs):
    rows = shards.shuffle_into_shards(docs, 7, bucket_bytes=2000).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == [(k, t or "") for k, t in enumerate(TEXTS)]
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert rows == shards.shuffle_into_shards(docs.repartition(3), 7, bucket_bytes=2000).collect() or \
        {(r.doc_id, r.shard, r.slot) for r in rows} == {
            (r.doc_id, r.shard, r.slot) for r in shards.shuffle_into_shards(docs.repartition(3), 7, bucket_bytes=2000).collect()}
    assert shards.shuffle_into_shards(docs.limit(0)).count() == 0


def test_shards_keep_all_columns_and_are_written_apart(spark, scratch):
    names = ["_many", "_tie", "bucket", "record", "row", "key", "size", "slot"]
    rows = [(k, f"text {k}", *(f"{name} {k}" for name in names)) for k in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{name} string" for name in names))
    dealt = shards.shuffle_into_shards(table, 4, bucket_bytes=100)
    assert dealt.columns == ["doc_id", "text", *names[:-1], "shard", "slot"]
    assert {tuple(r)[:9] for r in dealt.collect()} == {r[:9] for r in rows}
    shards.write_shards(dealt, f"{scratch}/shards")
    written = spark.read.parquet(f"{scratch}/shards")
    assert sorted((r.shard, r.slot, r.doc_id) for r in written.collect()) == sorted((r.shard, r.slot, r.doc_id) for r in dealt.collect())


def test_rows_that_share_a_key_are_mixed_with_the_others(spark):
    rows = [(None, f"text {k}") for k in range(300)] + [(7, "the same")] * 300
    found = shards.shuffle_into_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4, bucket_bytes=500).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == sorted((i or 0, t) for i, t in rows)
    order = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert sum(a != b for a, b in zip(order, order[1:])) > 200


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 16))
    rows = [(k, (centres[k % 9] + rng.normal(size=16) * 0.18).tolist(), k % 2) for k in range(180)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, rows[0][1], None), (203, None, 0), (204, [0.0] * 16, 0),
             (205, [float("nan")] * 16, 0), (206, [None] * 16, 0), (207, [float("inf")] + [1.0] * 15, 1)]
    return rows, stored(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), "v")


def test_top_scores_match_brute_force(vectors):
    rows, table = vectors
    usable = {i: np.floor(1024 * np.array(v)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    found = {}
    for r in vector_search.top_scores(vector_search.integer_vectors(table), F.col("vec_id") % 20 == 0, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for q in [i for i in usable if i % 20 == 0]:
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        assert found.pop(q) == {k + 1: (i, -s) for k, (s, i) in enumerate(best)}
    assert not found
    assert vector_search.top_scores(vector_search.integer_vectors(table.limit(0)), F.lit(True)).count() == 0


def test_top_scores_of_a_small_table_are_all_returned(spark):
    table = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(5)], "vec_id long, embedding array<double>")
    found = vector_search.top_scores(vector_search.integer_vectors(table), F.col("vec_id") == 2).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == [4, 3, 1, 0]


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_vectors_meet_only_those_within_reach(spread):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(3000, 16)) * 0.125 + rng.integers(0, 4, (3000, 1)) * spread
    reach, met, compared = 0.187, np.zeros((3000, 3000), np.int8), 0
    for rows, others in vector_groups.within_reach(points, reach):
        met[np.ix_(rows, others)] += 1
        compared += len(rows) * len(others)
    assert met.max() == 1 and compared < (0.2 if spread else 0.65) * 3000 ** 2
    for k in range(0, 3000, 100):
        near = np.linalg.norm(points - points[k], axis=1) <= reach
        assert met[k][near].all()


def test_similar_vectors_match_brute_force(vectors):
    rows, table = vectors
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows
            if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    label = {i: x for i, _, x in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    least = {i: i for i, _, _ in rows}
    for _ in rows:
        for i, own in links.items():
            least[i] = min([least[i], *(least[j] for j in own)])
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups.similar_vectors(table).collect()}
    assert sum(map(len, links.values())) > 100
    assert found == {i: (len(links.get(i, [])), least[i], least[i] == i) for i, _, _ in rows}
    assert vector_groups.similar_vectors(table.limit(0)).count() == 0
