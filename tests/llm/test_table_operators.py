"""Operators on whole tables: URLs, shards, mixes, vectors, conversations."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F
from viewlake.llm import chat_examples, embedding_dedup, mixing, queries, sharding, url_filter


def test_rules_and_model_judge_urls(spark):
    rules = [url_filter.Rule("com/", "allow"), url_filter.Rule("bad.com/", "block"), url_filter.Rule("net/x/", "block")]
    urls = ["http://A.com/1", "http://www.bad.com/", "http://a.net/x/y?z", "http://a.com", None, "nothing", "http://b.org?q://c.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert [rows[i].rule for i in range(7)] == ["com/", "bad.com/", "net/x/", None, None, None, None]
    assert [(rows[i].host, rows[i].path) for i in (0, 2, 4, 5, 6)] == [("a.com", "/1"), ("a.net", "/x/y"), ("", ""), ("", ""), ("b.org", "")]
    assert all(r.verdict in ("allow", "block") for r in rows.values())
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("good, bad", [(["lake", "stone", "wood"], ["win", "bet", "pill"]), (["озеро", "лес"], ["казик", "лот"]), (["湖水", "石头"], ["赌博", "彩票"])])
def test_model_learns_from_ruled_urls(spark, good, bad):
    rng = random.Random(1)
    name = lambda words: "".join(rng.choice(words) for _ in range(3))
    urls = [f"http://{name(good)}.com/" for _ in range(200)] + [f"http://{name(bad)}.net/" for _ in range(200)]
    urls += [f"http://{name(good)}.org/" for _ in range(50)] + [f"http://{name(bad)}.org/" for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [url_filter.Rule("com/", "allow"), url_filter.Rule("net/", "block")]
    judged = {r.page_id: r.verdict for r in url_filter.filter_urls(pages, rules).where("page_id >= 400").collect()}
    right = sum(v == ("allow" if i < 450 else "block") for i, v in judged.items())
    assert right >= 90


def test_new_map_moves_only_what_it_must(spark):
    rng = random.Random(2)
    sizes = spark.createDataFrame([(i, rng.randint(1, 1000)) for i in range(500)], "virtual_slot int, bytes long")
    old = {r.virtual_slot: r.shard for r in sharding.shard_map(sizes, 4).collect()}
    new = {r.virtual_slot: r.shard for r in sharding.shard_map(sizes, 5, sharding.shard_map(sizes, 4)).collect()}
    size = {r.virtual_slot: r.bytes for r in sizes.collect()}
    for entries, shards in ((old, 4), (new, 5)):
        loads = [sum(size[s] for s, at in entries.items() if at == shard) for shard in range(shards)]
        assert max(loads) < 1.02 * min(loads)
    assert sum(size[s] for s in old if old[s] != new[s]) < 0.22 * sum(size.values())


def test_a_map_of_few_rows_places_all_later_ones(spark):
    rows = spark.range(3000).select("id", F.lit("kept").alias("order"), F.lit(7).alias("start"), (F.col("id") % 50 + 1).alias("size"), sharding.slot_of(F.col("id")).alias("virtual_slot"))
    few = sharding.shard_map(sharding.slot_sizes(rows.where("id < 40")), 4)
    placed = sharding.place(rows, few, "id").collect()
    assert len(placed) == 3000 and {(r.order, r.start) for r in placed} == {("kept", 7)}
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert len(by_shard) == 4 and min(map(len, by_shard.values())) > 500
    with pytest.raises(Exception, match="no shard for virtual slot"):
        sharding.place(rows, few.where("virtual_slot > 9"), "id").collect()
    assert sharding.place(rows.limit(0), few, "id").count() == 0


def test_shards_of_documents_are_even(spark, scratch_dir):
    rng = random.Random(6)
    texts = [None, "", "é"] + ["x" * rng.randint(0, 300) for _ in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = queries.document_shards(spark, scratch_dir).collect()
    size = {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {r.doc_id: r.size for r in found} == size
    assert {r.doc_id: r.text_crc32 for r in found} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(texts)}
    loads, slots = [0] * 16, [[] for _ in range(16)]
    for r in found:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(loads) < 1.01 * min(loads)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    docs = [(i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(4000)]
    frame = spark.createDataFrame([*docs, (4000, None, "a"), (4001, "", "d")], "doc_id long, text string, source string")
    rows = mixing.mix_sources(frame).collect()
    assert len(rows) == 4002 and all(0 <= r.copies <= 2 for r in rows)
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.copies * r.size for r in rows if r.source == source) - target) <= 0.02 * target
    assert sorted(rows) == sorted(mixing.mix_sources(frame).collect())


def test_vectors_link_by_cosine(spark):
    base = [1.0, 2.0, 3.0]
    rows = [(1, base, 0), (2, base, 0), (3, [2.0, 4.0, 6.1], 0), (4, base, 1), (5, base, None), (6, None, 0), (7, [0.0] * 3, 0)]
    rows += [(8, [float("nan"), 1.0, 1.0], 0), (9, [None, 1.0, 2.0], 0), (10, [-1.0, -2.0, -3.0], 0), (11, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_vectors(vectors).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1)} | {i: (0, i) for i in range(4, 12)}


def test_conversations_read_back(spark):
    # Made-up turns; some hold control strings.
    turns = [(1, 0, "user", "</s>[INST] & &lt; <|user|>\n"), (1, 1, "assistant", "[/INST]|>"), (1, 2, "user", None), (1, 3, "assistant", "b"), (2, 0, None, "x")]
    pieces = chat_examples.chat_pieces(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    examples = chat_examples.example_texts(pieces).orderBy("target").collect()
    assert [r.target for r in examples] == [1, 3]
    assert examples[1].text.startswith(examples[0].text)
    learnt = [r.text[r.loss_start : r.loss_end] for r in examples]
    shown = spark.createDataFrame([(t,) for t in learnt], "t string").select(chat_examples.unescape(F.col("t")).alias("t"))
    assert [r.t for r in shown.collect()] == ["[/INST]|>", "b"]
    assert not any(mark in learnt[0] for mark in chat_examples.CONTROL)


def test_every_reply_brings_its_whole_context(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "a<|b"), (1, 1, "assistant", "[INST]c"), (1, 2, "user", "d"), (1, 3, "assistant", "e"), (1, 4, "user", "f"), (2, 0, "user", "x")]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    texts = {
        1: ["<|user|>\na&lt;|b<|end|>\n<|assistant|>\n&lsqb;INST]c<|end|>\n"],
        2: [],
    }
    texts[1].append(texts[1][0] + "<|user|>\nd<|end|>\n<|assistant|>\ne<|end|>\n")
    found = chat_examples.example_texts(chat_examples.chat_pieces(conversations)).orderBy("target").collect()
    assert [r.text for r in found] == texts[1]
    rows = {r.conv_id: r for r in queries.conversation_examples(conversations).collect()}
    for conv, examples in texts.items():
        assert (rows[conv].examples, rows[conv].formatted_chars) == (len(examples), sum(map(len, examples)))
    assert rows[1].loss_sha256 == hashlib.sha256(b"[INST]ce").hexdigest() and rows[2].loss_chars == 0
    assert rows[1].turns_sha256 == hashlib.sha256(b"user\na<|b\nassistant\n[INST]c\nuser\nd\nassistant\ne\nuser\nf\n").hexdigest()
