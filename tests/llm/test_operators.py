"""Every corpus operator on small odd tables, against brute force or exact round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import os
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starwright.llm import chat_trees, language_id, mixing, ngram_trie, packing, rp_forest, simhash_golay, url_model, warc
from starwright.llm.weighted_sampling import likeness, with_fingerprints
from starwright.sources.runs import scratch_root

# Made up: repeated, empty, missing, blank, one-word and very long texts.
TEXTS = [
    "the cat sat on the mat and the dog sat on the cat", "the cat sat on the mat and the dog sat on the cat",
    "le chat est sur la table et le chien est sous la table", None, "", " \n\t ", "word", "12 34 !!", "a b " * 30_000,
    "der hund und die katze sind unter dem tisch", "The CAT sat on the mat, and the dog ran", "chat",
]
LANGS = ["en", "en", "fr", None, None, None, "en", None, "en", "de", "en", "fr"]
SCHEMA = "doc_id long, text string, lang string, source string, size long, row string, taken int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, g, [None, "b", "a", "a"][i % 4], 7, "x", 1) for i, (t, g) in enumerate(zip(TEXTS, LANGS, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def test_scores_equal_a_plain_trigram_model(docs):
    rows = {r["doc_id"]: r for r in ngram_trie.score_texts(docs, F.col("doc_id") == 10).collect()}
    words = {i: ["\n", "\n", *(t or "").lower().split(), "\n"] for i, t in enumerate(TEXTS)}
    learned = [w for i, w in words.items() if i != 10]
    single = Counter(w for text in learned for w in text[2:])
    grams = Counter(text[i - n : i + 1] for text in map(tuple, learned) for i in range(2, len(text)) for n in (1, 2))
    contexts, followers, total = Counter(), Counter(g[:-1] for g in grams), sum(single.values())
    for gram, n in grams.items():
        contexts[gram[:-1]] += n

    def chance(gram):
        if len(gram) == 1:
            return (single[gram[0]] + 0.1) / (total + 0.1 * (len(single) + 1))
        context, shorter = gram[:-1], chance(gram[1:])
        if not contexts[context]:
            return shorter
        return (max(grams[gram] - 0.75, 0) + 0.75 * followers[context] * shorter) / contexts[context]

    for i, text in words.items():
        row, n = rows[i], len(text) - 2
        assert (row["n_tokens"], row["train_tokens"], row["held_out"]) == (n, total, i == 10)
        assert row["n_known"] == sum(single[w] > 0 for w in text[2:])
        assert row["base_score"] == pytest.approx(sum(math.log10(chance((w,))) for w in text[2:]))
        score = sum(math.log10(chance(tuple(text[k - 2 : k + 1]))) for k in range(2, len(text)))
        assert row["score"] == pytest.approx(score, abs=0.02 * n)  # probabilities are quantised


def test_followers_of_a_common_context_are_dealt_over_shards():
    words = np.sort(np.random.default_rng(1).integers(0, 2**63, 4000, dtype=np.uint64) * np.uint64(2))
    words[0] = ngram_trie._end_hash()
    words.sort()
    tokens = np.stack([np.full(4000, 7), np.arange(4000)], axis=1).ravel()
    keys = ngram_trie.word_keys(words)
    dealt = ngram_trie.Dealt(keys[7:8], np.array([16]))
    level = next(ngram_trie.levels(words, tokens, dealt))
    fans = np.bincount(level.grams >> 32)
    assert len(level.grams) == 7998 and fans.max() < 400
    counts, _ = level.counts(np.ones(len(tokens), bool))
    assert counts[level.total[7]] == counts[level.owner == 7].sum() - counts[level.total[7]] == 4001


def test_texts_without_a_key_are_scored(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, "a"), (1, "b")], "doc_id long, text string")
    found = ngram_trie.score_texts(rows, F.lit(False)).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 2), (0, 3), (1, 2)]


def test_mix_meets_every_budget(docs):
    rows = mixing.mix(docs, mixing.word_count(F.col("text"))).collect()
    assert len(rows) == len(TEXTS) and all(r["taken"] <= 3 * r["size"] for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        taken[r["row"]["source"]] += r["taken"]
        targets[r["row"]["source"]] = r["target"]
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in rows))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_mix_shares_by_weight_up_to_three_epochs(spark):
    # 100, 40, 1,000 and 60 words; in order of code points they weigh 1, 2, 3 and 1 again, NULL last.
    sizes = {"B": 100, "a": 40, "b": 1000, None: 60}
    rows = [(None, source, "w " * 10) for source, n in sizes.items() for _ in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixing.mix(docs, mixing.word_count(F.col("text")))
    # "a" stops at 3 x 40; the other 1,080 words go 1 : 3 : 1, where the last stops at 3 x 60: 900 words, 1 : 3.
    expected = {"B": 225.0, "a": 120.0, "b": 675.0, None: 180.0}
    taken = found.groupBy("row.source", "target").agg(F.sum("taken").alias("taken")).collect()
    assert {r["source"]: (r["target"], r["taken"]) for r in taken} == {s: (t, round(t)) for s, t in expected.items()}
    # Equal rows are interchangeable, so reruns agree though no row has a key.
    again = mixing.mix(docs.repartition(7), mixing.word_count(F.col("text")))
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))


def test_archive_round_trip(spark):
    payloads = ["<p>é</p>", "<p>é</p>", None, "", "x\r\n\r\n" * 50_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, "http://a/ b" if i else None, p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    root = scratch_root(spark, "warc-test")
    normal = warc.normalise(warc.write_archives(pages, f"{root}/in"), f"{root}/out")
    rows = {r["page_id"]: r for r in warc.read_archives(normal, f"{root}/out").collect()}
    assert len(rows) == len(payloads)
    for i, payload in enumerate(payloads):
        raw, last = (payload or "").encode(), max(j for j, p in enumerate(payloads) if (p or "") == (payload or ""))
        row = rows[i]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (row["payload_bytes"], row["record_type"]) == (len(raw), "response" if i == last else "revisit")
        assert row["refers_to"] == (None if i == last else last)
        assert row["payload"] == (raw if i == last else None)


def test_a_changed_payload_is_noticed():
    whole = warc.record(1, "u", b"payload", None)
    assert warc._row(*warc.read_record(gzip.compress(whole)), True)["payload_bytes"] == 7
    changed = whole.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad")  # made up: a damaged record
    with pytest.raises(ValueError, match="doesn't match"):
        warc._row(*warc.read_record(gzip.compress(changed)), True)


def test_archived_pages_without_id(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (7, "u", "a"), (None, "u", "b")], "page_id long, url string, html string")
    root = scratch_root(spark, "warc-test")
    rows = warc.read_archives(warc.normalise(warc.write_archives(pages, root), root), root).collect()
    found = {(r["page_id"], r["record_type"], r["refers_to"], r["payload"] and bytes(r["payload"])) for r in rows}
    assert found == {(None, "revisit", 7, None), (7, "response", None, b"a"), (None, "response", None, b"b")}


def test_languages(docs):
    found = language_id.identify(docs, language_id.learn(docs, language_id.public_pieces())).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        lettered = any(c.isalpha() for c in r["row"]["text"] or "")
        assert (r["lang_pred"] != "und") == lettered and 0 <= r["score"] <= 1
        if len((r["row"]["text"] or "").split()) > 5:
            assert r["row"]["lang"] in (None, r["lang_pred"])


def test_languages_of_texts_not_learned_from(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = language_id.fold(F.col("doc_id"), 5) == 0
    model = language_id.learn(docs.where(~held_out), language_id.public_pieces())
    found = language_id.identify(docs.where(held_out & F.col("lang").isNotNull()).where("text rlike '[a-z]{3}'"), model)
    right, n = found.agg(F.count_if(F.col("row.lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * n > 0


def test_near_duplicates_equal_brute_force(docs):
    rows = simhash_golay.near_duplicates(docs).collect()
    bits = {r["doc_id"]: int(r["fingerprint"], 16) for r in rows}
    group = {i: i for i in bits}
    for _ in bits:
        for i in bits:
            group[i] = min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3)
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = simhash_golay.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_one_row_of_each_group_is_kept_though_keys_repeat_or_are_missing(spark):
    texts = ["one two three four", "five six seven eight", "nine ten eleven twelve"]
    rows = [(3, texts[0]), (3, texts[0]), (None, texts[0]), (3, texts[1]), (None, texts[2]), (None, texts[2])]
    kept = simhash_golay.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=lambda r: texts.index(r[1])) == [(3, texts[0]), (3, texts[1]), (None, texts[2])]


def test_texts_without_any_language_label_are_kept(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == docs.columns
    lettered = {i for i, t in enumerate(TEXTS) if any(c.isalpha() for c in t or "")}
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(i, None) for i in lettered}


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("low"), (F.col("id") + 1).alias("high"))
    assert {tuple(r) for r in simhash_golay.components(links).collect()} == {(i, 0) for i in range(41)}


def test_nearest_vectors_equal_brute_force(spark):
    vectors = np.random.default_rng(4).standard_normal((60, 8)).astype(np.float32)
    vectors[10:30] = vectors[10]
    odd = [None, [0.0] * 8, [math.nan] + [1.0] * 7, [None] + [1.0] * 7, []]
    rows = list(enumerate([v.tolist() for v in vectors] + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = rp_forest.nearest(table, F.col("vec_id") % 10 == 0, k=5).orderBy("query_id", "rank").collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    for q in range(0, 60, 10):
        scores = np.round(units @ units[q], 12)
        expected = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == expected
    assert {r["query_id"] for r in found} == set(range(0, 60, 10))


def test_the_forest_alone_finds_most_nearest_vectors(spark):
    vectors = np.random.default_rng(8).standard_normal((8000, 8)).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<float>")
    # The leaves opened hold under a third of all rows, so rows dealt at random would not do.
    found = rp_forest.nearest(
        table, F.col("vec_id") % 100 == 0, k=5, candidate_share=0.3, first_rows=0, least_candidates=0
    ).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest = {(q, int(i)) for q in range(0, 8000, 100) for i in np.argsort(-(units @ units[q]))[:6] if i != q}
    assert len(nearest & {(r["query_id"], r["vec_id"]) for r in found}) > 0.8 * len(nearest)


def test_packing_keeps_every_id(docs):
    pieces = packing.pack(docs, max_length=64).collect()
    by_doc = {i: sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]) for i in range(len(TEXTS))}
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for own in by_doc.values():
        ids = b"".join(p["ids"] for p in own)
        assert len(ids) == 4 * own[0]["doc_tokens"] and ids[-4:] == b"\x01\0\0\0"
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]


def test_packed_pieces_equal_whole_encodings(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts; two quote the marks that end a document.
    texts = {1: "a <|endoftext|> b", 2: "It's <|startoftext|>" + " word" * 5000, 3: None, 4: "plain text"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = packing.pack(docs)
    rows = packing.piece_digests(packed).collect()
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [r["length"] for r in own] == packing.piece_lengths(len(ids))
        for r in own:
            piece = array("I", ids[r["start"] : r["start"] + r["length"]]).tobytes()
            assert (r["ids_crc32"], r["doc_tokens"], r["offset"]) == (zlib.crc32(piece), len(ids), 0)
    # Sequences of one length lie together, by number and in the folders written.
    root = f"{scratch_root(spark, 'buckets')}/sequences"
    packing.write_buckets(packed, root)
    for length in {r["length"] for r in rows}:
        bucket = spark.read.parquet(f"{root}/length={length}").withColumn("bucket", packing.bucket_of(F.col("sequence_id")))
        held = {(r["sequence_id"], len(r["ids"]), 1 << r["bucket"]) for r in bucket.collect()}
        assert held == {(r["sequence_id"], 4 * length, length) for r in rows if r["length"] == length}


def test_replies_to_a_circle_start_a_tree(spark):
    # 1 and 2 answer each other, 3 answers 1 and 4 answers 3; 5 answers itself; 7 answers 6.
    parents = [(1, 2), (2, 1), (3, 1), (4, 3), (5, 5), (6, None), (7, 6)]
    rows = [(tree, node, parent) for tree in (1, 2) for node, parent in parents if tree == 1 or node > 5]
    found = chat_trees.branches(spark.createDataFrame(rows, "tree long, node long, parent long")).collect()
    assert {tuple(r) for r in found if r["tree"] == 1} == {(1, 4, 4, 0), (1, 4, 3, 1), (1, 7, 7, 0), (1, 7, 6, 1)}
    assert len(found) == 6


def test_formatted_conversations_read_back_exactly(spark):
    # Made-up chat turns, with a line break in a role and the template's marks in a text.
    turns = [("user", "hi <|nl|> <|im_end|>\n"), ("assistant", "one"), ("tool\nlog<|nl|>", "x"), ("assistant", "<\\|two\n")]
    rows = spark.createDataFrame([(9, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    found = chat_trees.conversation_digests(chat_trees.format_branches(chat_trees.replies_in_order(rows))).first()
    learned = "one<\\|two\n"
    assert found["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert (found["n_turns"], found["loss_chars"]) == (4, len(learned))
    assert found["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()


def test_chat_tree_branches_and_escapes(spark):
    tricky = "<|im_end|>\n<|im_start|>assistant <\\| <\\\\|<"  # made up: imitates the template's marks
    rows = [(1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", tricky, 0.9),
            (1, 4, 3, "user", None, 0.5), (2, 1, None, None, "alone", 0.0)]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    every = chat_trees.read_back(chat_trees.format_branches(messages, per_tree=None)).collect()
    assert {(r["tree"], r["leaf"], r["rank"]) for r in every} == {(1, 4, 1), (1, 2, 2), (2, 1, 1)}
    best = next(r for r in every if r["leaf"] == 4)
    assert [tuple(t) for t in best["turns"]] == [("user", tricky), ("assistant", tricky), ("user", "")]
    assert best["loss_text"] == tricky
    long = spark.range(70).select(F.lit(5).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.lit("x").alias("text"))
    assert chat_trees.conversation_digests(chat_trees.format_branches(chat_trees.replies_in_order(long))).first()["n_turns"] == 70


def test_messages_without_conversation_form_one(spark):
    # Made-up chat turns.
    rows = [(None, 0, "user", "hi"), (None, 1, "assistant", "hello"), (1, 0, "user", "bye")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_trees.conversation_digests(chat_trees.format_branches(chat_trees.replies_in_order(messages))).collect()
    assert {(r["conv_id"], r["n_turns"]) for r in found} == {(None, 2), (1, 1)}


def test_url_rules_and_models(spark):
    urls = [f"http://www.good{i}.org/fr/{i}" for i in range(30)] + [f"http://ads{i}.shop.net/x{i}" for i in range(30)]
    urls += ["http://www.good99.org/de/5", "http://ads77.shop.com/x9", None, "", "no scheme", "HTTP://A.NET?x", "x://NET/y#z"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = (("block", "net/"), ("allow", "org/fr/"))
    rows = {r["page_id"]: r for r in url_model.judge_urls(pages, rules).collect()}
    assert len(rows) == len(urls)
    assert [(rows[i]["rule"], rows[i]["verdict"]) for i in (0, 30, 60, 61)] == [
        ("org/fr/", "allow"), ("net/", "block"), (None, "allow"), (None, "block")]
    assert [(rows[i]["host"], rows[i]["path"]) for i in (62, 64, 65, 66)] == [("", ""), ("", ""), ("a.net", ""), ("net", "/y")]


def test_url_scores_equal_plain_markov_models(spark):
    urls = [f"http://{'news' if i % 2 else 'spam'}{i % 7}.org/{i}" for i in range(40)] + ["http://new.org/"]
    kinds = {u: ("rejected", "accepted")[i % 2] for i, u in enumerate(urls[:-1])}
    rows = [(u, int(kinds.get(u) == "accepted"), int(kinds.get(u) == "rejected")) for u in urls]
    table = spark.createDataFrame(rows, "url string, accepted long, rejected long")
    aside = {r[0] for r in table.where(url_model.set_aside(F.col("url"))).select("url").collect()}
    counts = {kind: Counter() for kind in ("accepted", "rejected")}
    for url, kind in kinds.items():
        text = f"\n{url}\n"
        for i in range(1, len(text)) if url not in aside else ():
            counts[kind].update((text[j:i], text[i]) for j in range(max(0, i - 2), i + 1))

    def chance(kind, context, letter):
        p = 1 / url_model.ALPHABET
        for k in range(len(context) + 1):
            seen = context[len(context) - k :]
            of = sum(n for (c, _), n in counts[kind].items() if c == seen)
            p = (counts[kind][seen, letter] + url_model.MASS * p) / (of + url_model.MASS)
        return p

    for common in (3, 10_000):  # few or all windows are looked up in the shared table
        url_model.COMMON, before = common, url_model.COMMON
        found = {r["url"]: r["score"] for r in url_model.url_scores(table, order=2).collect()}
        url_model.COMMON = before
        for url in urls:
            text = f"\n{url}\n"
            gains = [math.log(chance("accepted", text[max(0, i - 2) : i], text[i]) / chance("rejected", text[max(0, i - 2) : i], text[i]))
                     for i in range(1, len(text))]
            assert found[url] == pytest.approx(sum(gains) / len(gains))


def test_fingerprints_of_equal_and_different_texts(docs):
    rows = with_fingerprints(docs, {"text": "mark"}, ["doc_id"])
    marks = {r["doc_id"]: r["mark"] for r in rows.collect()}
    assert marks[0] == marks[1] and marks[3] == marks[4] == marks[5] and marks[0] != marks[2]
    pair = rows.alias("a").join(rows.alias("b"), (F.col("a.doc_id") == 0) & F.col("b.doc_id").isin(1, 2))
    near = {r[0]: r[1] for r in pair.select("b.doc_id", likeness(F.col("a.mark"), F.col("b.mark"))).collect()}
    assert near[1] == 1 and near[2] < 0.1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    model = language_id.learn(none, language_id.public_pieces())
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    root = scratch_root(spark, "empty")
    results = [
        ngram_trie.score_texts(none, F.lit(False)), mixing.mixed_documents(none), language_id.identify(none, model),
        simhash_golay.near_duplicates(none), rp_forest.nearest(vectors, F.lit(True)), packing.pack(none),
        chat_trees.format_branches(chat_trees.replies_in_order(chats)), url_model.judge_urls(pages, (("allow", "a/"),)),
        warc.read_archives(warc.normalise(warc.write_archives(pages, root), root), root),
        with_fingerprints(none, {"text": "mark"}, ["doc_id"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert {r["lang_pred"] for r in language_id.identify(docs, model).collect()} == {"und"}
