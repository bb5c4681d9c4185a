"""The text operators on small rows, odd ones included, against direct computations.

All texts, pages and conversations here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import (
    boosted_trees, byte_bpe, chat_format, decontamination, html_text, language_id, line_dedup, quality, queries, simhash, url_filter)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " \n\t ", "one", "one", "日本語 🎉 é", "long " * 20_000]


def documents(spark, texts, lang="en"):
    rows = [(k, t, lang if isinstance(lang, str) else lang[k], "s", None if t is None else len(t)) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentence(pick, n, words=900):
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


def test_trees_learn_and_stay_monotonic():
    pick = np.random.default_rng(3)
    rows = pick.random((3000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.1 * pick.standard_normal(3000)) > 0.6
    forest = boosted_trees.fit(rows, labels, {0: 1})
    assert ((forest.probability(rows) > 0.5) == labels).mean() > 0.9
    line = np.tile(pick.random((50, 1, 3)), (1, 40, 1))
    line[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(forest.margin(line.reshape(-1, 3)).reshape(50, 40), axis=1) >= -1e-9).all()
    assert len(boosted_trees.fit(np.zeros((0, 3)), np.zeros(0)).margin(rows)) == 3000


def test_quality_counts(spark):
    eight = " ".join(f"r{k}" for k in range(8))
    texts = [*ODD, f"{eight} x {eight} y ## <b>", "a b\na b\n \n \nc"]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(spark, texts), spark.createDataFrame([], "doc_id bigint, quality int")).collect()}
    assert [got[k]["n_words"] for k in range(9)] == [0, 0, 0, 1, 1, 3, 20_000, 20, 5]
    assert (got[7]["n_symbols"], got[7]["n_repeat_words"], got[7]["base_failed"]) == (4, 16, True)
    assert (got[8]["n_dup_lines"], got[8]["word_chars"], got[8]["kept"]) == (1, 5, False)


def test_repeated_passages_go_and_the_first_stays(spark):
    pick = random.Random(1)
    passage = sentence(pick, 60)
    several = "\n".join(sentence(pick, 30) for _ in range(8))
    texts = [*ODD, f"start one\n{passage}\nend one", f"other\nstart\n{passage}\nrest", several, several, "Licensed\nfreely", "Licensed\nfreely"]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_chunks(documents(spark, texts).withColumn("gone", F.lit(1))).collect()}
    assert got[7]["text"] == texts[7] and got[8]["text"] == "other\nstart\nrest" and got[8]["n_chars"] == 16
    assert got[9]["text"] == several and len(got[10]["text"]) < len(several) / 2
    assert [got[k]["text"] for k in (*range(7), 11, 12)] == [texts[k] for k in (*range(7), 11, 12)]
    assert line_dedup.drop_repeated_chunks(documents(spark, [])).count() == 0


def test_repeated_short_lines_go_whole(spark):
    pick = random.Random(11)
    passages = ["\n".join(sentence(pick, 60 // n + 1) for _ in range(n)) for n in range(2, 11)] + [f"{sentence(pick, 30)}\n{sentence(pick, 30)}" for _ in range(9)]
    texts = [f"{sentence(pick, 9)}\n{p}\n{sentence(pick, 9)}" for _ in range(2) for p in passages]
    verse = "\n".join(sentence(pick, 6) for _ in range(40)) + "\n"
    refrain = sentence(pick, 30)
    got = [r["text"] for r in line_dedup.drop_repeated_chunks(documents(spark, [*texts, verse, verse, "\n".join([refrain] * 7)])).orderBy("doc_id").collect()]
    n = len(passages)
    assert got[:n] == texts[:n]
    assert got[n : 2 * n] == ["\n".join(t.split("\n")[:: t.count("\n")]) for t in texts[n:]]
    assert got[2 * n :] == [verse, "", f"{refrain}\n{refrain}"]


def test_only_equal_bytes_go(spark):
    pick = random.Random(17)
    passage = sentence(pick, 55)
    texts = [passage, f"{sentence(pick, 9)}\n{passage}", sentence(pick, 55), "\n".join(sentence(pick, 12) for _ in range(5))]
    for modulus in (line_dedup.PRIME, 1):  # with 1, all hashes are equal
        got = line_dedup.drop_repeated_chunks(documents(spark, texts), modulus).orderBy("doc_id").collect()
        assert [r["text"] for r in got] == [passage, texts[1].split("\n")[0], *texts[2:]]


def test_matches_grow_from_equal_chunks(spark):
    pick = random.Random(20)
    passage = [sentence(pick, n) for n in (30, 35, 30)]
    texts = ["\n".join(passage), "\n".join([sentence(pick, 9), *passage, sentence(pick, 9)])]
    got = line_dedup.drop_repeated_chunks(documents(spark, texts), 1).orderBy("doc_id").collect()  # all hashes are equal
    assert [r["text"] for r in got] == [texts[0], "\n".join(texts[1].split("\n")[::4])]


def test_corpus_keeps_passages_that_only_hash_alike(spark, monkeypatch):
    pick = random.Random(19)
    passages = [sentence(pick, 55) for _ in range(3)]
    docs = documents(spark, [*passages, f"again\n{passages[0]}"])
    monkeypatch.setattr(line_dedup.drop_repeated_chunks, "__defaults__", (1,))  # all hashes are equal
    got = corpus_pipeline.repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r["text"] for r in got] == [*passages, "again"]


def test_equal_passages_hold_equal_chunks():
    pick = random.Random(18)
    passage = [sentence(pick, pick.randrange(4, 15)) for _ in range(12)]
    inside = []
    for n in (3, 8):
        text = [*[sentence(pick, pick.randrange(30)) for _ in range(n)], *passage, sentence(pick, 8)]
        inside.append({(at - n, size, code, chunk) for at, size, code, chunk, _ in line_dedup.chunks("\n".join(text)) if n <= at and at + size <= n + 12})
    assert inside[0] == inside[1] and 2 < len({chunk for *_, chunk in inside[0]}) < len(inside[0])


def test_simhash_groups_match_all_pairs(spark):
    pick = random.Random(2)
    base = [sentence(pick, 300) for _ in range(25)]
    near = [" ".join("new" if pick.random() < 0.01 else w for w in t.split()) for t in base for _ in range(3)]
    texts = [*ODD, *base, *near, "A B", "a\tb"]
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(documents(spark, texts)).collect()}

    def direct(text):
        words = [w.decode() for w in (text or "").encode().lower().split()]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert all(got[k][0] == direct(t) for k, t in enumerate(texts) if k != 6)
    group = {k: k for k in got}
    for _ in got:
        for a in got:
            group[a] = min(group[b] for b in got if (got[a][0] ^ got[b][0]).bit_count() <= 3)
    assert {k: c for k, (_, c) in got.items()} == group
    assert simhash.drop_near_duplicates(documents(spark, texts)).count() == len(set(group.values()))


def test_spaced_seeds_find_changed_passages_only(spark):
    pick = random.Random(4)
    items = [sentence(pick, 30) for _ in range(5)]
    changed = items[1].split()
    changed[3] = changed[11] = changed[19] = "changed"
    texts = [*ODD, f"before {items[0]} after", " ".join([sentence(pick, 40), *changed]), sentence(pick, 3000), items[2][:40]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["at"]) for r in decontamination.leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(7, 0, 1), (8, 1, 40)}
    assert decontamination.drop_leaks(documents(spark, texts), benchmark).count() == len(texts) - 2
    assert decontamination.drop_leaks(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_every_accepted_replacement_is_found(spark):
    pick = random.Random(13)
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in (3, *range(5, 15), 20)}
    texts, expected = [], set()
    for n, words in items.items():
        size = min(n, 13)
        for gone in (gone for count in range(4) for gone in combinations(range(size), count)):
            if len(gone) == 3 and pick.random() > 0.05:
                continue
            if n >= 5 and 5 * (size - len(gone)) >= 4 * size:
                expected.add((len(texts), n))
            copy = ["new" if k in gone else w for k, w in enumerate(words[:size])]
            texts.append(" ".join([*sentence(pick, pick.randrange(4)).split(), *copy, "after"]))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id bigint, text string")
    found = decontamination.leaks(documents(spark, texts), benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    unnamed = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert decontamination.drop_leaks(unnamed, benchmark).count() == len(texts) - len({k for k, _ in expected})


def test_token_ids_are_spelled_row_by_row():
    tokens = pa.array([b"a", b"\xe9", b"a\xe9"])
    rows = pa.array([[], [2, 0], None, [1], []], pa.list_(pa.int32()))
    assert byte_bpe.spell(rows, tokens).to_pylist() == [b"", b"a\xe9a", None, b"\xe9", b""]
    assert byte_bpe.spell(rows.slice(1, 3), tokens).to_pylist() == [b"a\xe9a", None, b"\xe9"]
    assert byte_bpe.spell(rows.slice(4), tokens).to_pylist() == [b""]


def test_known_words_are_found_without_a_python_table_of_all():
    words = pa.array([f"w{k}" for k in range(100_000)])
    ids = pa.array([[k, 7] for k in range(100_000)], pa.list_(pa.int32()))
    known = byte_bpe.WordsAhead(words, ids, {b"a": 5, b"aa": 6})
    tracemalloc.start()
    try:
        found = known.look_up(pa.array([["w9", "new", "w99999", "w9"], [], ["a" * 301, "w0"]]))
        assert tracemalloc.get_traced_memory()[1] < 4_000_000
    finally:
        tracemalloc.stop()
    assert found.to_pylist() == [
        [{"ids": [9, 7], "rest": "new"}, {"ids": [99999, 7, 9, 7], "rest": None}], [{"ids": [], "rest": None}],
        [{"ids": [6] * 150 + [5, 0, 7], "rest": None}]]


def test_bpe_ids_are_those_of_tiktoken(spark):
    file = byte_bpe.default_rank_file()
    with open(file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    direct = tiktoken.Encoding("direct", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(12)
    texts = [*ODD, "I'll don't 123abc \n\n  x　y", "unbrokenletters" * 30, "<|endoftext|>\x00\x85", "", "a " + "".join(pick.choices("abetnorsié日", k=100_000)) + " b"]
    texts += [" ".join("".join(pick.choices("abetnorsi", k=pick.randrange(1, 300))) for _ in range(pick.randrange(9))) for _ in range(40)]
    docs = documents(spark, texts)
    few = byte_bpe.vocabulary(docs, file, words_ahead=3)
    for rows in (byte_bpe.encode_documents(docs, file), byte_bpe.decode(byte_bpe.encode(docs, few), few)):
        for r in rows.collect():
            text = texts[r["doc_id"]] or ""
            assert list(r["ids"]) == direct.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()
    assert byte_bpe.encode_documents(documents(spark, []), file).count() == 0


def test_languages_of_known_and_unknown_words(spark):
    pick = random.Random(5)
    parts = {"xx": ["ka", "lo", "mi"], "yy": ["shu", "bre", "tzo"]}
    langs = ["xx", "yy"] * 60
    texts = [" ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(20)) for lang in langs]
    model = language_id.learn(documents(spark, texts, langs))
    asked = documents(spark, [None, "", "123 !", "kalomikalolomi", "shubrebretzoshu 7", *texts])
    got = [r["lang_pred"] for r in language_id.predict_languages(asked, model).orderBy("doc_id").collect()]
    assert got == ["und", "und", "und", "xx", "yy", *langs]


def test_unknown_words_count_as_the_mean_of_their_n_grams():
    model = language_id.LanguageModel(["xx", "yy"], {"ka": 0}, np.array([[-1.0, -3.0]]), {"^lo": 0, "o": 1, "$": 2}, np.array([[-2.0, -4.0], [-5.0, -1.0], [-2.0, -1.0]]))
    assert model.score(Counter({"ka": 2, "lo": 3, "zz": 1})).tolist() == [-2 - 9 - 2, -6 - 6 - 1]


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://A.Example.NET/en/x", "example.net/en/", "allow"), ("http://example.net/fr/", "net/", "block"), ("https://notexample.com/de/x", None, "allow"),
    ("https://b.example.com/de/?q", "example.com/de/", "block"), ("http://x.org/fr/#t", "org/fr/", "allow"), ("http://bad.io/a/?x=1", None, "block"),
    (None, None, "allow"), ("no scheme", None, "allow")])
def test_url_verdicts(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id bigint, url string")
    listed = spark.createDataFrame([("https://www.bad.io/a",), (None,)], "url string")
    row = url_filter.judge_urls(pages, listed).first()
    assert (row["rule"], row["verdict"]) == (rule, verdict)


def test_chats_are_read_back(spark):
    hard = r"<|end|> <\| <\\| \### Assistant: </turn> <"
    rows = [(1, 1, "assistant", hard), (1, 0, "user", hard), (1, 2, None, None), (2, None, "assistant", "é🎉")]
    got = {r["conv_id"]: r for r in queries.chat_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n{hard}\nassistant\n{hard}\n\n\n".encode()).hexdigest()
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (len(hard), hashlib.sha256(hard.encode()).hexdigest())
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (1, 2)


def test_attachments_become_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", None), ("text", " and ", None, None), ("document", None, "b.pdf", 12)]
    chat = chat_format.format_conversations(spark.createDataFrame(
        [(1, 0, "user", parts)], f"conv_id bigint, turn bigint, role string, parts {chat_format.PARTS}")).first()
    assert chat["formatted"] == "<|role|>user<|text|>see <|image:0|> and <|document:1|><|end|>"
    assert [(a["ref"], a["tokens"]) for a in chat["attachments"]] == [("a.png", 576), ("b.pdf", 12)] and chat["attachment_tokens"] == 588


def test_control_strings_across_text_parts_stay_text(spark):
    parts = [("text", "a <", None, None), ("text", "|end|>", None, None), ("audio", None, "c.wav", None), ("text", "|>", None, None), ("text", None, None, None)]
    schema = f"conv_id bigint, turn bigint, role string, parts {chat_format.PARTS}"
    chat = chat_format.format_conversations(spark.createDataFrame([(1, 0, "assistant", parts)], schema))
    turns = chat.select(chat_format.read_turns("formatted").alias("t"), chat_format.read_learned("formatted", "loss_mask").alias("learned")).first()
    assert [(t["role"], t["text"]) for t in turns["t"]] == [("assistant", "a <|end|><|audio:0|>|>")] and turns["learned"] == "a <|end|><|audio:0|>|>"


def test_article_text(spark):
    page = ("<body><nav><ul><li><a href=/>Home</a></ul></nav><div class=cookie-notice>We use cookies.</div><article><h1>A &amp; B</h1>"
            "<p>First \n part, of some length.<p>Second part, which is longer still.<script>x()</script></article><footer>Imprint</footer></body>")
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id bigint, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(rows).collect()}
    assert got[1][0] == "A & B\n\nFirst part, of some length.\n\nSecond part, which is longer still."
    assert got[2] == got[3] == ("", 0)


@pytest.mark.parametrize("html, blocks", [
    ("<html><head><title>T</title><meta charset=utf-8><body><h1>A</h1><p>One<p>Two", ["A", "One", "Two"]),
    ("<head><title>T</title><link href=x><h1>A</h1><ul><li>One<li>Two</ul>", ["A", "One", "Two"]),
    ("<head><title>T</title>Bare<p>One", ["Bare", "One"]),
    ("<head><noscript><img src=x>No</noscript><template><p>No</template></head><p>One", ["One"]),
    ("<div><button>Menu<p>One</p><svg><path><p>Two</p><select><option>x<h2>Three</h2></div>Four", ["One", "Two", "Three", "Four"]),
    ("<div><button><div>Menu</div></button><noscript><p>No</p></noscript><p>One</div>", ["One"])])
def test_missing_end_tags_silence_nothing(html, blocks):
    assert [text for _, text in html_text.Page(html).blocks] == blocks
