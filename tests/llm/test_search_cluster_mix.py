"""Ranked search, clustering and mixing against direct computations on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerloom.llm import clustering, mixing, ranked_search
from ledgerloom.llm.ranked_search import ImpactLists

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id bigint, text string, source string, item_id int"


def terms_in(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_directly(documents: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(doc_id, Counter(terms_in(text))) for doc_id, text in documents]
    held = Counter(term for _, c in counts for term in c)
    number, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found = set()
    for item in {q[0] for q in queries}:
        wanted = {t for q in queries if q[0] == item for t in terms_in(q[1])}
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * number // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)}
    return found


def some_texts(count: int, seed: int) -> list[str]:
    random = np.random.default_rng(seed)
    words = [f"w{i}" for i in range(60)] + ["Über", "naïve", "Été", "3D"]
    share = 1 / np.arange(1, len(words) + 1)
    return [" ".join(random.choice(words, random.integers(1, 40), p=share / share.sum())) for _ in range(count)]


def test_search_ranks_as_scoring_every_document_does(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    texts = some_texts(400, 1)
    documents = [*enumerate(texts + texts[:90]), (900, None), (901, ""), (902, "-- !"), (903, "w1 " * 30_000), (904, "W50,w50;ÉTÉ été")]
    queries = [(1, "w1 w40 über"), (2, "w50"), (3, "unknownterm"), (4, None), (5, "W3 w3 w7"), (5, "naïve"), (6, "Été")]
    table = spark.createDataFrame([(d, t, None, 5) for d, t in documents], DOCUMENTS)
    found = ranked_search.search(table.repartition(5), spark.createDataFrame([(*q, "x") for q in queries], "item_id bigint, text string, doc_id string"), k=20)
    assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == ranked_directly(documents, queries, 20)


def test_search_in_several_blocks_of_queries_and_lists(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 5)
    documents = [*enumerate(some_texts(120, 2)), (None, "w1 w2"), (None, "w1 w2")]
    queries = [*enumerate(some_texts(12, 3))]
    table = spark.createDataFrame([(d, t, None, 5) for d, t in documents], DOCUMENTS)
    found = ranked_search.search(table, spark.createDataFrame(queries, "item_id bigint, text string"), k=300)
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == {(i, r, d, s) for i, r, d, s in ranked_directly(documents, queries, 300)} and len(rows) == len(set(rows))


def test_search_of_or_for_nothing(spark):
    texts = spark.createDataFrame([(1, "w1", "a", 1)], DOCUMENTS)
    queries = spark.createDataFrame([(1, "w1")], "item_id bigint, text string")
    assert ranked_search.search(texts.limit(0), queries).count() == 0
    assert ranked_search.search(texts, queries.limit(0)).count() == 0


def test_search_leaves_most_of_the_lists_unread_when_few_documents_stand_out():
    documents, width = 20_000, 3
    impact = np.ones((documents, 2), np.int64)
    impact[:60] = 1000
    lists = ImpactLists(np.repeat(np.arange(documents), 2), np.tile([0, 1], documents), impact.ravel(), documents, width)
    found, scores = lists.best(np.array([0, 1]), 50, np.empty(0, np.int64))
    assert len(found) < 500 and (scores == 2000).sum() == 60


def clustered_directly(vectors: dict[int, np.ndarray], k: int, rounds: int) -> tuple[dict, np.ndarray]:
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"2:{v}".encode()).hexdigest())
    centroids = np.array([vectors[v] for v in order[:k]])

    def nearest() -> dict[int, tuple[int, int]]:
        return {v: min((int(((x - c) ** 2).sum()), i) for i, c in enumerate(centroids)) for v, x in vectors.items()}

    for _ in range(rounds):
        members = defaultdict(list)
        for v, (_, i) in nearest().items():
            members[i].append(vectors[v])
        for i, xs in members.items():
            centroids[i] = np.sum(xs, axis=0) // len(xs)
    return nearest(), centroids


def test_clusters_equal_a_direct_computation_with_many_ties(spark):
    random = np.random.default_rng(4)
    raw = {i: random.integers(-2, 3, 6) / 4 for i in range(700)}  # few distinct values: equal distances abound
    broken = [(1000, None), (1001, [1.0] * 5), (1002, [1.0] * 7), (1003, [None] + [1.0] * 5), (1004, [float("nan")] * 6), (1005, [float("-inf")] * 6), (1006, [])]
    rows = [(i, x.tolist(), 7) for i, x in raw.items()] + [(i, x, 7) for i, x in broken]
    found = clustering.cluster(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, cluster int").repartition(3), 30, 3, width=6).collect()
    expected, centroids = clustered_directly({i: np.floor(256 * x).astype(np.int64) for i, x in raw.items()}, 30, 3)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == expected
    assert all(r["centroid"] == centroids[r["cluster"]].tolist() for r in found)
    inertia = Counter()
    for distance, number in expected.values():
        inertia[number] += distance
    assert all(r["cluster_inertia"] == inertia[r["cluster"]] and r["inertia"] == inertia.total() for r in found)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0])], "vec_id bigint, embedding array<float>")
    found = clustering.cluster(rows, 40, 2, width=2).collect()
    assert [(r["cluster"], r["distance"]) for r in found] == [(0, 0)] * 3
    assert clustering.cluster(rows, 40, 2).count() == 0


def test_the_tree_finds_the_nearest_centroid_of_spread_groups_without_visiting_all():
    random = np.random.default_rng(5)
    centroids = (random.integers(0, 8, (64, 8)) * 1000).astype(np.int64)
    vectors = centroids[random.integers(0, 64, 500)] + random.integers(-30, 30, (500, 8))
    number, distance = clustering.nearest(vectors, centroids, clustering.build_tree(centroids))
    direct = clustering.squared_distances(vectors, centroids)
    assert (number == direct.argmin(1)).all() and (distance == direct.min(1)).all()


def test_targets_share_what_full_sources_cannot_take():
    assert mixing.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.targets([1000, 1000, 10], [1, 1, 8]) == [990, 990, 30]
    assert mixing.targets([0, 5], [1, 2]) == [0, 5] and mixing.targets([], []) == []


def test_a_permutation_hits_every_value_once():
    for count in (1, 2, 5, 64, 1000):
        assert sorted(mixing.permuted(np.arange(count), count, [1, 2])) == list(range(count))


def test_shards_take_all_draws_once_and_know_their_quota_alone():
    draws = mixing.Draws(np.array([40, 7, 1]), np.array([90, 21, 0]), seed=3, shard_blocks=10)
    whole = list(draws.quotas(0, draws.shards))
    assert sum(q for _, _, q in whole).tolist() == [90, 21, 0] and {int(q.sum()) for _, _, q in whole} <= {9, 10}
    end = np.zeros(3, int)
    for _, start, quota in whole:
        assert (start == end).all()
        end = start + quota
    (_, start, quota), = draws.quotas(5, 6)
    assert (start == whole[5][1]).all() and (quota == whole[5][2]).all()


@pytest.fixture(scope="module")
def mixed(spark):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(["word"] * int(random.integers(0, 60))), ["a", "b", "b", "b", None, "é"][i % 6], 1) for i in range(900)]
    rows += [(5000, None, "a", 1), (5001, "\n\t ", "b", 1), (5002, "long " * 20_000, "b", 1), (None, "no id here", "a", 1), (3, "twice", "a", 1), (3, "twice", "a", 1), (5003, None, "only empty", 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, start int")
    return rows, table, mixing.mix(table.repartition(4))


def test_sources_meet_their_targets_and_no_text_is_taken_more_than_three_times(mixed):
    rows, _, mix = mixed
    taken = mixing.taken_words(mix).collect()
    assert Counter((r["doc_id"], r["size"]) for r in taken) == Counter((d, len((t or "").split())) for d, t, _, _ in rows)
    assert all(r["taken"] <= 3 * r["size"] for r in taken)
    total = defaultdict(int)
    for r in taken:
        total[r["target"], r["source_size"]] += r["taken"]
    assert sum(t for t, _ in total) == pytest.approx(sum(r["size"] for r in taken))
    assert all(abs(words - target) <= max(2, 0.002 * target) for (target, _), words in total.items())


def test_spans_lie_within_their_documents_and_reruns_agree(mixed):
    _, table, mix = mixed
    spans = mix.spans.join(mix.documents.where("size > 0"), ["source_no", "start"])
    assert spans.where("words < 1 or first_word < 0 or first_word + words > size").count() == 0
    again = mixing.mix(table.repartition(7)).spans
    assert mix.spans.exceptAll(again).count() == 0 == again.exceptAll(mix.spans).count()


def test_a_mix_of_nothing(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mixing.taken_words(mixing.mix(table)).count() == 0
