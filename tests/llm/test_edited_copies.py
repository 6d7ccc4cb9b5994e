"""Many edited copies of one text link with the text, not with each other. All texts are made up."""

import random

from pyspark.sql import functions as F

from cartlens.llm import set_join


def test_copies_meet_through_their_source(spark, monkeypatch):
    rng = random.Random(5)
    source = [f"w{k}" for k in range(200)]
    texts = [" ".join(source)]
    for k in range(60):
        words = list(source)
        for at in rng.sample(range(10, 190), 3):
            words[at] = f"edit{k}x{at}"
        texts.append(" ".join(words))
    texts += [" ".join(f"other{k}n{j}" for j in range(30)) for k in range(5)]
    ids = rng.sample(range(1000), len(texts))
    sets = [{tuple(w[j:j + 5]) for j in range(len(w) - 4)} for w in map(str.split, texts)]
    link = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    assert not any(link(a, b) for k, a in enumerate(sets[1:9]) for b in sets[k + 2:9])
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if link(sets[i], sets[j]):
                a, b = root[i], root[j]
                root = [a if r == b else r for r in root]
    want = {ids[k]: min(ids[j] for j in range(len(ids)) if root[j] == root[k]) for k in range(len(ids))}

    compared = []
    pairs = set_join.cross_pairs
    monkeypatch.setattr(set_join, "cross_pairs", lambda *a: compared.append(pairs(*a)) or compared[-1])
    docs = spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string")
    got = set_join.near_duplicate_groups(docs, 5, 80)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == want
    assert len(set(want.values())) == 6 and compared[0].agg(F.count("*")).first()[0] <= 60


def test_further_leaders_read_crowded_lists_only(spark, monkeypatch):
    common = [f"w{k}" for k in range(40)]
    crowd = [" ".join([*common, *(f"own{k}n{j}" for j in range(30))]) for k in range(20)]
    pairs = [f"{' '.join(f'pair{k}n{j}' for j in range(30))} end{side}" for k in range(10) for side in "ab"]
    docs = spark.createDataFrame([*enumerate(crowd + pairs)], "doc_id long, text string")
    read = []
    leaders = set_join.further_leader_pairs
    monkeypatch.setattr(set_join, "further_leader_pairs", lambda lists, *a: read.append(lists) or leaders(lists, *a))
    groups = {r["doc_id"]: r["component_id"] for r in set_join.near_duplicate_groups(docs, 5, 80).collect()}
    assert groups == {k: k if k < 20 else k - k % 2 for k in range(40)}
    members = read[0].groupBy("token", "band").count()
    assert members.where(F.col("count") <= set_join.CROWDED).count() == 0
