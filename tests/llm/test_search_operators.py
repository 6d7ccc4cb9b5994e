"""Joins, searches, scores, pseudonyms and page text against brute force and small worked cases."""

import math
import random
import time

import numpy as np

from cartlens.llm import components, page_text, pseudonyms, set_join, top_inner, toxicity, vector_join


def groups(ids, links):
    """Smallest reachable id of each, by plain search."""
    near = {i: {i} for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = min(seen)
    return out


def test_components_of_a_chain(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 50), (60, 60)]
    got = {r["id"]: r["component_id"] for r in components.components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(1, 31)}, 40: 40, 50: 40}


def test_text_groups(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=n)) for n in (3, 30, 60, 61)]
    texts = [None, "", " \n", *base]
    for text in base * 12:
        words = text.split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice("xyz")
        texts.append(" ".join(words).upper() if rng.random() < 0.3 else "\n".join(words))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    sets = {}
    for k, t, _ in rows:
        words = (t or "").lower().split()
        sets[k] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = groups(sets, links)
    df = spark.createDataFrame(rows, "doc_id long, text string, size string")
    got = set_join.near_duplicate_groups(df, width=5, percent=80).collect()
    assert sorted(tuple(r) for r in got) == sorted((k, len(s), want[k]) for k, s in sets.items())
    assert set_join.near_duplicate_groups(df.limit(0)).count() == 0


VECTOR = "vec_id long, embedding array<float>, label int, first string"


def test_vector_groups(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((6, 16))
    good = np.concatenate([base, *(base + rng.standard_normal(base.shape) * s for s in (0.05, 0.1, 0.15, 0.2)), base])
    rows = [(k, [float(np.float32(c)) for c in v], k % 2, "x") for k, v in enumerate(good)]
    odd = [None, [0.0] * 16, [math.nan] * 16, [None] * 16, []]
    rows += [(100 + k, v, 0, "x") for k, v in enumerate(odd)] + [(200, rows[0][1], None, "x")]
    unit = {r[0]: np.array(r[1]) / np.linalg.norm(r[1]) for r in rows[:len(good)]}
    links = [(a, b) for a in unit for b in unit if a < b and a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    want = groups([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in pair for pair in links) for r in rows}
    df = spark.createDataFrame(rows, VECTOR)
    got = vector_join.near_duplicate_vectors(df, 0.98).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, count[i], want[i], want[i] == i) for i in want)
    assert vector_join.near_duplicate_vectors(df.limit(0)).count() == 0


def test_top_products(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in v], 0, "x") for k, v in enumerate(rng.integers(-3, 4, (80, 6)) / 4)]
    df = spark.createDataFrame(rows + [(900, None, 0, "x"), (901, [math.inf] * 6, 0, "x")], VECTOR)
    whole = np.floor(256 * np.array([r[1] for r in rows]))
    want = []
    for q in range(0, 80, 10):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(80), -scores)) if k != q][:5]
        want += [(q, rank, k, int(scores[k])) for rank, k in enumerate(best, 1)]
    got = top_inner.top_inner_products(df, df.where("vec_id % 10 = 0"), 5).collect()
    assert sorted(tuple(r) for r in got) == want
    assert top_inner.top_inner_products(df.limit(0), df, 5).count() == 0


def made_up_texts(n, seed):
    """Invented words; every fourth text holds two insults, some with letters dropped in."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ta", "lo", "mi", "ren", "su", "ka", "bor"], k=rng.randint(1, 3)))
    texts, toxic = [], []
    for k in range(n):
        words = [word() for _ in range(rng.randint(5, 40))]
        if k % 4 == 0:
            words += rng.choices(["idiot", "idiots", "moron", "m.o.r.o.n", "id1ot"], k=2)
            rng.shuffle(words)
        texts.append(" ".join(words))
        toxic.append(int(k % 4 == 0))
    return texts, toxic


def test_toxicity_on_held_out_texts(spark):
    model = toxicity.train(*made_up_texts(400, 1))
    texts, toxic = made_up_texts(200, 2)
    texts += [None, "", "i d i o t  m o r o n s"]
    df = spark.createDataFrame([(k, t, 1.0) for k, t in enumerate(texts)], "doc_id long, text string, score double")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_documents(df, model).collect()}
    assert sum((score[k] >= 0.5) == t for k, t in enumerate(toxic)) >= 0.97 * len(toxic)
    assert score[200] == score[201] < 0.5 < score[202]
    kept = toxicity.filter_documents(df, model)
    assert kept.columns == df.columns and {r["doc_id"] for r in kept.collect()} == {k for k in score if score[k] < 0.5}
    assert toxicity.train([], []).probability(np.array([[1.0, 1.0]])) == 0.5


def test_toxicity_tells_words_of_other_scripts_apart():
    # Made-up texts, written with Korean and with Chinese characters.
    for first in (0xAC00, 0x4E00):
        letters = {ord("a") + k: first + 4 * k for k in range(26)}
        (texts, toxic), (others, expected) = made_up_texts(400, 1), made_up_texts(200, 2)
        model = toxicity.train([t.translate(letters) for t in texts], toxic)
        found = toxicity.Judge(model).scores([t.translate(letters) for t in others]) >= 0.5
        assert (found == expected).mean() >= 0.97


def test_toxicity_follows_the_real_share_of_labels(spark):
    # Made-up texts whose labels can't be told from their words: one in ten is toxic.
    rng = random.Random(0)
    texts = [t for t, toxic in zip(*made_up_texts(1600, 1)) if not toxic]
    documents = spark.createDataFrame([*enumerate(texts[:1000])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(rng.random() < 0.1)) for k in range(1000)], "doc_id long, toxic int")
    model = toxicity.train_on(documents, labels, max_rows=120)
    assert (toxicity.Judge(model).scores(texts[1000:]) >= 0.5).mean() < 0.3


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    values = ["4785380592391139", "152.143.123.131", "+1 (980) 555-6268", "jo.doe42@mail8.example.com", "1987-02-28",
              "DE89 3704 0044 0532 0130 00", "123-45-6789"]
    text = "a " + ", b ".join(values) + " end. version 3.0, 4785380592391138, 2023-02-30"
    new, kinds = pseudonyms.pseudonymize(text, b"k")
    assert kinds == ["card", "address", "phone", "email", "date", "account", "social_security"]
    assert not any(v in new for v in values) and new.endswith("version 3.0, 4785380592391138, 2023-02-30")
    assert pseudonyms.pseudonymize(new, b"k")[1] == kinds and pseudonyms.pseudonymize(text, b"other")[0] != new
    assert pseudonyms.pseudonymize(f"again {values[0]}", b"k")[0].split()[1] in new
    assert sorted(pseudonyms.permute(v, 97, b"k", "x") for v in range(97)) == [*range(97)]
    df = spark.createDataFrame([(1, text, "x"), (2, None, "y"), (3, "", None)], "doc_id long, text string, kinds string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymize_documents(df, b"k").collect()}
    assert (got[1]["text"], got[1]["kinds"], got[2]["text"], got[3]["text"]) == (new, "x", None, "")


def test_all_addresses_but_the_machines_own_and_masks_get_pseudonyms():
    # Made-up addresses and phone number.
    values = ["233.254.104.120", "240.56.125.154", "255.1.2.3", "224.0.0.1", "8.8.4.4"]
    new = [pseudonyms.pseudonymize(v, b"k") for v in values]
    assert all(kinds == ["address"] for _, kinds in new) and not {n for n, _ in new} & {*values}
    many = [pseudonyms.address(f"{k}.1.2.3", b"k") for k in range(1, 256) if k != 127]
    assert len({*many}) == 254 and max(int(a.split(".")[0]) for a in many) > 223
    for kept in ("0.1.2.3", "127.0.0.1", "255.255.240.0", "255.255.255.255", "256.1.2.3"):
        assert pseudonyms.pseudonymize(kept, b"k") == (kept, [])
    assert pseudonyms.pseudonymize("+1 (826) 555-4081 190.137.223.204", b"k")[1] == ["phone", "address"]


def test_page_text(spark):
    page = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='wrap'><div class=sidebar>Side</div><div class='post n{0}'><h2>Head &amp; {0}</h2><p>First\n one<br>more"
            "<p>Second <b>bold</b> {0}</div><div class=comments><p>Reader says</div></div><footer>Foot</footer>")
    rows = [(k, f"http://a.example.com/{k}", page.format(k)) for k in range(3)]
    rows += [(7, None, "<p>alone"), (8, "http://b.example.com", None), (9, "x", "")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(df).collect()}
    assert got == {**{k: f"Head & {k}\nFirst one more\nSecond bold {k}" for k in range(3)}, 7: "alone", 8: "", 9: ""}
    assert page_text.extract_pages(df.limit(0)).count() == 0


def test_page_with_an_empty_container_keeps_its_text(spark):
    rows = [(k, "http://a.example.com/", f"<article><p>Story {k}</article>") for k in range(3)]
    rows.append((3, "http://a.example.com/", "<article></article><div class=story><p>Told elsewhere</div>"))
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_pages(df).collect()}
    assert got == {0: "Story 0", 1: "Story 1", 2: "Story 2", 3: "Told elsewhere"}


def test_long_broken_pages_take_linear_time():
    # Made-up markup that never closes its tags, quotes or elements, about a megabyte each.
    story = "<article><p>The harbour stayed open through the winter.</p></article>"
    expected = "The harbour stayed open through the winter."
    for junk in ("</" * 400_000, "<b>" * 250_000, "<div>" * 150_000, "<li><b>" * 100_000, "<b>" * 100_000 + "</i>" * 100_000,
                 "<td><b>" + "<div><b><p><i>" * 50_000, '<a title="x>y" ' * 60_000 + '"'):
        begun = time.process_time()
        page = page_text.Page(story + junk)
        assert page.text(page.best()).startswith(expected)
        assert time.process_time() - begun < 20  # quadratic work would take minutes


def test_unfinished_tags_and_open_quotes():
    def text(source):
        page = page_text.Page(source)
        return page.text(page.best())

    assert text("<div>One two three</div><a href='x") == "One two three"
    assert text('<div title="a > b">One</div>') == "One"
    # The quote of the link stays open, so its tag ends at its first >.
    assert text('<div>One <a title="x>two</a> three and four</div>') == "One two three and four"


def test_pages_meet_their_host_paths_without_a_shuffle(spark):
    df = spark.createDataFrame([(i, f"https://news.example/{i}", f"<main><p>Story {i}</p></main>") for i in range(20)],
                               "page_id long, url string, html string")
    extracted = page_text.extract_pages(df)
    assert "BroadcastHashJoin" in extracted._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in extracted._jdf.queryExecution().executedPlan().toString()
    assert {r["text"] for r in extracted.collect()} == {f"Story {i}" for i in range(20)}
