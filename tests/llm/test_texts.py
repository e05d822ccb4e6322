"""Operators on pages, chats, archives, credentials, languages and vectors.

All pages, chats, addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import chat, embeddings, html, language, secrets, warc

PAGE = """<!DOCTYPE html><html class="no-sidebar"><head><title>Site</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body><header class="masthead"><a href="/">Home of things</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><!-- <p>old</p> -->
<article><h1>Fish &amp; chips</h1><p>First <b>bold</b>
 line.<br>Second&nbsp;line.<p>An <a title="a>b">inline link</a>.<ul><li>point one</li><li>point two</li></ul>
<div class="ad">Buy now!</div><aside>By the way</aside><form><label>Mail</label><input></form><p>Ti.</p></article>
<section id="comments"><article class="comment"><p>Nice read, thank you very much for it.</p></article></section>
<footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert html.main_text(PAGE) == "Fish & chips\nFirst bold line. Second line.\nAn inline link.\npoint one\npoint two\nTi."


def test_page_without_semantic_elements():
    long = "This sentence is long enough to count as the running text of a page, or so one hopes. " * 3
    page = f"<body><div id=menu><a href=/>Start</a> <a href=/x>More</a></div><div><p>{long}</p><p>Short bit.</p><p>{long}</p></div><div><a href=/>Imprint</a></div>"
    assert html.main_text(page).split("\n") == [long.strip(), "Short bit.", long.strip()]


def test_neighbours_overrule_the_own_cost_of_a_block():
    text = "A sentence of the article with more than a few words in it."
    line = '<p><a href="/x">linked title</a></p>'
    page = f"<article><p>{text}</p>{line}<p>{text}</p></article>"
    own = {block: evidence for block, _, evidence in html.blocks(page)}
    assert own["linked title"] < 0 < own[text]
    assert html.main_text(page) == f"{text}\nlinked title\n{text}"
    assert html.main_text(f"<article>{line}</article>") == ""
    # No cost is out of reach: among enough siblings of its kind a text leaves the side it started on.
    evidence = [x[2] for x in html.blocks(f'<div class="promo"><p>{text}</p></div>')]
    assert evidence[0] < 0 and html.minimum_cut([*evidence, 9.0, 9.0], [(0, 1, 3.0), (0, 2, 3.0)]) == [True] * 3


@pytest.mark.parametrize("page", [None, "", " \n", "<p>", "<script>x", "<!-- open", "<a href='", "<", "</p></div>"])
def test_pages_without_text(page):
    assert html.main_text(page) == ""


@pytest.mark.parametrize("tag", ["<svg/>", '<svg class="icon" />', "<math a='b'/>", "<SVG hidden/>"])
def test_text_after_a_self_closed_drawing(tag):
    assert html.main_text(f"<article><p>before {tag} after</p><p>more</p></article>") == "before after\nmore"
    assert html.main_text("<article><p>before <svg fill=none/><text>drawn</text></svg> after</p></article>") == "before after"


def test_deep_and_long_pages():
    assert html.main_text("<div>" * 20_000 + "<article><p>deep" + "</div>" * 20_000) == "deep"
    many = "<article>" + "".join(f"<p>paragraph {i}</p><aside>note {i}</aside>" for i in range(5000)) + "</article>"
    assert html.main_text(many) == "\n".join(f"paragraph {i}" for i in range(5000))


def test_minimum_cut_equals_brute_force():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 8)
        evidence = [rng.randint(-9, 9) + 0.5 for _ in range(n)]
        edges = [(*rng.sample(range(n), 2), rng.randint(0, 8) / 2) for _ in range(rng.randint(0, 12))] if n > 1 else []
        cost = lambda keep: sum(abs(x) for x, k in zip(evidence, keep) if k != (x > 0)) + sum(w for a, b, w in edges if keep[a] != keep[b])
        best = min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))
        assert cost(html.minimum_cut(evidence, edges)) == pytest.approx(best)


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, None), (2, None, None, None)], "page_id long, url string, html string, text string")
    rows = html.with_main_text(pages).orderBy("page_id").collect()
    assert [r.text[:4] for r in rows] == ["Fish", "", ""]


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello </s>"), (1, 2, "assistant", "\\ [INST] <\\/s> <<s>>"),
    (2, 0, "assistant", "first"), (2, 1, "tool\n", "<</ROLE>> x"), (2, None, None, None), (3, 0, "user", ""), (3, 0, "user", ""), (3, 1, "assistant", "a\r\nb"),
]


def test_chats_come_back_from_their_format(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    got = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    order = {1: TURNS[:3], 2: [(2, None, "", ""), *TURNS[3:5]], 3: TURNS[6:]}
    for conv, turns in order.items():
        learned = "".join(t for _, _, role, t in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {c: r.in_order for c, r in got.items()} == {1: True, 2: False, 3: False}
    assert chat.conversation_digests(table.limit(0)).count() == 0


def test_no_control_string_survives_in_a_text():
    form = chat.Formatter(chat.Template())
    rng = random.Random(3)
    pieces = [*form.template.controls(), "<", "[", "/", "\\", "s>", "INST]", "x", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 9)))
        escaped = form.escape(text)
        assert form.unescape(escaped) == text and not any(c in escaped for c in form.template.controls())
        turns = [(role, text) for role in ("user", "assistant", "other", text, "system")]
        segments = [segment for turn in turns for segment in form.write(*turn)]
        # The reader gets the joined text alone, cut anywhere.
        joined, reader, found = "".join(s for s, _ in segments), chat.TurnReader(form), []
        cuts = sorted(rng.choices(range(len(joined) + 1), k=3))
        for i, j in zip([0, *cuts], [*cuts, len(joined)]):
            found += reader.feed(joined[i:j])
        reader.close()
        assert found == turns


def test_unclear_marks_are_refused():
    marks = chat.Template().marks
    for user in (("[INST]", "||"), ("[INST]", "<a><"), ("<s>>", "</u>")):
        with pytest.raises(ValueError, match="mark"):
            chat.Formatter(chat.Template(marks=marks | {"user": user}))
    reader = chat.TurnReader(chat.Formatter(chat.Template()))
    assert list(reader.feed("[INST] never closed")) == []
    with pytest.raises(ValueError, match="no turn"):
        reader.close()


def test_archive_round_trip(spark, tmp_path):
    same = "é<p>" + "x" * 200
    pages = [(5, "http://www.B.example.org/x?q=1#top", same), (3, "https://a.example.com", same), (9, None, same), (4, "http://b.example.org/x", None),
             (7, "http://a b", "short"), (8, "http://c.example", "short"), (10, "http://d.example", "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9 + "\r\n\r\n"),
             (11, "http://d.example", "\r\n\r\n"), (None, "http://e.example", "no id")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured", F.timestamp_seconds(F.lit(86400))).withColumn("n", F.lit(0))
    warc.write_archive(table, str(tmp_path / "archive"), "made-up-id")
    got = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "archive"), "made-up-id").collect()}
    assert got.keys() == {p for p, _, _ in pages}
    for page, _, text in pages:
        payload = (text or "").encode()
        row = got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page in (5, 9) else ("response", None))
        assert row.payload == ("" if row.record_type == "revisit" else text or "")
    # Any reader finds the records by their stated lengths.
    found = 0
    for part in (tmp_path / "archive").glob("part-*"):
        data = part.read_bytes()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
            assert rest[length:length + 4] == b"\r\n\r\n"
            data, found = rest[length + 4:], found + 1
    assert found == len(pages) + 1


def test_pages_with_very_large_ids(spark, tmp_path):
    pages = [(6148914691236517205, "http://a.example/", "<p>one</p>" * 20), (-5, "http://a.example/", "<p>one</p>" * 20), (None, None, None)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: (r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert rows == {-5: ("response", None), 6148914691236517205: ("revisit", -5), None: ("response", None)}


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for k in (1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randint(0, 30))) for _ in range(k)]
        keys, bounds = [x for r in runs for x in r], []
        for r in runs:
            bounds.append((bounds[-1][1] if bounds else 0, (bounds[-1][1] if bounds else 0) + len(r)))
        order = list(warc.LoserTree(keys, bounds))
        assert [keys[i] for i in order] == sorted(keys) and sorted(order) == list(range(len(keys)))


def test_captures_in_global_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "MERGE_ROWS", 100)
    rows = spark.range(2000).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("k"), F.pmod(F.xxhash64("id"), F.lit(9)))).alias("url_key"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(500))).alias("captured"), F.col("id").alias("page_id"))
    got = [(r.url_key or "", r.captured, r.page_id) for r in warc.merge_captures(rows.repartition(6)).collect()]
    assert got == sorted(got) and len(set(got)) == 2000
    assert warc.merge_captures(rows.limit(0)).count() == 0


def test_strong_and_linked_credentials():
    key, token = "AKIA" + "Z7" * 9, "0123456789abcdef" * 2
    text = f'é api_key: "{token}" secret: token: abcdefgh Password=short {key}'
    kinds = [(k, text[s:e]) for k, s, e in secrets.secret_spans(text)]
    assert ("assign", f'api_key: "{token}') in kinds and ("hex", token) in kinds and ("access", key) in kinds
    assert [x for x in kinds if x[0] == "assign"] == [("assign", f'api_key: "{token}')]
    weak, far = "user=anna Zx9kQ2mN7pL4vB8t https://db.example.org/", " word" * 100
    assert [k for k, _, _ in secrets.secret_spans(weak)] == ["identity", "random", "endpoint"]
    assert secrets.secret_spans(weak.replace("user=anna ", "")) == []
    assert secrets.secret_spans("user=anna" + far + "Zx9kQ2mN7pL4vB8t") == []
    assert secrets.secret_spans(None) == secrets.secret_spans("") == []


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    syllables = {"xx": "ka lo mi ra tu", "yy": "straß über schö ung heit", "zz": "ção ñe él ían ou"}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(n))
    rows = [(i, text(lang, rng.randint(3, 60)), lang) for i in range(240) for lang in [rng.choice(list(syllables))]]
    rows += [(900, None, "xx"), (901, "", "xx"), (902, "123 --- !!", "yy"), (903, text("yy", 9000), None), (904, text("xx", 20), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    net = language.learn(docs.where(~language.held_out()), per_language=40)
    got = {r.doc_id: r for r in language.with_language(docs, net).collect()}
    test = [r for r in docs.where(language.held_out() & F.col("doc_id").between(0, 899)).collect()]
    assert len(test) > 20 and sum(got[r.doc_id].lang_pred == r.lang for r in test) >= 0.95 * len(test)
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert (got[903].lang_pred, got[904].lang_pred) == ("yy", "xx")
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.with_language(docs.limit(0), net).count() == 0


@pytest.mark.parametrize(("text", "letters"), [("25²", False), ("½ + 1_0", False), ("٣ 三", True), ("²é", True), ("", False)])
def test_numbers_are_no_letters(text, letters):
    assert language.has_letter(text) == letters


def test_gradients_by_differences():
    rng = np.random.default_rng(2)
    net = language.Network.fresh(["a", "b", "c"], 3, rng)
    codes, truth = rng.integers(97, 110, (6, 4)).astype(np.uint8), np.array([0, 1, 2, 0])
    _, grads = net.gradients(codes, truth)
    for w, g in zip(net.weights(), grads):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        was, loss = w[at], []
        for step in (0.01, -0.01):
            w[at] = was + step
            loss.append(net.gradients(codes, truth)[0])
        w[at] = was
        assert g[at] == pytest.approx((loss[0] - loss[1]) / 0.02, rel=0.03)


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.12
    dense = base[0] + rng.normal(size=(90, 16)) * 0.05
    vectors = np.concatenate([base, near, dense, base[:20], base[:5] * 1e20]).astype(float).tolist()
    rows = [(i, v, int(i % 10 == 9)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), (3, vectors[3], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("links", F.lit(1))
    got = embeddings.vector_groups(table, window=8, block_rows=32).collect()
    assert len(got) == len(rows)
    unit = np.array(vectors) / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:len(vectors)]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    reach = np.arange(len(vectors))
    for _ in range(len(vectors)):
        reach = np.minimum(reach, np.where(linked, reach, len(vectors)).min(axis=1))
    by_id = {r.vec_id: r for r in got}
    links = np.array([by_id[i].n_links for i in range(len(vectors))])
    assert (links <= linked.sum(axis=1)).all() and links.sum() >= 0.99 * linked.sum()
    assert np.mean([by_id[i].component_id == reach[i] for i in range(len(vectors))]) >= 0.98
    assert all(by_id[i].n_links == 0 and by_id[i].component_id == i and by_id[i].kept for i in (*range(1000, 1007), 2000))
    assert embeddings.vector_groups(table.limit(0)).count() == 0


def test_near_vectors_meet_in_a_crowd(spark):
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    crowd = unit(0.7**0.5 * unit(rng.normal(size=64)) + 0.3**0.5 * unit(rng.normal(size=(5000, 64))))
    first = crowd[:800]
    aside = rng.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    vectors = np.concatenate([crowd, 0.94 * first + (1 - 0.94**2)**0.5 * aside])
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    component = {r.vec_id: r.component_id for r in embeddings.vector_groups(table).collect()}
    assert np.mean([component[i] == component[5000 + i] for i in range(800)]) >= embeddings.RECALL
