"""Corpus operators on small made-up rows: brute force where the result is exact, held-out accuracy where it is learned."""

import hashlib
import math
import random
import re
import time

import numpy as np
import pyarrow as pa

from emberpanel.llm import boilerplate, contamination, copies, licenses, maintext, quality, wordhash

DOCS = "doc_id long, text string, source string, score string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x") for i, t, s in rows], DOCS)


# Word hashes


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(wordhash, "PIECE_BYTES", 40)
    texts = ["one two  three\n", None, "", "three one é", " Two " + "long" * 50 + " one", "\xa0x y"]
    hashes, at = wordhash.words_of(pa.array(texts))
    seen = {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        assert at[i + 1] - at[i] == len(words)
        for word, value in zip(words, hashes[at[i] : at[i + 1]].tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)
    folded, _ = wordhash.words_of(pa.array(["ABC abc É é"]), wordhash.LOWER)
    assert folded[0] == folded[1] and folded[2] != folded[3]


def test_slices_hold_every_row_once():
    batch = pa.record_batch([pa.array(range(50)), pa.array(["a" * (k % 9 * 10) for k in range(50)])], ["doc_id", "text"])
    parts = list(wordhash.slices([batch.slice(3), batch.slice(0, 0)], max_bytes=100))
    assert [x for p in parts for x in p.column("doc_id").to_pylist()] == list(range(3, 50))
    assert len(parts) > 5


# Exact copies


def test_copies_keep_the_largest_id(spark):
    rows = [(i, "same", "a") for i in range(60)] + [(70, None, "a"), (71, "", None), (72, "Same", "a"), (73, "same ", "a"), (None, "other", "a")]
    got = {r.doc_id: r for r in copies.exact_copies(docs(spark, rows), salts=4).collect()}
    assert len(got) == len(rows)
    assert {(got[i].keep_id, got[i].group_size) for i in range(60)} == {(59, 60)}
    assert [i for i in range(60) if got[i].kept] == [59]
    assert (got[70].keep_id, got[71].kept, got[72].group_size, got[73].group_size) == (71, True, 1, 1)
    assert got[None].kept and got[72].text_sha256 == hashlib.sha256(b"Same").hexdigest()
    assert copies.exact_copies(docs(spark, []).limit(0)).count() == 0


# Benchmark passages


def brute_contamination(rows, items, window=13):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = {}
    for i, text, _ in rows:
        words, hit, found = fold(text), set(), set()
        for item, item_text in items:
            wanted = fold(item_text)
            for k in range(max(1, len(wanted) - window + 1)) if wanted else ():
                part = wanted[k : k + window]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(item)
        out[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    return out


def test_contamination_equals_brute_force(spark):
    rnd = random.Random(8)
    vocabulary = [w + str(k) for k in range(12) for w in ("the", "Word", "É", "x")]
    text = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    items = [(k, " ".join(text(n))) for k, n in enumerate([30, 14, 13, 12, 3, 1, 40])]
    items += [(20, None), (21, ""), (22, "?!"), (23, items[1][1]), (24, items[0][1].upper())]
    rows = []
    for i in range(60):
        words = text(rnd.randrange(80))
        if rnd.random() < 0.6:
            part = rnd.choice(items[:7])[1].split()
            start = rnd.randrange(len(part))
            words[rnd.randrange(len(words) + 1) : 0] = part[start : start + rnd.randrange(1, 30)]
        rows.append((i, rnd.choice([" ", ", ", "-\n"]).join(words), "a"))
    rows += [(90, None, None), (91, "", "a"), (92, " !", "a"), (93, items[0][1] + " pad" * 700, "a")]
    benchmark = spark.createDataFrame([(k, t, "x") for k, t in items], "item_id long, text string, doc_id string")
    expected = brute_contamination(rows, items)
    for block_chars in (contamination.BLOCK_CHARS, 150):
        got = contamination.contaminated_documents(docs(spark, rows), benchmark, block_chars=block_chars).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids), r.contaminated) for r in got} == expected
    assert contamination.contaminated_documents(docs(spark, rows), benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.contaminated_documents(docs(spark, rows).limit(0), benchmark).count() == 0


# Boilerplate lines


def test_lines_on_many_sites_go_from_all_but_one(spark):
    menu, rare, long = "Share this page now", "Only on some sites here", "word " * 60
    rows = [(i, f"own text {i} here\n{menu}\n{long}" + (f"\n{rare}" if i < 11 else ""), f"site{i}") for i in range(5, 40)]
    rows += [(100 + i, f"{menu}  \nmore", "one") for i in range(5)] + [(200, None, "a"), (201, "", None), (None, menu, "b")]
    got = {r.doc_id: r for r in boilerplate.remove_widespread_lines(docs(spark, rows)).collect()}
    assert len(got) == len(rows) and got[5].text.split("\n")[1] == menu
    assert got[6].text == f"own text 6 here\n{rare}" and got[6].lines_removed == 2
    assert got[5].text.split("\n")[2] == long
    assert got[102].text == "more" and got[200].text is None and got[201].text == "" and got[None].text == menu
    assert got[7].score == "x"
    exact = boilerplate.remove_widespread_lines(docs(spark, rows), min_sites=6).where("doc_id = 6").first()
    assert exact.lines_removed == 3
    assert boilerplate.remove_widespread_lines(docs(spark, rows), min_sites=7).where("doc_id = 6").first().lines_removed == 2
    assert boilerplate.remove_widespread_lines(docs(spark, rows).limit(0)).count() == 0


def test_lines_of_any_length_are_counted(spark):
    notice = "We use cookies " + "and similar means " * 30
    rows = [(i, f"Log in\n\r\nown {i}\n{notice}\nMenu", f"site{i}") for i in range(12)]
    got = {r.doc_id: r.text for r in boilerplate.remove_widespread_lines(docs(spark, rows)).collect()}
    assert got == {0: rows[0][1]} | {i: f"\r\nown {i}" for i in range(1, 12)}


# Licence notices


def test_license_notices(spark):
    rows = [(1, "text\nReleased under the MIT License\nmore", "a"), (2, "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0!", "a"),
            (3, "the license was long and about many things", "a"), (4, None, "a"), (5, "", "a"),
            (6, "intro\n\nThis work is licensed\nunder the GNU General Public\nLicense, version 3.\n\nend", "a"),
            (7, "All rights reserved.\nLicensed under CC BY-NC 4.0.", "a")]
    found = licenses.license_notices(docs(spark, rows), licenses.default_templates(spark))
    got = {r.doc_id: r for r in found.collect()}
    assert {i: got[i].license for i in got} == {1: "MIT", 2: "Apache-2.0", 3: None, 4: None, 5: None, 6: "GPL-3.0", 7: "CC-BY-NC-4.0"}
    assert "all-rights-reserved" in got[7].licenses and got[2].dice == 1.0


def test_notices_inside_longer_texts(spark):
    full = [t for name, t in licenses.TEMPLATES if name == "MIT"][-1]
    wrapped = "\n".join(f" * {full[k : k + 600]}" for k in range(0, len(full), 600))
    texts = {1: f"MIT License\n\nCopyright (c) 2024 Example\n\n{wrapped}\n", 2: "Copyright 2024 Example Inc. All rights reserved.",
             3: "This project is licensed under the MIT License - see the LICENSE file for details", 4: "All the rights of the reserved seats",
             5: "before " * 400 + "and it is licensed under the Apache License, Version 2.0, as of now " + "after " * 400}
    found = licenses.license_notices(docs(spark, [(i, t, "a") for i, t in texts.items()]), licenses.default_templates(spark))
    assert {r.doc_id: r.license for r in found.collect()} == {
        1: "MIT", 2: "all-rights-reserved", 3: "MIT", 4: None, 5: "Apache-2.0"}


def test_every_match_holds_a_telling_word():
    rnd = random.Random(3)
    for _, template in licenses.TEMPLATES:
        words = re.findall(r"\w+", template.lower())
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        telling = set(licenses.telling_words([pairs], 0.8 / 1.2))
        for _ in range(50):
            kept = [w for w in words if rnd.random() < 0.85]
            own = {f"{a} {b}" for a, b in zip(kept, kept[1:])}
            if own and 2 * len(own & set(pairs)) / (len(own) + len(pairs)) >= 0.8:
                assert telling & set(kept)


# Main text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
%s<aside>More</aside><div id=comments><p>First! What a long comment this is, longer than the article itself.</p></div>
<form><input><button>Go</button></form><script>var a="</p><p>no";</script><footer>&copy; me</footer></body></html>"""


def test_main_text_of_pages():
    article = "<article><h1>Head &amp; line</h1><p>One\n  two<b>three</b>.<p>Four<br>five <div class='share-bar'>Share</div><ul><li>six</ul></article>"
    assert maintext.main_text(PAGE % article) == "Head & line One twothree. Four five six"
    body = "<div class=content><h2>Title</h2><p>" + "Plain text of some length here. " * 5 + "</p><p>End.</p></div>"
    assert maintext.main_text(PAGE % body) == ("Title " + "Plain text of some length here. " * 5 + "End.")
    assert maintext.main_text("<article><p><b>never closed") == "never closed"
    assert [maintext.main_text(x) for x in (None, "", "<nav>a</nav>", "just text")] == ["", "", "", "just text"]


def test_sections_of_one_text_stay_together():
    long = "".join(f"<p>{'Plain words of a long paragraph. ' * 28}</p>" for _ in range(6))
    short = "<ul>" + "<li>An item of thirty characters</li>" * 8 + "</ul>"
    parts = [f"<h2>Part</h2>{long}", f"<h2>List</h2>{short}", "<h2>Notes</h2><p>Short.</p><p>Shorter.</p>", f"<h2>End</h2>{short}"]
    for around, part in (("main", "section"), ("main", "div"), ("div", "section")):
        page = PAGE % (f"<{around}>" + "".join(f"<{part}>{x}</{part}>" for x in parts) + f"</{around}>")
        text = maintext.main_text(page)
        assert text.startswith("Part Plain") and text.endswith("An item of thirty characters") and "Notes Short. Shorter. End" in text
    apart = PAGE % f"<div>{parts[0]}</div><div>{parts[1]}</div><div>{parts[2]}</div><div>{parts[0]}</div>"
    assert "Notes Short. Shorter. Part" in maintext.main_text(apart)


def test_names_do_not_remove_the_article():
    """Made-up pages whose article lies in, or has, parts that are named like page furniture."""
    text = "One long sentence of the article, with more than a few words in it. " * 8
    pages = [
        f"<div class='layout with-sidebar'><article><p>{text}</p></article><div class=sidebar>Tags</div></div>",
        f"<div class='page no-ads'><main><p>{text}</p></main></div>",
        f"<form id=aspnetForm><div><p>{text}</p></div></form>",
        f"<article><p>{text[:272]}</p><section class=related-work><p>{text[272:]}</p></section><div class=related><a href=/x>Also read this</a></div></article>"]
    assert [maintext.main_text(PAGE % page).split() for page in pages] == [text.split()] * 4


def test_deep_nesting_takes_seconds():
    start = time.monotonic()
    assert maintext.main_text("<div>" * 100_000 + "deep") == "deep"
    assert time.monotonic() - start < 20


def test_main_text_table(spark):
    pages = spark.createDataFrame([(1, "u", "<article>é x</article>", "k"), (2, None, None, "k")],
                                  "page_id long, url string, html string, text string")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in maintext.extract_main_text(pages).collect()}
    assert got == {1: ("u", "é x", 3), 2: (None, "", 0)}


# Quality


def test_texts_score_alone_as_in_company():
    texts = [f"Some words {i} of text, {'and more ' * (i % 40)}" for i in range(400)] + ["", None]
    weights = np.random.default_rng(2).normal(size=quality.BUCKETS).astype(np.float32) * 20
    model = quality.QualityModel(weights, 0.1)
    together = model.scores(pa.array(texts))
    for text, score in zip(texts, together):
        index, _ = quality.features(pa.array([text], pa.string()))
        plain = 0.1 + sum(float(weights[i]) for i in index) / max(1, len(index))
        assert model.scores(pa.array([text], pa.string()))[0] == score
        assert abs(score - 1 / (1 + math.exp(-plain))) < 1e-12


def test_quality_on_held_out_texts(spark):
    # Made-up texts: plain sentences against shouting, repeats and symbol noise.
    rnd = random.Random(6)
    word = lambda: "".join(rnd.choice("abcdeilmnorst") for _ in range(rnd.randrange(2, 9)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rnd.randrange(1, 9))) + "."
    bad = [lambda: " ".join(word().upper() + "!!" for _ in range(40)), lambda: " ".join(w for w in (word(), word()) for _ in range(20)),
           lambda: " ".join(word() + rnd.choice(["$$$", "%%%", "###"]) for _ in range(40))]
    rows = [(i, good() if i % 3 else rnd.choice(bad)(), i % 3 > 0) for i in range(900)]
    table = spark.createDataFrame([(i, t, float(y)) for i, t, y in rows], "doc_id long, text string, label double")
    model = quality.train_quality_model(table.where("doc_id < 600"))
    tested = docs(spark, [(i, t, None) for i, t, _ in rows[600:]] + [(1000, None, None), (1001, "", None)])
    scored = {r.doc_id: r.score for r in quality.score_quality(tested, model).collect()}
    right = sum((scored[i] >= 0.3) == y for i, _, y in rows[600:])
    assert right >= 0.97 * 300 and scored[1000] == scored[1001] and 0 <= scored[1000] <= 1
    again = quality.train_quality_model(table.where("doc_id < 600").repartition(5))
    assert (again.weights == model.weights).all()
    empty = quality.train_quality_model(table.limit(0))
    assert quality.score_quality(tested, empty).where("score = 0.5").count() == 302
