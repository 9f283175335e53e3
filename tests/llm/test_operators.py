"""Corpus operators against brute force and hand-worked cases.  All texts, labels and pages are made up for the test."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plenaria.llm import fingerprints, mixing, near_duplicates, neighbours, page_text, repeated_passages, toxicity, url_filter

WORDS = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("", "n", "r", "s", "lo", "mi")]
DOCS = "doc_id long, text string, node string"


def prose(random_, size, words=WORDS):
    return " ".join(random_.choices(words, k=size))


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicate_groups_equal_brute_force(spark):
    pick = random.Random(3)
    texts = [None, "", " \n", "two words", "Two  WORDS", "one"] + [prose(pick, pick.randint(3, 90)) for _ in range(40)]
    for base in texts[6:18]:
        for edits in (0, 1, 2, 4):
            words = base.split()
            for _ in range(edits):
                words[pick.randrange(len(words))] = pick.choice(WORDS)
            texts.append(" ".join(words))
    rows = [(n * 3, text, "x") for n, text in enumerate(texts)]
    sets = {doc_id: shingles(text, 3) for doc_id, text, _ in rows}
    component = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least = min(component[a], component[b])
                    changed |= component[a] != component[b]
                    component[a] = component[b] = least
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS), width=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        doc_id: (len(sets[doc_id]), component[doc_id], component[doc_id] == doc_id) for doc_id in sets
    }
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_rows_are_near_copies_by_their_texts_alone(spark):
    pick = random.Random(9)
    texts = [prose(pick, 60) for _ in range(7)]
    near = texts[0] + " more"
    rows = [(None, texts[0], "a"), (None, near, "b"), (None, texts[1], "c"), (7, texts[2], "d"), (7, texts[3], "e")]
    rows += [(7, texts[4], "f"), (8, texts[4] + " more", "g"), (9, texts[5], "h"), (9, texts[5], "h"), (None, texts[5], "i")]
    rows += [(None, None, "j"), (None, "", "k"), (7, "", "l")]
    found = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    names = sorted(row.node for row in found)
    assert names in ([*"acdefhjkl"], [*"bcdefhjkl"])


def test_repeated_passage_goes_from_all_but_the_first_document(spark):
    pick = random.Random(5)
    passage = prose(pick, 60)
    clean = [prose(pick, 80) for _ in range(6)]
    rows = [(n, f"{text} {passage} {prose(pick, n)}", None) for n, text in enumerate(clean)]
    rows += [(20, clean[0][:40] + " é " + prose(pick, 50), None), (21, None, None), (22, "", None), (None, passage, None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert len(found) == len(rows)
    for row in found:
        rest = texts[row.doc_id]
        for start, length in sorted(row.removed, reverse=True):
            assert rest[start : start + length].strip() in passage + " " + rest
            rest = rest[:start] + rest[start + length :]
        assert rest == row.text
        assert bool(row.removed) == (row.doc_id in (1, 2, 3, 4, 5))
        if row.removed:
            assert clean[row.doc_id][:300] in row.text and passage not in row.text


@pytest.mark.parametrize("least", [4, 25])
def test_passages_go_to_their_true_ends_and_only_if_one_document_has_them(spark, least):
    pick = random.Random(12)
    parts = [" ".join(f"{pick.choice(WORDS)}{n}x{k}" for k in range(least - 1)) for n in range(4)]
    whole = " ".join(f"{pick.choice(WORDS)}y{k}" for k in range(least))
    same = " ".join(["again"] * (least + 5))
    rows = [(n, f"a{n} {part} b{n}", None) for n, part in enumerate(parts)] + [(5, f"c {whole} d {same} e", None)]
    rows += [(8, " ".join(parts), None), (9, f"f {whole} g", None), (9, f"h {same} i", None)]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS), least).collect()
    assert sorted(row.text for row in found if row.doc_id > 7) == sorted([" ".join(parts), "f g", "h i"])


def test_chunks_do_not_depend_on_neighbouring_rows():
    pick = random.Random(8)
    texts = [prose(pick, n) for n in (1, 2, 30, 200, 5)] + ["", "x " * 50]
    together = repeated_passages.chunks(pa.array(texts))
    for row, text in enumerate(texts):
        alone = repeated_passages.chunks(pa.array([text]))
        assert all((a[together[0] == row] == b).all() for a, b in zip(together[1:], alone[1:]))


def test_share_of_equal_samples_is_the_generalised_jaccard_similarity():
    pick = random.Random(2)
    errors = []
    for _ in range(60):
        common, left, right = (prose(pick, pick.randint(5, 120)) for _ in range(3))
        a, b = f"{common} {left}", f"{common} {right}"
        x, y = Counter(a.split()), Counter(b.split())
        one, two = fingerprints.fingerprints(pa.array([a, b]))
        errors.append((one == two).mean() - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.08


def test_token_chances_equal_those_of_all_label_sequences():
    scores, steps = np.array([0.3, -1.2, 2.0, 0.5, -0.7]), np.array([[0.9, 0.1], [0.4, 0.6]])
    starts = np.array([True, False, False, True, False])
    total, toxic = 0.0, np.zeros(5)
    for number in range(32):
        labels = [number >> k & 1 for k in range(5)]
        weight = np.exp(scores @ labels) * np.prod([steps[labels[k - 1], labels[k]] for k in range(5) if not starts[k]])
        total, toxic = total + weight, toxic + weight * np.array(labels)
    assert np.allclose(toxicity.marginals(scores, starts, steps), toxic / total)


def test_toxic_documents_are_found_by_their_words(spark):
    pick = random.Random(4)
    rows, labels = [], []
    for n in range(600):
        words = prose(pick, pick.randint(20, 120)).split()
        if n % 5 == 0:
            for _ in range(3):
                words[pick.randrange(len(words))] = pick.choice(["zzgrumpf", "zzsnarl", "Zzblott"])
        rows.append((n, " ".join(words), None))
        labels.append((n, int(n % 5 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], DOCS)
    field = toxicity.fit_field(docs, spark.createDataFrame(labels[:450], "doc_id long, toxic int"))
    for row in toxicity.score_toxicity(docs, field).collect():
        assert (row.score >= 0.5) == (row.doc_id < 600 and row.doc_id % 5 == 0)
        assert all(row.text[span.start : span.end].lower().startswith("zz") for span in row.toxic_spans)
    nothing = toxicity.fit_field(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, nothing).where("score >= 0.5").count() == 0


def test_field_learns_from_short_texts(spark):
    pick = random.Random(14)
    # Made-up comments; the words that mark them as toxic are invented.
    rows = [(n, prose(pick, pick.randint(5, 30)) + (" zzgrumpf" if n % 4 == 0 else ""), None) for n in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    field = toxicity.fit_field(docs, spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(200)], "doc_id long, toxic int"))
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in toxicity.score_toxicity(docs, field).collect())


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_mixture_meets_the_target_shares(spark, least):
    pick, halves = random.Random(6), (WORDS[::2], WORDS[1::2])
    rows = [(n, prose(pick, 50, halves[n % 4 == 0]), "ab"[n % 4 == 0]) for n in range(800)] + [(900, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mixture_rates(docs, docs.select("doc_id", "node"), "node", {"a": 0.6, "b": 0.4}, least).collect()
    words = {name: sum(r.rate * r.tokens * r.domains[name] for r in found) for name in "ab"}
    assert words["b"] / sum(words.values()) == pytest.approx(0.4, abs=0.01)
    assert min(r.rate for r in found) >= least
    assert least or sum(words.values()) == pytest.approx(40_000, rel=0.01)


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_scarce_domains_meet_their_targets_too(spark, least):
    shares = np.repeat(np.eye(4) * 0.996 + 0.001, [9880, 100, 16, 4], axis=0)
    table = spark.createDataFrame([(n, 50, row.tolist()) for n, row in enumerate(shares)], "doc_id long, tokens long, posterior array<double>")
    domains, targets = mixing.Domains([*"abcd"], np.zeros((1, 4))), {"a": 0.52, "b": 0.16, "c": 0.16, "d": 0.16}
    rates = np.array([row.rate for row in mixing.fit_rates(table, domains, targets, least).orderBy("doc_id").collect()])
    assert rates @ shares / rates.sum() == pytest.approx([0.52, 0.16, 0.16, 0.16], abs=0.002)
    assert rates.min() >= least
    with pytest.raises(ValueError, match="cannot be mixed"):
        mixing.fit_rates(table.where("doc_id < 9980"), domains, targets, least)


def test_article_is_kept_and_page_furniture_dropped():
    long = "A paragraph with commas, and more, that is long enough to count as prose on its own."
    html = f"""<html><head><title>T</title><script>if (a<b) {{ "</p>" }}</script></head><body><header><h2>Site</h2></header>
    <div class="cookie-notice"><p>{long} cookies</p></div><nav><ul><li><a href=x>Menu</a></ul></nav>
    <div id=story><h1>Title &amp;  more</h1><p>{long}<p>Short.</p><p>{long} <a href=y>link</a> &eacute;</div>
    <aside><p>{long}</p></aside><div class="comments"><p>{long} I agree</p></div><form><p>{long}</p></form><footer>End"""
    assert page_text.main_text(html) == f"Title & more\n\n{long}\n\nShort.\n\n{long} link é"
    assert page_text.main_text("") == page_text.main_text("<nav>x</nav>") == ""
    assert page_text.main_text("plain text only") == "plain text only"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="site-content has-sidebar"><main>{}</main><div class="sidebar"><p>{}</p></div></div>',
        '<div class="sidebar-right"><article>{}</article><div class="sidebar"><p>{}</p></div></div>',
        '<div class="layout no-sidebar"><div>{}</div><div class="share"><p>{}</p></div></div>',
        '<div id="widget"><div>{}</div><div class="notice"><p>{}</p></div></div>',
        '<div class="text-widget">{0}</div><div class="cookie-notice"><p>{1}{1}{1}{1}{1}</p></div>',
    ],
)
def test_article_in_a_wrapper_named_like_furniture_is_kept(page):
    long = "A paragraph with commas, and more, that is long enough to count as prose on its own."
    html = page.format(f"<h1>Title</h1><p>{long}</p><p>{long}</p>", "Furniture of the page, not its article.")
    assert page_text.main_text(html) == f"Title\n\n{long}\n\n{long}"


def test_short_sections_and_headings_beside_a_long_one_are_kept():
    long = "A paragraph with commas, and more, that is long enough to count as prose on its own."
    html = f"""<body><div><h1>Title</h1></div><div>Lead.<div>{f"<p>{long}</p>" * 12}</div><h3>Last part</h3><ul><li>One<li>Two</ul>
    <div><p>A short closing section.</p></div></div><ul><li><a href=x>Other page</a><li><a href=y>One more</a></ul></body>"""
    expected = ["Title", "Lead.", *[long] * 12, "Last part", "One", "Two", "A short closing section."]
    assert page_text.main_text(html) == "\n\n".join(expected)


def test_article_of_many_widgets_is_whole():
    parts = [f"Part {n} of the article, which is long enough to count as prose." for n in range(4)]
    html = "".join(f'<div class="page-widget"><p>{part}</p></div>' for part in parts)
    assert page_text.main_text(f"<main>{html}<div class=related><p>Read this too.</p></div></main>") == "\n\n".join(parts)
    assert page_text.main_text('<div id=app></div><div class="cookie-notice"><p>We use cookies here.</p></div>') == ""


def test_longest_url_rule_decides_and_mined_rules_do_the_rest(spark):
    urls = ["https://A.ORG/x", "http://b.example.org/es/1", "http://borg/x", None, "nothing", "http://x.com/de?q#f", "http://x.net/de/5"]
    urls += [f"http://s{n}.com/{'de' if n % 2 else 'fr'}/{n}" for n in range(60)]
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "com/de/"), ("allow", "com/fr/")]
    pages = spark.createDataFrame([(n, url, "old") for n, url in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [found[n].rule for n in range(7)] == ["org/", "example.org/es/", None, None, None, None, None]
    assert [found[n].verdict for n in range(7)] == ["allow", "block", "allow", "allow", "allow", "block", "block"]
    assert (found[0].host, found[0].path, found[3].host, found[5].path) == ("a.org", "/x", "", "/de")
    assert len(found) == len(urls)


def test_a_blocked_section_of_one_site_does_not_spread(spark):
    urls = [f"http://h{n}.one.org/es/{n}" for n in range(40)] + [f"http://h{n}.one.org/en/{n}" for n in range(40)]
    pages = spark.createDataFrame([(n, url) for n, url in enumerate([*urls, "http://two.net/es/5", None, None])], "page_id long, url string")
    rules = [("block", "one.org/es/"), ("allow", "org/")]
    for least, verdict in ((1, "block"), (2, "allow")):
        found = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules, least_sites=least).collect()}
        assert len(found) == 83 and found[80] == verdict and found[81] == found[82] == "allow"


def test_neighbours_reach_nine_tenths_of_exact_search(spark):
    values = np.random.default_rng(1).normal(size=(1500, 12)) + np.repeat(np.eye(12)[:10] * 3, 150, axis=0)
    values[100:160] = values[100]
    rows = [(n, row.tolist()) for n, row in enumerate(values)]
    odd = [(2000, None), (2001, [0.0] * 12), (2020, [float("nan")] * 12), (2040, [1.0, None] * 6), (2060, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for row in neighbours.nearest_neighbours(table, "vec_id", "embedding", "id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = 0
    for query, near in found.items():
        scores = (values * values[query]).sum(axis=1)
        exact = [n for n in np.lexsort((np.arange(1500), -scores)) if n != query][:10]
        hits += len(set(exact) & set(near))
    assert hits >= 0.9 * 10 * len(found)
