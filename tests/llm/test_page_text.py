"""Main text of pages with forms around them and very deep trees.  The pages are made up for these tests."""

import time

from plenaria.llm.page_text import extract_pages, main_text

PROSE = "A long sentence with some words, a comma or two, and a clear end that readers like. " * 3


def test_a_form_around_the_page_keeps_the_article_and_other_forms_go():
    search = "<form><label>Search this site for words</label><input name=q></form>"
    body = f"<div class=menu><a href=/>Home</a></div><div><h1>Title</h1><p>{PROSE}</p>{{}}<p>{PROSE}</p></div>"
    want = f"Title\n\n{PROSE.strip()}\n\n{PROSE.strip()}"
    assert main_text(f"<body><form action=/page>{body.format('')}</form></body>") == want
    assert main_text(f"<body>{body.format(search)}</body>") == want
    assert main_text(f"<body><article>{body.format(search)}</article></body>") == want


def test_time_follows_the_size_of_deep_pages():
    started = time.monotonic()
    assert main_text("<form class=notice>x " * 50_000 + "</i></td>" * 1000)
    for tag in ("div", "b", "p class=menu", "li"):
        assert PROSE.strip() in main_text(f"<{tag}>x " * 50_000 + f"<p>{PROSE}</p>" + "</i></td>" * 1000)
    assert time.monotonic() - started < 60


def test_a_column_of_the_result_is_replaced(spark):
    pages = spark.createDataFrame([(1, f"<p>{PROSE}</p>", "old"), (2, None, "old")], "page_id long, html string, main_text string")
    found = {row.page_id: row.main_text for row in extract_pages(pages).collect()}
    assert found == {1: PROSE.strip(), 2: ""}
