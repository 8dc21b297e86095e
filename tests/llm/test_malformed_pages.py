"""Malformed markup ends no job."""

from tillwright.llm.main_text import extract_main_text


def test_marked_sections_are_comments(spark):
    # Made-up pages.
    bodies = ["<![foo bar]>", "<![CDATA[x]]>", "<![endif]-->", "<![", "<![if"]
    first, last = "A first paragraph of some length, with a comma.", "And a last paragraph that says a little more."
    pages = [(k, "u", f"<html><body><article><p>{first}</p>{b}<p>{last}</p></article></body></html>") for k, b in enumerate(bodies)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(found) == 5 and found[0] == f"{first}\n{last}" and all(t.startswith(first) for t in found.values())
