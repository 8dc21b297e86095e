"""Text of an article stays when it is linked or stands in no paragraph, and menus go all the same."""

import pytest

from tillwright.llm.labelled_pages import LABELLED_PAGES
from tillwright.llm.main_text import main_text, train

# Made-up pages.
SAID = "The council met on Monday and agreed, after a long debate, to mend the bridge."
MENU = '<nav><ul><li><a href="/">Home</a></li><li><a href="/w">Weather</a></li></ul></nav>'
FOOT = '<footer><p>All rights reserved.</p><ul><li><a href="/i">Imprint</a></li></ul></footer>'


@pytest.fixture(scope="module")
def model():
    return train(LABELLED_PAGES)


@pytest.mark.parametrize(
    ("article", "want"),
    [
        (f'<h1><a href="/1">Bridge to be mended</a></h1><p>{SAID}</p>', ["Bridge to be mended", SAID]),
        (f'<p>{SAID}</p><p><a href="/2">Read the whole decision here</a></p>', [SAID, "Read the whole decision here"]),
        (f'<p>{SAID}</p><ul><li><a href="/3">Minutes of the council</a></li></ul>', [SAID, "Minutes of the council"]),
        (f'<p>{SAID}</p><p><a href="/2">The decision</a></p><ul><li><a href="/3">Minutes</a></li></ul>', [SAID, "The decision", "Minutes"]),
        (f"{SAID}<p>{SAID}</p>", [SAID, SAID]),
        (SAID, [SAID]),
    ],
)
def test_text_inside_the_article_stays(model, article, want):
    for page in (f"<html><body>{MENU}<article>{article}</article>{FOOT}</body></html>", f"<body>{MENU}<main>{article}</main>{FOOT}</body>"):
        assert main_text(page, model).split("\n") == want
