"""Checks of per-text functions against plain brute-force versions. All texts are made up."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from tillwright.llm import quality
from tillwright.llm.hashing import shingle_hashes, word_hashes
from tillwright.llm.labelled_pages import LABELLED_PAGES
from tillwright.llm.main_text import PageTree, main_text, train
from tillwright.llm.tokens import WordPairCounter, read_vocabulary


def test_word_hashes_ignore_case_and_depend_on_words_only():
    a, b = word_hashes("One  two\tONE\n"), word_hashes(" one Two one")
    assert a.tolist() == b.tolist() and a[0] == a[2] != a[1]
    assert len(word_hashes("")) == len(word_hashes(None)) == len(word_hashes(" \n")) == 0
    long = "word " * 300_000 + "x" * 2_000_000 + " end"
    hashes = word_hashes(long)
    assert len(hashes) == 300_002 and hashes[0] == hashes[299_999] and hashes[-1] == word_hashes("end")[0]


def test_short_texts_have_one_shingle():
    assert len(shingle_hashes("a b", 3)) == 1
    assert len(shingle_hashes("a b c d", 3)) == 2


def test_token_counts_equal_the_tokenizer_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counter, pick = WordPairCounter(read_vocabulary()), random.Random(0)
    parts = ["a", "The", "ing", "é", "É", "Σ", "ΑΣ", "\x1c", " ", "　", "\n", "<|endoftext|>", "<|", "'LL", "1", "½", "!?", "漢", "🙂", "İ", "\0"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)
    assert counter.count(None) == 0


def test_main_text_keeps_the_article_only():
    model = train(LABELLED_PAGES)
    page = """<html><head><title>No</title><script>var x = "<p>no</p>"</script></head><body><nav><a href="/">Home</a></nav>
      <div class="ad">Buy this.</div><article><h1>Title</h1><p><b>First &amp; second
      line.<br><p>Tea.</p><div class="ad"><p>Buy that.</p></div></article><section class="comments"><div class="comment"><p>I disagree.</p></div></section>
      <form><p>Join us.</p></form><footer>&copy; us</footer></body></html>"""
    assert main_text(page, model) == "Title\nFirst & second line.\nTea."
    assert main_text(None, model) == main_text("", model) == main_text("<html></html>", model) == ""
    assert main_text("<article><h1>Title</h1><p>Cut off &am", model) == "Title\nCut off &am"


def test_a_head_without_end_tag_hides_no_text():
    model = train(LABELLED_PAGES)
    article = "<article><h1>Title</h1><p>Tea.</p></article>"
    for start in ("<body>", "", "<body><header><a href='/'>Home</a></header>"):
        page = f"<html><head><meta charset='utf-8'><title>No</title><style>p {{}}</style>\n{start}{article}</body></html>"
        assert main_text(page, model) == "Title\nTea."
    assert "Plain words" in [n.text for n in PageTree("<head><title>No</title>Plain words").nodes]


def test_vote_model_finds_which_labellers_are_right():
    random_state = np.random.default_rng(1)
    clean = random_state.random(20_000) < 0.8
    right = [0.95, 0.9, 0.7]
    votes = np.stack([np.where(random_state.random(len(clean)) < r, clean, ~clean) * 2 - 1 for r in right], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_votes(patterns, counts.astype(float))
    assert abs(model.clean_share - 0.8) < 0.05
    assert np.mean((model.clean(votes) > 0.5) == clean) > 0.93
