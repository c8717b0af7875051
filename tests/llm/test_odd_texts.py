"""Single texts, pages and vectors that must not stop a run or slow it down (all made up)."""

import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from depotflow.llm import embeddings, extraction, pii
from depotflow.llm.jobs import tokenizer_file
from depotflow.llm.tokens import encoder


@pytest.mark.parametrize("special", [True, False])
def test_a_million_blanks_have_tokens(special):
    texts = [" " * 1_000_000 + "end", "a" + "\n" * 1_200_000, "plain text", "x" * 300_000]
    library = Tokenizer.from_file(tokenizer_file())
    library.encode_special_tokens = not special
    for text, ids in zip(texts, encoder(tokenizer_file()).encode(texts, special=special)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_letters_without_dots_spell_digits():
    text = "call plus fıve sıx seven eıght nıne zero one two three FİVE"
    assert [text[a:b] for _, a, b in pii.disguised_spans(text, pii.plain_spans(text))] == [text[5:]]


def test_long_blanks_take_time_in_proportion():
    def seconds(n):
        start = time.perf_counter()
        assert pii.disguised_spans("é jo" + " " * n + "(at) host dot com", []) != []
        return time.perf_counter() - start
    assert seconds(200_000) < 2


def test_deeply_nested_pages_have_their_text():
    for n in (100, 149, 151, 5000):
        page = "<body><div class=menu>Site</div>" + "<div>" * n + "<p>One</p>Two<ul><li>Three<li>Four</ul>" + "</div>" * n + "<div class=footer>End</div>"
        assert extraction.main_text(page, extraction.decisions(extraction.page_wrapper(page))) == "One\n\nTwo\n\nThree\n\nFour", n
    spans = "<article>" + "<span>" * 5000 + "Text</article><div>Made up</div>"
    assert extraction.main_text(spans, extraction.decisions(extraction.page_wrapper(spans))) == "Text"


def test_tiny_and_huge_vectors_link(spark):
    rows = [(1, [1e-200, 2e-200]), (2, [1.0, 2.0]), (3, [1e300, 2e300]), (4, [-1e-300, 0.0]), (5, [5e-324, 0.0]), (6, [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(frame).collect()}
    assert got == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4), 5: (1, 5), 6: (1, 5)}
