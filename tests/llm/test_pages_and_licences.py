"""Pages that are written badly keep their text, and notices are found whatever stands inside them."""

import time

import pytest

from pitwall.llm.licences import TEMPLATES, scan_licences
from pitwall.llm.page_text import read_page


def test_quotes_count_only_where_a_value_begins():
    page = read_page("<p title=it's>Alpha beta.</p><p a=\"x>y\" b='\"'>Gamma it's delta.</p><p c=\"open>Last.</p>")
    assert [text for _, text in page.texts] == ["Alpha beta.", "Gamma it's delta.", "Last."]


@pytest.mark.parametrize("part", ["<a ", "<b></i>", "<hr><b>", "<i><p><b></i>", "<div><td>", '<a b="', "<!", "<svg>"])
def test_long_broken_pages_take_time_in_proportion(part):
    start = time.perf_counter()
    read_page(part * (400_000 // len(part)))
    assert time.perf_counter() - start < 10


@pytest.mark.parametrize("inside", ["any person " * 4, "a b c d e f g h ", "the software " * 4, "copy of this software and associated documentation files "])
def test_a_notice_is_found_around_eight_words(spark, inside):
    texts, words = [], TEMPLATES[0][1].split()
    for cut in (3, 8, 14, 20):
        texts.append(" ".join(["Some", "text.", *words[:cut], *inside.split(), *words[cut:], "More", "text."]))
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        best = max((n for n in row.notices if n.label == "mit"), key=lambda n: n.covered)
        assert best.covered == 1 and (best.first_word, best.last_word) == (2, len(texts[row.doc_id].split()) - 3)
