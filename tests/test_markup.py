import html
import random
import re

import pytest

from tests import brute
from topicforge.functions.markup import plain_text
from topicforge.plans import dumps

CASES = {
    "a {{x|{{y}}|}} b": "a  b", "a {{x b": "a {{x b", "a }} b": "a }} b", "{| t {{u|}} |} z": " z",
    "[[Page|label]] [[Page two]]": "label Page two", "[[file:a.jpg|thumb|see [[X|y]] now]]after": "after",
    "[[:Category:Q]] [[Category:Q|k]]": ":Category:Q ", "x<ref name=a/>y<ref>z {{c}}</ref>": "xy",
    "<references/>r": "r", "a<!-- b -->c <!-- d": "ac <!-- d", "<b>bold</b> 1 < 2 &amp; 3&nbsp;4": "bold 1 < 2 & 3\xa04",
    "[[a [b]]": "a [b", "[[a {{x]] b": "a {{x b", "&lt;i&gt;": "<i>", "{{{1|}}}": "}",
}


@pytest.mark.parametrize("markup", CASES)
def test_markup(markup):
    assert plain_text(markup) == CASES[markup]


HIDDEN = ["{{cite|a={{b|c}}|d=[[E|f]]}}", "<ref>see {{x}} [[Y]]</ref>", "<ref name='q' />", "<!-- note [[ -->",
          "[[File:P.png|thumb|of [[Q]]]]", "{| class=a\n| {{b}}\n|}"]


def test_what_is_hidden_changes_nothing(spark, sf):
    """Made-up templates and references put between the words of real leads."""
    rng = random.Random(2)
    for page in list(brute.pages(sf).values())[:150]:
        lead = re.split(r"^==", page["text"], maxsplit=1, flags=re.MULTILINE)[0]
        clean = plain_text(lead)
        words = re.split(r"( )", clean.translate(dict.fromkeys(map(ord, "[]{}<>&|"), "")))
        mixed = "".join(word + (rng.choice(HIDDEN) if word == " " and rng.random() < 0.2 else "") for word in words)
        assert plain_text(mixed) == "".join(words)


def test_articles_of_the_dump(spark, tables):
    rows = {r.rec_offset: r for r in dumps.abstracts_from_page_dump(spark, tables).collect()}
    want = {at: page for at, page in brute.pages(tables).items() if page["ns"] == 0 and not page["is_redirect"]}
    assert rows.keys() == want.keys()
    for at, page in want.items():
        lead = re.split(r"^==", page["text"], maxsplit=1, flags=re.MULTILINE)[0]
        assert rows[at].title == brute.clean(page["title"])
        assert rows[at].text == " ".join(brute.clean(plain_text(lead)).split())
        assert "&" not in html.unescape(rows[at].text)
