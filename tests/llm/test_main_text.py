"""Main text of pages built for these tests, whose article is known; all words are invented."""

import random

import pytest

from retailvault.llm.main_text import main_text

PARAGRAPHS = ["A first paragraph that says enough to be read as prose, with a comma.", "Short one.",
              "Another paragraph of the same article, which goes on a little longer than the one before it did."]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n".join(PARAGRAPHS)
MENU = "<ul>" + "".join(f'<li><a href="/{i}">Menu item {i}</a></li>' for i in range(9)) + "</ul>"


@pytest.mark.parametrize("page", [
    f"<body><form action=/x>{MENU.replace('<ul>', '<ul class=menu>')}<div>{BODY}</div></form></body>",
    f'<body><nav>{MENU}</nav><article class="no-sidebar">{BODY}</article></body>',
    f'<body><nav>{MENU}</nav><div class="content with-sidebar">{BODY}</div><div class="sidebar"><p>See also this.</p></div></body>',
    f'<body><div class="sidebar"><p>See also this.</p></div><article><svg/>{BODY}</article></body>',
    f'<body><article>{BODY}</article><section id="comments">{"<p>A reader has much to say about this article.</p>" * 30}</section></body>',
    f"<body><article>{BODY}<form><label>Your address</label><input></form><aside>Also of note</aside></article><footer>Imprint</footer></body>",
    f"<body><div>{MENU}</div><div><div>{BODY}</div></div><div>{MENU}</div></body>",  # no names at all: density alone
])
def test_known_article(page):
    assert main_text(page) == TEXT


def test_formula_is_text():
    assert main_text("<article><p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p></article>") == "So a=1 holds."


def test_random_pages_without_names_give_back_their_article():
    pick = random.Random(5)
    for _ in range(200):
        words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 9))) for _ in range(n))
        blocks = [words(pick.randint(12, 60)) for _ in range(pick.randint(4, 12))]
        links = lambda: "<div>" + "".join(f"<span><a href=/x>{words(2)}</a></span>" for _ in range(pick.randint(5, 20))) + "</div>"
        body = "".join(f"<p>{b}</p>" for b in blocks)
        for _ in range(pick.randint(1, 4)):
            body = f"<div>{body}</div>"
        assert main_text(f"<html><body>{links()}{body}{links()}</body></html>") == "\n".join(blocks)
