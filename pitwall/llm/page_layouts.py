"""Made-up web pages whose main text is known, to learn from.

Each page nests an article among menus, notices, adverts and the like. A
data-part attribute tells what is article text (in) and what isn't (out).
"""

from __future__ import annotations

import random

_SYLLABLES = ("an", "be", "cor", "da", "el", "fi", "go", "hu", "in", "ka", "lo", "mer", "no", "or", "pa", "qui", "ra", "st", "tu", "ver")
_MAIN = ("article", "main", "div class='{}'", "section class='{}'", "div id='{}'", "div role='main'")
_MAIN_NAMES = ("content", "post-content", "entry-content", "article-body", "story", "post", "main-text", "text")
_WRAPPERS = ("div", "div class='wrapper'", "div id='page'", "div class='container'", "section", "div class='row'")
#: Tags and names of what surrounds an article.
_AROUND = {
    "menu": ("nav", "ul class='menu'", "div class='navigation'", "div id='navbar'", "div class='breadcrumbs'", "div role='navigation'"),
    "header": ("header", "div class='header'", "div id='masthead'", "div class='top-bar'"),
    "footer": ("footer", "div class='footer'", "div id='footer'", "div class='copyright'"),
    "text": ("aside", "div class='sidebar'", "div class='ad'", "div class='advert'", "div id='ads'", "section class='promo'", "div class='sponsored'", "div class='cookie-notice'", "div class='banner'", "div role='alert' class='notice'", "div class='related'", "div class='widget'", "div class='share'", "div class='newsletter'", "div class='popup'"),
    "form": ("form", "form class='search'", "div class='login'", "form id='subscribe'"),
    "comments": ("section class='comments'", "div id='comments'", "div class='comment-list'", "ol class='commentlist'", "div class='discussion'", "div id='disqus_thread'"),
}


def _words(r: random.Random, n: int) -> str:
    text = " ".join("".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(n))
    style = r.random()
    return text.upper() if style < 0.08 else text.replace(" ", " | ") if style < 0.12 else text.capitalize() + r.choice((".", ".", ".", ""))


def _element(opening: str, inside: str, part: str = "") -> str:
    return f"<{opening}{f' data-part={part}' if part else ''}>{inside}</{opening.split()[0]}>"


def _blocks(r: random.Random, most: int, longest: int) -> str:
    kinds = r.choices(("p", "p", "p", "div", "h2", "blockquote", "ul", "pre"), k=r.randint(1, most))
    return "".join(_element("ul", "".join(_element("li", _words(r, r.randint(1, 20))) for _ in range(r.randint(1, 5)))) if k == "ul" else _element(k, _words(r, r.randint(1, 10 if k == "h2" else longest))) for k in kinds)


def _around(r: random.Random, kind: str) -> str:
    links = lambda n: "".join(_element("li", f"<a href=/x>{_words(r, r.randint(1, 3))}</a>") for _ in range(r.randint(1, n)))
    inside = {
        "menu": lambda: _element("ul", links(9)),
        "header": lambda: r.choice(("", _element("h1", _words(r, 3)))) + _words(r, r.randint(1, 8)) + r.choice(("", _element("ul", links(4)))),
        "footer": lambda: r.choice((_words(r, r.randint(1, 25)), _blocks(r, 2, 12), _element("ul", links(6)))),
        "text": lambda: r.choice((_words(r, r.randint(1, 40)), _blocks(r, 4, 50), _element("h3", _words(r, 2)) + _element("ul", links(6)))),
        "form": lambda: _element("label", _words(r, 2)) + "<input>" + _element("p", _words(r, r.randint(1, 12))),
        "comments": lambda: "".join(_element(r.choice(("div class='comment'", "li", "article class='comment'")), _blocks(r, 2, 60)) for _ in range(r.randint(1, 6))),
    }[kind]()
    return _element(r.choice(_AROUND[kind]), inside, "out")


def made_page(r: random.Random) -> str:
    """The body of one page."""
    inner = r.choice(("", _element("h1", _words(r, r.randint(1, 12))), _element("header", _element("h1", _words(r, r.randint(1, 12)))))) + _blocks(r, 12, 120)
    opening = r.choice(_MAIN).format(r.choice(_MAIN_NAMES))
    if r.random() < 0.4:  # something that isn't the article's own stands inside it
        article = _element(opening, _element("div", inner, "in") + _around(r, r.choice(("text", "comments", "form", "footer"))))
    else:
        article = _element(opening, inner, "in")
    before = "".join(_around(r, k) for k in ("header", "menu", "text", "form") if r.random() < 0.5)
    after = "".join(_around(r, k) for k in ("comments", "text", "text", "form", "footer") if r.random() < 0.5)
    page = before + article + after
    for _ in range(r.randint(0, 2)):
        page = _element(r.choice(_WRAPPERS), page)
    return f"<html><body>{page}</body></html>"
