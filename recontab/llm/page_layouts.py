"""Made-up page layouts with known main text, to train the extraction on.

Every page wraps an article in common markup and surrounds it with menus, notices,
adverts and the like.  Blocks of the main text carry the attribute MARK, which
is no feature.  All words are random letters.
"""

from __future__ import annotations

import random

MARK = "data-main"

WRAPPERS = ("article", "main", "article class=post", "div class=content", "div class=post-body", "div id=main-content",
            "div class=entry-content", "div class=article-text", "section class=story", "div role=main", "div", "section")
MENUS = ("nav", "div class=menu", "div id=navigation", "ul class=breadcrumb", "div class=top-nav", "div role=navigation")
HEADERS = ("header", "header", "div class=header", "div id=masthead", "div role=banner")
FOOTERS = ("footer", "footer", "footer", "div class=footer", "div id=page-footer", "div class=copyright")
SIDES = ("aside", "div class=sidebar", "div id=side-column", "div class=widget", "div class=related-posts")
NOTICES = ("div class=cookie-notice", "div id=consent", "div class=alert", "div class=banner", "div class=popup",
           "div class=newsletter", "div class=notice")
ADVERTS = ("div class=ad", "div class=advert", "div class=sponsored", "div class=promo", "div id=ads", "aside class=ad")
TALKS = ("section class=comments", "div id=comments", "div class=comment-list", "div class=discussion", "ol class=comments")
SHARES = ("div class=share", "div class=social", "ul class=tags", "div class=author-links")


def _words(rng: random.Random, n: int) -> str:
    words = ("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(n))
    return " ".join(w + rng.choice(("", "", "", "", ",", ".")) for w in words) + "."


def _wrap(opening: str, inner: str) -> str:
    return f"<{opening}>{inner}</{opening.split()[0]}>"


def _links(rng: random.Random) -> str:
    items = "".join(f"<li><a href=x>{_words(rng, rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(2, 9)))
    return f"<ul>{items}</ul>"


def _around(rng: random.Random, openings: tuple[str, ...]) -> str:
    if openings is MENUS:
        return _wrap(rng.choice(openings), _links(rng))
    if openings is TALKS:
        said = "".join(_wrap(rng.choice(("div class=comment", "li", "div")), f"<p>{_words(rng, rng.randint(3, 60))}</p>")
                       for _ in range(rng.randint(1, 6)))
        return _wrap(rng.choice(openings), f"<h3>{_words(rng, 1)}</h3>{said}")
    if openings is NOTICES and rng.random() < 0.3:
        return f"<form><label>{_words(rng, 3)}</label><input><button>{_words(rng, 1)}</button></form>"
    text = _words(rng, rng.randint(1, 30))
    inner = rng.choice((text, text, text, f"<p>{text}</p>", _links(rng) + text, f"<h3>{_words(rng, 2)}</h3>{_links(rng)}"))
    return _wrap(rng.choice(openings), inner)


def _article(rng: random.Random) -> str:
    title = f"<h1 {MARK}>{_words(rng, rng.randint(2, 12))}</h1>"
    blocks = [f"<header>{title}</header>" if rng.random() < 0.2 else title] if rng.random() < 0.75 else []
    for _ in range(rng.choice((1, 1, 1, 2, 2, 3, 6, 15))):
        size = rng.choice((1, 3, 6, 12, 40, 90, 200))
        kind = rng.random()
        if kind < 0.8 or not blocks:
            blocks.append(f"<p {MARK}>{_words(rng, size)}</p>")
        elif kind < 0.85:
            blocks.append(f"<h2 {MARK}>{_words(rng, rng.randint(1, 7))}</h2>")
        elif kind < 0.9:
            blocks.append(f"<ul>{''.join(f'<li {MARK}>{_words(rng, rng.randint(1, 20))}</li>' for _ in range(4))}</ul>")
        elif kind < 0.95:
            blocks.append(f"<blockquote {MARK}>{_words(rng, size)}</blockquote>")
        else:
            blocks.append(_around(rng, rng.choice((ADVERTS, SHARES, NOTICES))))
    return "".join(blocks)


def labelled_pages(n: int = 800, seed: int = 5) -> list[str]:
    """``n`` pages whose main text is marked."""
    rng = random.Random(seed)
    pages = []
    for _ in range(n):
        some = lambda kinds: [_around(rng, k) for k in kinds if rng.random() < 0.6]
        body = _wrap(rng.choice(WRAPPERS), _article(rng) + "".join(some((TALKS,)) if rng.random() < 0.3 else ()))
        parts = [*some((NOTICES, HEADERS, MENUS, ADVERTS)), body, *some((TALKS, SIDES, SHARES, ADVERTS, FOOTERS))]
        inner = "".join(parts)
        for _ in range(rng.randint(0, 2)):
            inner = _wrap(rng.choice(("div", "div class=wrapper", "div id=page", "div class=container")), inner)
        pages.append(f"<html><head><title>x</title></head><body>{inner}</body></html>")
    return pages
