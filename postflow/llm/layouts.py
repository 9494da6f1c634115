"""Labelled pages to train the main-text extractor: common page layouts, put together at random.

Each page comes with the blocks of its main text. The wording is filler; what the
extractor learns is how pages are built.
"""

from __future__ import annotations

import random

AROUND = {
    "top": ["<header>{t}</header>", "<div class='header'><p>{t}</p></div>", "<div id='masthead'><h2>{s}</h2></div>", "<header><h1>{s}</h1><p>{s}</p></header>"],
    "menu": [
        "<nav><ul>{links}</ul></nav>", "<div class='nav menu'><ul>{links}</ul></div>", "<ul class='navigation'>{links}</ul>", "<div class='breadcrumb'>{inline}</div>",
        "<nav class='navbar'>{inline}</nav>",
    ],
    "notice": [
        "<div class='cookie-banner'><p>{t}</p><button>{s}</button></div>", "<div class='notice'>{t}</div>", "<div role='alert' class='consent'><p>{l}</p></div>",
        "<noscript>{t}</noscript>",
    ],
    "advert": [
        "<div class='ad'>{t}</div>", "<div class='ads advert'><p>{t}</p></div>", "<div class='sponsored'><h3>{s}</h3><p>{t}</p></div>", "<ins class='promo'>{t}</ins>",
        "<div id='banner-ad'>{l}</div>",
    ],
    "side": [
        "<aside><h3>{s}</h3><p>{t}</p></aside>", "<div class='sidebar'><h3>{s}</h3><ul>{links}</ul><p>{l}</p></div>", "<div class='related'><ul>{links}</ul></div>",
        "<aside class='widget'>{l}</aside>", "<div class='share social'>{inline}</div>",
    ],
    "form": [
        "<form><label>{s}</label><input name='q'><button>{s}</button></form>", "<form class='newsletter'><p>{t}</p><select><option>{s}</option></select></form>",
        "<div class='subscribe signup'><form><p>{l}</p></form></div>",
    ],
    "comments": [
        "<section class='comments'><h3>{s}</h3><div class='comment'><p>{l}</p></div><div class='comment'><p>{t}</p></div></section>",
        "<div id='comments'><ol class='comment-list'><li><p>{l}</p></li><li><p>{t}</p></li></ol></div>",
        "<ul class='comments'><li class='comment'>{l}</li></ul>", "<div class='replies discussion'><p>{l}</p><p>{l}</p></div>",
    ],
    "bottom": [
        "<footer>&copy; {t}</footer>", "<div class='footer'><p>{t}</p></div>", "<footer><ul>{links}</ul><p>{l}</p></footer>", "<div id='footer' class='copyright'>{t}</div>",
    ],
}
"""Parts around the main text. {t}, {l} and {s} are a text, a long and a short one; {links} and {inline} are links."""

MAIN = [
    "<article>{x}</article>", "<main>{x}</main>", "<main><article class='post'>{x}</article></main>", "<div class='content'>{x}</div>", "<div id='content'><div class='entry'>{x}</div></div>",
    "<div class='article-body'>{x}</div>", "<section class='post-content'>{x}</section>", "<div class='container'><div class='text'>{x}</div></div>",
]

BLOCKS = [
    "<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p><a href='/x'>{}</a></p>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
    "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>", "<div>{}</div>",
]


def filler(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize() + rng.choice([".", ".", "", "!"])


def labelled_page(rng: random.Random) -> tuple[str, list[str]]:
    """The HTML of a page, and its main text's blocks."""

    def part(kind: str) -> str:
        links = [filler(rng, 1, 3) for _ in range(rng.randint(2, 7))]
        return rng.choice(AROUND[kind]).format(
            t=filler(rng, 3, 25), l=filler(rng, 15, 90), s=filler(rng, 1, 4), links="".join(f"<li><a href='/x'>{x}</a></li>" for x in links),
            inline=" | ".join(f"<a href='/x'>{x}</a>" for x in links),
        )

    def some(*kinds: str) -> str:
        return "".join(part(k) for k in kinds if rng.random() < 0.5)

    main = [filler(rng, 2, 12)] + [filler(rng, 1, rng.choice([4, 20, 120])) for _ in range(rng.randint(0, 12))]
    body = f"<h1>{main[0]}</h1>"
    for text in main[1:]:
        body += rng.choice(BLOCKS).format(text)
        if rng.random() < 0.06:
            body += part(rng.choice(["advert", "side", "form"]))
    if rng.random() < 0.3:
        body += part("comments")
    around = some("top", "menu", "notice", "advert", "side"), some("comments", "side", "advert", "form", "notice", "bottom")
    return f"<html><head><title>{main[0]}</title></head><body>{around[0]}{rng.choice(MAIN).format(x=body)}{around[1]}</body></html>", main
