"""Labelled pages that the block field is trained on.

The pages are put together from common layouts: each part of a page is written with the elements and
class names that sites use for it, and is known to be main text or not. All wording is made up.
"""

from __future__ import annotations

import random

WORDS = ("river stone garden market window letter morning paper village engine summer bridge island "
         "teacher music harbour winter forest copper signal valley lantern orchard train kitchen").split()
#: Main text in the elements that articles use.
MAIN = ("<p>{long}</p>", "<p>{long}<p>{long}</p>", "<p><b>{long}<br></b>{long}</p>", "<p>{short}</p>", "<h2>{title}</h2><p>{long}</p>",
        "<blockquote><p>{long}</p></blockquote>", "<ul><li>{short}</li><li>{long}</li></ul>", "<p>{long} <a href='/x'>{title}</a> {long}</p>",
        "<pre>{long}</pre>", "<table><tr><td>{short}</td><td>{title}</td></tr></table>", "<div>{long}</div>", "<p>{title}</p>")
#: Frames around the article; ``{main}`` takes the parts above.
FRAMES = ("<article><h1>{title}</h1>{main}</article>", "<main><article><h1>{title}</h1>{main}</article></main>", "<article>{main}</article>",
          "<main><h1>{title}</h1>{main}</main>", "<div class='content'><h1>{title}</h1>{main}</div>", "<div id='post-body'>{main}</div>",
          "<div class='article entry'><h1>{title}</h1>{main}</div>", "<div role='main'><h1>{title}</h1>{main}</div>",
          "<section>{main}</section>", "<section class='{word}'><h2>{title}</h2>{main}</section>", "<div>{main}</div>",
          "<div class='{word} {word}'>{main}</div>", "<div id='{word}'><div class='{word}'><h1>{title}</h1>{main}</div></div>",
          "<div class='story'>{main}</div>", "<table><tr><td class='{word}'>{main}</td></tr></table>", "<h1>{title}</h1>{main}", "{main}")
#: Parts that are no main text, before, inside and behind the article.
LINKS = "<ul><li><a href='/a'>{word}</a></li><li><a href='/b'>{word}</a></li><li><a href='/c'>{title}</a></li></ul>"
BEFORE = (f"<nav>{LINKS}</nav>", f"<div class='menu'>{LINKS}</div>", "<header><h1>{title}</h1><p>{short}</p></header>", "<div class='ad'>{short}</div>",
          "<div class='ad'>{long}</div>", "<div id='cookie-notice'><p>{long}</p></div>", "<div class='banner notice'>{short}</div>",
          "<form><label>{word}</label><button>{word}</button></form>", "<div class='breadcrumb'><a href='/'>{word}</a> {word}</div>",
          "<aside><h3>{title}</h3><p>{long}</p></aside>", "<div class='sidebar'><p>{long}</p></div>", "<div class='header'>{title}</div>",
          f"<div class='{{word}}'>{LINKS}</div>", f"<table><tr><td>{LINKS}</td></tr></table>", "<div id='{word}'><a href='/'>{word}</a> <a href='/n'>{word}</a></div>")
INSIDE = ("<aside><p>{long}</p></aside>", "<div class='ad'>{short}</div>", "<div class='share social'><a href='/s'>{word}</a></div>",
          "<form><p>{short}</p></form>", "<nav><a href='/n'>{title}</a></nav>", "<div class='promo newsletter'><p>{short}</p></div>",
          "<section class='comments'><p>{long}</p></section>", "<div class='advert sponsored'><p>{long}</p></div>", "<footer>{short}</footer>")
BEHIND = ("<footer>&copy; {title}. {long}</footer>", "<footer><p>{short}</p></footer>", "<section id='comments'><h3>{title}</h3><p>{long}</p></section>",
          "<div class='comments'><div class='comment'><p>{long}</p></div><div class='comment'><p>{short}</p></div></div>", "<div class='footer'>{long}</div>",
          "<aside class='related'><h2>{title}</h2><p>{short}</p></aside>", "<div class='ad'>{short}</div>", f"<div class='related'>{LINKS}</div>")


def labelled_pages(count: int = 300, seed: int = 5) -> list[tuple[str, list[int]]]:
    """Pages and, for each of their leaf blocks, 1 for main text or 0."""
    from kestrel.llm.page_blocks import leaf_blocks

    rng = random.Random(seed)

    def fill(part: str) -> str:
        def phrase(low: int, high: int, end: str) -> str:
            return " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize() + end
        for name, low, high, end in (("long", 9, 60, "."), ("short", 2, 12, "."), ("title", 2, 9, ""), ("word", 1, 1, "")):
            while f"{{{name}}}" in part:
                part = part.replace(f"{{{name}}}", phrase(low, high, end), 1)
        return part

    pages = []
    for _ in range(count):
        parts = [(fill(part), 0) for part in rng.sample(BEFORE, rng.randint(0, 4))]
        head, tail = rng.choice(FRAMES).split("{main}")
        parts.append((fill(head), 1))
        for part in rng.choices(MAIN, k=rng.randint(1, 7)):
            parts.append((fill(part), 1))
            if rng.random() < 0.15:
                parts.append((fill(rng.choice(INSIDE)), 0))
        parts.append((tail, 1))
        parts += [(fill(part), 0) for part in rng.sample(BEHIND, rng.randint(0, 3))]
        labels = [main for part, main in parts for _ in leaf_blocks(part)]
        pages.append((f"<html><body>{''.join(part for part, _ in parts)}</body></html>", labels))
    return pages
