"""Main text of pages written by hand, in layouts that the training pages do not have."""

import time

import pytest

from kestrel.llm import page_blocks

ONE = "The ferry to the island was cancelled on Monday because of the storm."
TWO = "Passengers waited in the old harbour hall, where volunteers handed out tea and soup until late in the evening."
THREE = "The company says that two boats will leave on Tuesday morning, one of them with room for forty cars."
ALL = [ONE, TWO, THREE]
BODY = "".join(f"<p>{text}</p>" for text in ALL)
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/sport'>Sport</a></li></ul>"

PAGES = {
    "section": (f"<body><section>{BODY}</section></body>", ALL),
    "story": (f"<body><div class='story'>{BODY}</div></body>", ALL),
    "one paragraph": (f"<html><body><article><p>{ONE}</p></article></body></html>", [ONE]),
    "bare": (BODY, ALL),
    "no body tag": (f"<title>Ferry</title><h1>Ferry cancelled</h1>{BODY}", ["Ferry cancelled", *ALL]),
    "menu then div": (f"<nav>{MENU}</nav><div class='page-text'>{BODY}</div>", ALL),
    "old table layout": (f"<table><tr><td width=120>{MENU}</td><td>{BODY}</td></tr></table>", ALL),
    "nested sections": (f"<main><section><section>{BODY}</section></section></main>", ALL),
    "unknown names": (f"<div id='zq-17'><div class='xk'>{BODY}</div></div><footer>All rights reserved</footer>", ALL),
    "side bar": (f"<div class='columns'><div class='left'>{BODY}</div><aside><h3>Most read</h3><p>Five walks near the sea.</p></aside></div>", ALL),
    "cookie notice": (f"<div class='cookie-banner'><p>We use cookies to make this site work.</p><button>OK</button></div><article>{BODY}</article>", ALL),
    "comments": (f"<article>{BODY}</article><div id='comments'><h3>Comments</h3><p>I was there and the soup was very good indeed.</p></div>", ALL),
    "advert inside": (f"<article><p>{ONE}</p><div class='ad'>Buy two boats, get one free.</div><p>{TWO}</p></article>", [ONE, TWO]),
    "attribute with apostrophe": (f"<article><p title=John's>{ONE}</p><p>{TWO}</p><p>It's late.</p></article>", [ONE, TWO, "It's late."]),
    "angle bracket in a title": (f"<article><p title='a > b'>{ONE}</p></article>", [ONE]),
    "line breaks": (f"<div class='post'>{ONE}<br><br>{TWO}</div>", [f"{ONE} {TWO}"]),
    "upper case": (f"<BODY><ARTICLE><P>{ONE}<P>{TWO}</ARTICLE></BODY>", [ONE, TWO]),
    "quote": (f"<article><p>{ONE}</p><blockquote>{TWO}</blockquote></article>", [ONE, TWO]),
    "list in text": (f"<article><p>{ONE}</p><ul><li>{TWO}</li><li>{THREE}</li></ul></article>", ALL),
    "header and footer": (f"<header><h1>The Harbour Post</h1></header><main>{BODY}</main><footer><p>Printed on the quay since 1901.</p></footer>", ALL),
    "form": (f"<form action='/s'><label>Search</label><input name=q></form><div class='content'>{BODY}</div>", ALL),
    "entities": ("<article><p>Salt &amp; water, 5 &lt; 6, caf&eacute; &#8211; open until late in the evening.</p></article>",
                 ["Salt & water, 5 < 6, café – open until late in the evening."]),
}


@pytest.mark.parametrize("name", PAGES)
def test_layout(name):
    page, expected = PAGES[name]
    assert page_blocks.main_text(page, page_blocks.default_field()).split("\n") == expected


@pytest.mark.parametrize("part", ["<a ", "<b>x", "<div>x ", "<p title='", "<a x='>", "<!-- ", "< ", "<i title=\"a>b", "x = ' > "])
def test_broken_pages_take_linear_time(part):
    # Five megabytes of markup that is broken on purpose.
    page = f"<article><p>{ONE}</p>" + part * (5_000_000 // len(part))
    started = time.process_time()
    page_blocks.leaf_blocks(page)
    assert time.process_time() - started < 60
