"""Labelled web pages, from which the field for main text learns.

The pages are made up: layouts that sites use, with random words. ``MARK``
stands before every block of main text.
"""

from __future__ import annotations

import random

MARK = "\ue000"

#: Elements that hold an article, its text marked as {}; from meaningful tags to none at all.
ARTICLES = """
<article>{}</article>
<main><article>{}</article></main>
<main id="main">{}</main>
<div class="content">{}</div>
<div id="content"><div class="post">{}</div></div>
<div class="article-body">{}</div>
<div class="entry-content" itemprop="articleBody">{}</div>
<section class="story"><div class="text">{}</div></section>
<article class="post hentry"><div class="post-body">{}</div></article>
<table><tr><td class="main">{}</td></tr></table>
<div class="container"><div class="row"><div class="col">{}</div></div></div>
<div>{}</div>
{}
""".strip().split("\n")

#: What stands around or within an article; S is a sentence, W a few words, L a list of links, P paragraphs.
OTHERS = """
<nav>L</nav>
<nav><a href="/">W</a> <a href="/w">W</a></nav>
<ul class="menu">L</ul>
<div id="navbar" role="navigation">L</div>
<div class="breadcrumbs"><a href="/">W</a> &gt; <a href="/w">W</a> &gt; W</div>
<header><h1><a href="/">W</a></h1><p>S</p></header>
<header class="site-header"><div class="logo">W</div>L</header>
<div id="header"><h2>W</h2><p>S</p></div>
<div class="topbar">W <a href="/login">W</a></div>
<div class="ad">S</div>
<div class="ad">P</div>
<div class="ads"><a href="/w">S</a></div>
<div class="advert">W S</div>
<div class="advertisement"><p>S</p></div>
<div class="sponsored"><h3>W</h3><p>S</p></div>
<div class="promo"><a href="/w">S</a></div>
<div class="banner"><p>S</p></div>
<aside>P</aside>
<aside><h3>W</h3>L</aside>
<div class="sidebar"><h3>W</h3><p>S</p>L</div>
<div id="sidebar">P</div>
<td class="sidebar"><p>S</p>L</td>
<div class="widget"><h4>W</h4>L</div>
<div class="cookie-notice"><p>S</p><button>W</button></div>
<div class="notice">S</div>
<div class="notice"><p>S</p></div>
<div id="cookies" role="dialog">S S <a href="/privacy">W</a></div>
<div class="consent" role="alertdialog"><p>S</p></div>
<div class="alert" role="alert">S</div>
<div class="gdpr-popup">P</div>
<div class="modal"><p>S</p></div>
<form><label>W</label><input name="q"><button>W</button></form>
<form action="/subscribe"><p>S</p><select><option>W</option><option>W</option></select></form>
<form class="search"><input type="text"><button type="submit">W</button></form>
<div class="newsletter"><p>S</p><form><input><button>W</button></form></div>
<div class="subscribe"><h3>W</h3><p>S</p></div>
<div class="share"><a href="/w">W</a> <a href="/w">W</a></div>
<ul class="social">L</ul>
<div class="related"><h3>W</h3>L</div>
<section class="recommended"><h3>W</h3><p><a href="/w">S</a></p></section>
<div class="pagination"><a href="/1">1</a> <a href="/2">2</a></div>
<div class="tags"><a href="/w">W</a> <a href="/w">W</a></div>
<section class="comments"><h3>W</h3>P</section>
<section id="comments"><article class="comment"><p>S S</p></article><article class="comment"><p>S</p></article></section>
<div class="comments"><div class="comment"><b>W</b> P</div><div class="comment"><p>S</p></div></div>
<div id="comments">P</div>
<ol class="commentlist"><li class="comment"><p>S S S</p></li><li><p>S</p></li></ol>
<div id="disqus_thread"><p>S</p></div>
<div class="replies"><p>S S</p></div>
<div class="discussion"><h4>W</h4><p>S</p><p>S S</p></div>
<footer>&copy; W. S</footer>
<footer><p>S</p>L</footer>
<footer class="site-footer">P</footer>
<div class="footer"><p>&copy; 2020 W</p></div>
<div id="footer">L<p>S</p></div>
<div class="copyright">&copy; W</div>
<div class="legal"><p>S</p></div>
<noscript><p>S</p></noscript>
<template><p>S</p></template>
""".strip().split("\n")

#: Blocks of an article; M is the mark.
PARTS = """
<p>MS S S</p>
<p>MS S S S S S</p>
<p>MS S</p>
<p>MS</p>
<p>MS
<p>MW</p>
<p>M<b>S<br>
<p>M<a href="/w">W</a> S S</p>
<p>MS <em>W</em> S <a href="/w">W</a>.</p>
<h2>MW</h2>
<h3>MW</h3>
<ul><li>MW</li><li>MS</li><li>MW</li></ul>
<ol><li>MS</li><li>MS S</li></ol>
<blockquote>MS S</blockquote>
<blockquote><p>MS</p></blockquote>
<pre>MW  W   W</pre>
<table><tr><th>MW</th><th>MW</th></tr><tr><td>MW</td><td>MS</td></tr></table>
<figure><img src="w.png"><figcaption>MS</figcaption></figure>
<dl><dt>MW</dt><dd>MS</dd></dl>
<div>MS S</div>
<section><h2>MW</h2><p>MS S</p></section>
""".strip().split("\n")


def labelled_pages(n: int = 1000, seed: int = 1) -> list[str]:
    """``n`` pages with marked main text; the first ones stay the same for a larger ``n``."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeioubdfklmnprstvzéüñ", k=rng.randint(1, 9))) for _ in range(rng.randint(least, most)))

    def filled(pattern: str) -> str:
        """``pattern`` with words for its capital letters, all of which stand outside of tags."""
        text = {
            "S": lambda: words(1, rng.choice((3, 25))).capitalize() + rng.choice("...?!") * (rng.random() < 0.9),
            "W": lambda: words(1, 4).capitalize(),
            "L": lambda: "<ul>" + "".join(f'<li><a href="/w">{words(1, 3)}</a></li>' for _ in range(rng.randint(1, 7))) + "</ul>",
            "P": lambda: "".join(f"<p>{words(2, 60).capitalize()}.</p>" for _ in range(rng.randint(1, 4))),
            "M": lambda: MARK,
        }
        parts = pattern.replace(">", "<").split("<")
        made = ["".join(text[c]() if c in text else c for c in part) for part in parts[::2]]
        return made[0] + "".join(f"<{tag}>{after}" for tag, after in zip(parts[1::2], made[1:]))

    def others(most: int) -> str:
        return "".join(map(filled, rng.choices(OTHERS, k=rng.randint(0, most))))

    pages = []
    for _ in range(n):
        title = words(2, 8)
        parts = [f"<h1>{MARK}{title}</h1>"] * (rng.random() < 0.8) + [filled(p) for p in rng.choices(PARTS, k=rng.randint(1, 12))]
        if rng.random() < 0.3:  # plain paragraphs only
            parts = parts[:1] + [filled(rng.choice(PARTS[:7])) for _ in parts[1:]]
        if rng.random() < 0.3:
            parts.insert(rng.randint(1, len(parts)), filled(rng.choice(OTHERS)))
        article = rng.choice(ARTICLES).replace("{}", "".join(parts))
        pages.append(f"<html><head><title>{title}</title></head><body>{others(4)}{article}{others(4)}</body></html>")
    return pages
