"""Labelled training pages in many layouts.

Pages are put together from parts that a reader would call article, menu, header, footer, sidebar,
notice, advert, form or comments. Containers, names, nesting and lengths vary from page to page, and
running text is made of random words, so that only the markup and its order tell an article from its
surroundings.
"""

from __future__ import annotations

import numpy as np

ARTICLE = ("<article>", "<main>", "<div> content", "<div> post body", "<div> entry content", "<section> story", "<div> article text", "<td> main", "<div> page body", "<article> post", "<div>")
WRAPPERS = ("<div> wrapper", "<div> container", "<div> row", "<div> page", "<table> <tr> <td>", "<section>", "<div>", "<div> site", "<main>")
#: Containers and example words of the parts around an article.
AROUND = {
    "menu": (("<nav> <ul> <li>", "<div> menu <ul> <li>", "<ul> navbar <li>", "<div> breadcrumbs", "<nav>", "<div> nav <a>"), "home about contact news products search login"),
    "header": (("<header>", "<div> header", "<div> masthead", "<div> banner top", "<header> site <p>"), "welcome official site since your daily"),
    "footer": (("<footer>", "<div> footer", "<div> copyright", "<footer> <p>", "<div> site info <p>"), "© copyright all rights reserved privacy terms imprint"),
    "sidebar": (("<aside>", "<div> sidebar", "<div> related <ul> <li>", "<aside> widget <p>", "<div> recommended", "<div> popular posts <li>"), "related popular more latest read also"),
    "notice": (("<div> cookie notice", "<div> notice", "<div> alert <p>", "<div> gdpr consent", "<div> popup modal", "<div> warning message"), "cookies accept we use agree browser javascript consent"),
    "advert": (("<div> ad", "<div> advert", "<div> ads banner", "<div> sponsored <p>", "<ins> adsbygoogle", "<aside> promo"), "buy now offer sponsored advertisement sale free"),
    "form": (("<form>", "<form> newsletter <p>", "<div> subscribe <form>", "<form> search", "<form> <button>", "<form> <select> <option>"), "subscribe newsletter email name submit search send"),
    "comments": (("<div> comments <div> comment <p>", "<section> comments <p>", "<ol> commentlist <li> comment <p>", "<div> discussion reply <p>", "<div> respond <p>", "<article> comment <p>", "<div> reader comments"), "reply comment posted says ago thanks"),
}
TOP, BOTTOM = ("menu", "header", "notice", "advert"), ("comments", "form", "sidebar", "advert", "notice", "footer", "menu")
Part = tuple[str, tuple[str, ...], float, int]


def _words(rng: np.random.Generator, n: int) -> list[str]:
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    return ["".join(rng.choice(letters, rng.integers(2, 9))) for _ in range(n)]


def _around(rng: np.random.Generator, part: str, base: str) -> list[Part]:
    containers, typical = AROUND[part]
    path, typical = f"{base} {rng.choice(containers)}".split(), typical.split()
    out = []
    for _ in range(rng.integers(1, 9 if part in ("menu", "comments", "sidebar") else 4)):
        long = part in ("comments", "advert", "sidebar", "footer") and rng.random() < 0.5
        words = _words(rng, rng.integers(8, 60) if long else rng.integers(1, 6))
        words += list(rng.choice(typical, rng.integers(0, 3)))
        out.append((" ".join(words), tuple(path), float(part == "menu" or rng.random() < 0.2), 0))
    return out


def training_page(rng: np.random.Generator) -> list[Part]:
    """Text, path, share of links and label (1: article) of each block of a random page."""
    base = " ".join(["<html> <body>", *rng.choice(WRAPPERS, rng.integers(0, 3))])
    page = [b for part in rng.permutation(TOP)[: rng.integers(0, 4)] for b in _around(rng, part, base)]
    inside = f"{base} {rng.choice(ARTICLE)}"
    for k in range(rng.integers(1, 14)):
        tag = "<h1>" if k == 0 and rng.random() < 0.7 else rng.choice(["<p>"] * 7 + ["<p> <b>", "<h2>", "<li>", "<blockquote>", "<pre>", "<td>", ""])
        heading = tag.startswith("<h") or rng.random() < 0.15
        text = " ".join(_words(rng, rng.integers(1, 10) if heading else rng.integers(5, 80)))
        page.append((text, tuple(f"{inside} {tag}".split()), float(rng.random() < 0.03), 1))
        if rng.random() < 0.06:
            page += _around(rng, rng.choice(["advert", "form", "sidebar", "notice"]), inside)
    for part in rng.permutation(BOTTOM)[: rng.integers(1, 6)]:
        page += _around(rng, part, inside if rng.random() < 0.15 else base)
    return page
