"""Made-up page layouts that teach the block labeller which blocks are main text.

A layout is a sequence of leaf blocks, each with its tag path, text, share of
link text, and whether it belongs to the article.  Layouts vary in wrappers,
class names, order and length; some wrappers have names without meaning, so
that the labeller must judge those blocks by their neighbours.
"""

from __future__ import annotations

import numpy as np

# Wrappers of an article's text: tag and class or id words.
ARTICLE_WRAPPERS = [
    "article", "article", "article", "main", "main article", "div content", "div article body", "div post content",
    "div entry content", "section story", "div main text", "div page body", "td content", "div article", "section article",
    "div inhalt", "div artikel", "div beitrag text", "div contenu", "div texte article", "div contenido", "div articulo cuerpo",
]
# Wrappers of everything else, with words that their texts often hold.
OTHER_WRAPPERS = [
    ("nav", "home about contact menu products"), ("nav ul", "home news more"), ("header", "menu search login home"),
    ("div menu", "home products services"), ("ul breadcrumb", "home archive category"), ("div header", "welcome login site"),
    ("footer", "copyright rights reserved privacy terms"), ("div footer", "copyright imprint privacy contact"),
    ("aside", "related popular latest"), ("div sidebar", "popular archive tags categories"), ("div related", "read more related"),
    ("div ad", "sponsored offer buy now"), ("div ads", "advertisement sale"), ("div advert", "advertisement discount shop"),
    ("div banner", "sale free offer today"), ("div sponsored", "sponsored partner"), ("div promo", "subscribe offer deal"),
    ("div cookie notice", "cookies accept consent website privacy"), ("div notice", "notice please cookies update"),
    ("div consent", "cookies accept settings"), ("div popup modal", "subscribe close newsletter"),
    ("form", "email name submit send search"), ("div newsletter form", "subscribe email newsletter"), ("form search", "search go"),
    ("div comments", "comment reply wrote agree thanks"), ("section comments", "comments reply says"),
    ("div comment", "great post thanks reply"), ("ol comment list li comment", "reply said on"),
    ("div share social", "share tweet follow"), ("div widget", "recent posts follow"),
    ("div navigation menue", "startseite kontakt"), ("div seitenleiste", "beliebt archiv"), ("div fusszeile", "impressum datenschutz"),
    ("div werbung", "anzeige angebot"), ("div kommentare", "kommentar antworten danke"), ("div pied page", "mentions contact"),
    ("div publicite", "offre promotion"), ("div commentaires", "commentaire merci"), ("div barra lateral", "popular archivo"),
    ("div pie pagina", "aviso contacto"), ("div publicidad", "oferta compra"), ("div comentarios", "comentario gracias"),
]
# Pieces that also turn up inside an article's wrapper.
INSIDE = [w for w in OTHER_WRAPPERS if w[0].split()[0] in ("aside", "form") or w[0].split()[-1] in
          ("ad", "ads", "advert", "promo", "related", "comments", "comment", "social", "sponsored", "notice",
           "werbung", "kommentare", "publicite", "commentaires", "publicidad", "comentarios")]
TEXT_TAGS = ["p", "p", "p", "p", "p", "p", "p", "p b", "h2", "h3", "blockquote p", "div", "pre", "p b p b"]
# Lists, tables and figures, each with the tags that its blocks alternate between.
TEXT_GROUPS = [["li"], ["ul li"], ["ol li"], ["ol li p"], ["dl dt", "dl dd"], ["dt", "dd"], ["td"], ["table tr td"], ["table tbody tr td"],
               ["table thead tr th", "table tbody tr td"], ["table tr th", "table tr td"], ["table caption", "table tr td"],
               ["figure figcaption"], ["figcaption"], ["details summary", "details p"]]
SYLLABLES = "an be co da er fi go ha in jo ka lo me no or pa qui re st ti un ve wo ya zu ch en ion ing ed th".split()


def words(rng: np.random.Generator, count: int) -> str:
    """Random words; real ones would teach a vocabulary that other corpora lack."""
    parts = rng.choice(SYLLABLES, (count, 3))
    return " ".join("".join(row[:n]) for row, n in zip(parts, rng.integers(1, 4, count)))


def layout(rng: np.random.Generator) -> list[tuple[str, str, float, bool]]:
    """One page as (path, text, share of link text, whether article) blocks in page order."""
    page: list[tuple[str, str, float, bool]] = []
    outer = str(rng.choice(["html body", "html body div", "html body div page", "html body div wrapper div"]))

    framed = rng.random() < 0.88                      # else the article stands in the body itself
    unnamed = rng.random() < 0.2                      # no wrapper's name says what it holds

    def other(wrappers: list, base: str) -> None:
        wrapper, usual = wrappers[rng.integers(len(wrappers))]
        nameless = rng.random() < (1 if unnamed else 0.1) and base == outer and framed
        if nameless:
            wrapper = "div " + words(rng, 1)          # a name that says nothing
        links = nameless or (rng.random() < 0.6 and "omment" not in wrapper)
        leaf = str(rng.choice(["ul li a", "a", "li a"] if links else ["", "p", "div", "p", "span", "h3"]))
        for _ in range(rng.integers(1, 9 if links else 4)):
            size = int(rng.integers(1, 5) if links else rng.integers(2, 40))
            hint = str(rng.choice(usual.split())) if rng.random() < 0.5 else ""
            page.append((f"{base} {wrapper} {leaf}", f"{hint} {words(rng, size)}".strip(), float(links), False))

    for _ in range(rng.integers(0, 5)):
        other(OTHER_WRAPPERS, outer)
    wrapper = str(rng.choice(ARTICLE_WRAPPERS)) if not unnamed and rng.random() < 0.9 else "div " + words(rng, 1)
    base = f"{outer} {wrapper}" if framed else outer
    if rng.random() < 0.8:
        page.append((f"{base} h1", words(rng, int(rng.integers(1, 14))), 0.0, True))
    short = 1.0 if rng.random() < 0.15 else 0.25          # some articles are verses or lists of short lines
    for _ in range(rng.integers(1, 40 if short == 1 else 16)):
        if rng.random() < 0.12:
            tags = TEXT_GROUPS[rng.integers(len(TEXT_GROUPS))]
            long = rng.random() < 0.4
            for i in range(rng.integers(1, 7)):
                page.append((f"{base} {tags[i % len(tags)]}", words(rng, int(rng.integers(4, 50) if long else rng.integers(1, 9))),
                             float(rng.random() < 0.06), True))
            continue
        size = int(rng.integers(1, 8) if rng.random() < short else rng.integers(5, 120))
        page.append((f"{base} {rng.choice(TEXT_TAGS)}", words(rng, size), float(rng.random() < 0.04), True))
        if rng.random() < 0.06:
            other(INSIDE, base)
    for _ in range(rng.integers(0, 5)):
        other(OTHER_WRAPPERS, outer if rng.random() < 0.8 else base)
    return page
