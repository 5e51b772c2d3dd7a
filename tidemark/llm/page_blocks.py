"""Web pages as sequences of text blocks, and made-up pages with known main text."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import numpy as np

# Elements that stay inside a block of text; all others begin and end one.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
# Elements without an end tag, and elements whose text is never shown.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head noscript script style template title".split())
# What can stand in a head. Anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base head link meta noframes noscript script style template title".split())
# Elements that end when the same kind, or one beside it, begins.
CLOSED_BY = {
    "p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",),
    "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.outer: list[int] = []  # where in ``open`` the elements are that are not inline
        self.tags, self.names = Counter(), Counter()  # how often each is open
        self.path: tuple[str, ...] | None = ()  # the open names, None when they have changed
        self.text: list[str] = []
        self.hidden = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            if self.path is None:
                self.path = tuple(self.names)
            self.blocks.append((self.path, text))
        self.text = []

    def _push(self, tag: str, names: tuple[str, ...]) -> None:
        if tag not in INLINE:
            self.outer.append(len(self.open))
        self.open.append((tag, names))
        self.tags[tag] += 1
        self.hidden += tag in HIDDEN
        for name in names:
            self.names[name] += 1
            if self.names[name] == 1:
                self.path = None

    def _pop(self, at: int) -> None:
        for tag, names in self.open[at:]:
            self.tags[tag] -= 1
            self.hidden -= tag in HIDDEN
            for name in names:
                self.names[name] -= 1
                if not self.names[name]:
                    del self.names[name]
                    self.path = None
        del self.open[at:]
        while self.outer and self.outer[-1] >= at:
            self.outer.pop()

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag, attributes):
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE:
            self._end_block()
            ends = CLOSED_BY.get(tag, ())
            for at in reversed(self.outer if ends else ()):
                if self.open[at][0] in ends:
                    self._pop(at)
                    break
                if self.open[at][0] not in CLOSED_BY:
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        named = " ".join(value or "" for name, value in attributes if name in ("class", "id", "role"))
        words = "".join(char if char.isalpha() else " " for char in named.lower()).split()
        self._push(tag, (tag, *(f".{word}" for word in words)))

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.tags[tag]:
            return
        at = next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag)
        if self.outer and self.outer[-1] >= at:
            self._end_block()
        self._pop(at)

    def handle_data(self, data):
        if data.strip():
            self._end_head()
        if not self.hidden:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The shown text blocks of a whole page in order, each behind its tag path.

    A path lists the different tags around a block, and the words of their classes, ids
    and roles with a dot before them. Character references are
    decoded and white space is turned into single spaces. Broken markup is read as far
    as it goes.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.blocks


# What the made-up pages put around their articles: names of elements and classes.
_MAIN = """article main div.content div.post div.entry-content div.article-body section.story
    div#main td.content div.post-content article.post""".split()
_APART = {
    "nav": "nav ul.menu div.navbar div.breadcrumbs ul.nav div.navigation div.toc".split(),
    "top": "header div.header div.masthead div#header div.topbar".split(),
    "notice": "div.cookie-notice div.banner div.notice div.alert div.consent div.newsletter".split(),
    "advert": "div.ad div.ads div.advert div.sponsored aside.promo div.ad-slot ins.adsbygoogle".split(),
    "side": "aside div.sidebar div.related div.widget div.share section.recommended div.tags".split(),
    "form": "form div.search div.login form.subscribe".split(),
    "comments": "div.comments section.comments div#comments ol.comment-list div.comment div#disqus".split(),
    "foot": "footer div.footer div#footer div.copyright section.footer".split(),
}
_INSIDE = ("advert", "side", "notice", "form")
_LINES = """home about contact login register search menu subscribe newsletter cookies accept privacy
    terms copyright reserved share tweet comment reply comments related read more advertisement
    sponsored follow next previous""".split()


def _around(element: str, inner: str) -> str:
    tag, mark, name = element.partition("." if "." in element else "#")
    kind = {"": "", ".": f' class="{name}"', "#": f' id="{name}"'}[mark]
    return f"<{tag}{kind}>{inner}</{tag}>"


def made_up_page(random: np.random.Generator) -> tuple[str, list[bool]]:
    """A page in a random layout, and for each of its blocks whether it is main text."""
    marks: list[bool] = []

    def words(low: int, high: int) -> str:
        lengths = random.integers(2, 9, random.integers(low, high))
        return " ".join("".join(chr(97 + letter) for letter in random.integers(0, 26, n)) for n in lengths)

    def lines(main: bool, tag: str, count: int, low: int, high: int) -> str:
        marks.extend([main] * count)
        inner = [words(low, high) for _ in range(count)]
        if not main and random.random() < 0.5:
            inner = [str(random.choice(_LINES)) + " " + line for line in inner]
        if not main and random.random() < 0.5:
            inner = [f'<a href="#">{line}</a>' for line in inner]
        return "".join(f"<{tag}>{line}</{tag}>" for line in inner)

    def apart(kind: str) -> str:
        element = str(random.choice(_APART[kind]))
        if kind == "nav":
            inner = f"<ul>{lines(False, 'li', random.integers(2, 9), 1, 4)}</ul>"
        elif kind == "comments":
            inner = lines(False, "p", random.integers(1, 7), 3, 60)
        elif random.random() < 0.4:
            marks.append(False)
            inner = words(1, 30)
        else:
            inner = lines(False, str(random.choice(["p", "div", "li", "h3"])), random.integers(1, 4), 1, 30)
        return _around(element, inner)

    def article() -> str:
        parts = [lines(True, "h1", 1, 2, 12)] if random.random() < 0.8 else []
        for _ in range(random.integers(1, 10)):
            draw = random.random()
            if draw < 0.7:
                parts.append(lines(True, "p", 1, 1, 90))
            elif draw < 0.8:
                parts.append(f"<ul>{lines(True, 'li', random.integers(2, 6), 1, 20)}</ul>")
            elif draw < 0.9:
                parts.append(lines(True, str(random.choice(["h2", "h3", "blockquote", "pre"])), 1, 2, 15))
            elif draw < 0.93:
                parts.append(f"<table><tr>{lines(True, 'td', random.integers(2, 6), 1, 5)}</tr></table>")
            else:
                parts.append(apart(str(random.choice(_INSIDE))))
        if random.random() < 0.1:
            parts.append(apart("comments"))
        return _around(str(random.choice(_MAIN)), "".join(parts))

    before = [apart(kind) for kind in ("top", "nav", "notice", "advert", "side", "form") if random.random() < 0.45]
    body = "".join(before) + article()
    body += "".join(apart(kind) for kind in ("advert", "side", "comments", "form", "foot") if random.random() < 0.45)
    if random.random() < 0.3:
        body = _around(str(random.choice(["div.wrapper", "div#page", "div.container"])), body)
    return f"<html><body>{body}</body></html>", marks
