"""Web pages made from a grammar of common layouts, to train extraction on.

Every page has one article and a random choice of the regions that surround
articles on real sites.  Elements carry the attribute ``data-main`` with 1 for
the article and 0 for everything else; the elements inside inherit it.
"""

from __future__ import annotations

import random

# Element and attribute names by which sites mark the regions of a page.
REGIONS = {
    "menu": (["nav", "div", "ul"], "nav menu navbar navigation topnav breadcrumb breadcrumbs tabs pagination skip"),
    "header": (["header", "div"], "header masthead banner topbar branding logo site-header"),
    "footer": (["footer", "div"], "footer colophon copyright legal site-footer bottom"),
    "sidebar": (["aside", "div", "section"], "sidebar aside widget related recommended trending popular secondary rail"),
    "notice": (["div", "section"], "cookie consent notice gdpr alert newsletter popup modal overlay disclaimer subscribe"),
    "advert": (["div", "aside", "ins"], "ad ads advert advertisement sponsored promo banner-ad adsbox sponsor"),
    "form": (["form"], "search login signup contact subscribe-form searchform"),
    "comments": (["div", "section", "ol"], "comments comment-list discussion replies respond disqus feedback reader-comments"),
    "share": (["div", "ul"], "share social sharing follow buttons toolbar"),
}
MAIN = (["article", "main", "div", "section"],
        "article content post entry story main-content article-body post-content entry-content body-text text hentry")
WRAPPERS = "page wrapper container layout site row col inner root app outer columns"


def _attributes(rng: random.Random, names: str, bare: float) -> str:
    if rng.random() < bare:
        return ""
    chosen = rng.sample(names.split(), rng.choice([1, 1, 2]))
    if rng.random() < 0.3:
        chosen.append(f"{rng.choice('abcxyz')}{rng.randrange(99)}")
    return f' {rng.choice(["class", "class", "class", "id"])}="{" ".join(chosen)}"'


class PageGrammar:
    """Draws pages; the same seed gives the same pages."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        letters = ["".join(self.rng.choices("abcdefghilmnoprstu", k=self.rng.randint(1, 3))) for _ in range(60)]
        self.words = ["".join(self.rng.choices(letters, k=self.rng.randint(1, 4))) for _ in range(3000)]

    def text(self, low: int, high: int) -> str:
        words = self.rng.choices(self.words, k=self.rng.randint(low, high))
        ends = self.rng.choice([0.0, 0.1, 0.1, 0.2])
        return " ".join(w + ("." if self.rng.random() < ends else "," if self.rng.random() < 0.05 else "")
                        for w in words).capitalize() + self.rng.choice(["", ".", "."])

    def links(self, count: int, item: str = "li") -> str:
        links = [f'<a href="/{self.rng.choice(self.words)}">{self.text(1, 4)}</a>' for _ in range(count)]
        return "".join(f"<{item}>{link}</{item}>" for link in links) if item else " ".join(links)

    def paragraphs(self, most: int) -> str:
        rng, parts = self.rng, []
        for _ in range(rng.randint(1, most)):
            body = self.text(*rng.choice([(1, 3), (3, 30), (20, 120), (20, 120)]))
            kind = rng.random()
            if kind < 0.75:
                body = f"<b>{body}" if rng.random() < 0.1 else body
                body += rng.choice(["", "", "", "<br>"])
                parts.append(f"<p>{body}" + rng.choice(["</p>", "</p>", "</p>", ""]))
            elif kind < 0.82:
                parts.append(f"<h{rng.randint(2, 4)}>{self.text(1, 6)}</h2>")
            elif kind < 0.88:
                parts.append("<ul>" + "".join(f"<li>{self.text(2, 15)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
            elif kind < 0.92:
                parts.append(f"<blockquote><p>{body}</p></blockquote>")
            elif kind < 0.96:
                parts.append(f"<table><tr><td>{self.text(1, 5)}</td><td>{self.text(1, 5)}</td></tr></table>")
            else:
                parts.append(f"<div>{body}</div>")
        return "".join(parts)

    def region(self, kind: str) -> str:
        rng = self.rng
        tags, names = REGIONS[kind]
        tag = rng.choice(tags)
        bare = 0.7 if tag in ("nav", "header", "footer", "aside", "form") else 0.03
        body = {
            "menu": lambda: self.links(rng.randint(2, 12)) if tag == "ul" else f"<ul>{self.links(rng.randint(2, 12))}</ul>",
            "header": lambda: rng.choice([f"<h1>{self.text(1, 4)}</h1>", f"<p>{self.text(1, 8)}</p>", ""]) + self.links(rng.randint(0, 5), ""),
            "footer": lambda: f"&copy; {self.text(1, 25)}" + rng.choice(["", f"<p>{self.text(3, 30)}</p>"]) + self.links(rng.randint(0, 6), ""),
            "sidebar": lambda: f"<h3>{self.text(1, 3)}</h3>" + rng.choice([f"<ul>{self.links(rng.randint(2, 8))}</ul>", self.paragraphs(3)]),
            "notice": lambda: rng.choice([self.text(5, 40), f"<p>{self.text(5, 40)}</p>"]) + rng.choice(["", "<button>Ok</button>"]),
            "advert": lambda: rng.choice([self.text(1, 25), f"<p>{self.text(3, 40)}</p>", self.links(2, "")]),
            "form": lambda: f'<label>{self.text(1, 3)}</label><input name="q"><button>{self.text(1, 2)}</button>' + rng.choice(["", f"<p>{self.text(3, 20)}</p>"]),
            "comments": lambda: f"<h3>{self.text(1, 3)}</h3>" + "".join(
                f'<div{_attributes(rng, "comment reply comment-body", 0.3)}><b>{self.text(1, 2)}</b><p>{self.text(3, 60)}</p></div>' for _ in range(rng.randint(1, 6))),
            "share": lambda: self.links(rng.randint(2, 5), rng.choice(["", "li"])),
        }[kind]()
        return f'<{tag}{_attributes(rng, names, bare)} data-main="0">{body}</{tag}>'

    def page(self) -> str:
        rng = self.rng
        pick = lambda kinds, most: "".join(self.region(k) for k in rng.choices(kinds, k=rng.randint(0, most)))
        tags, names = MAIN
        tag = rng.choice(["article", *tags])
        body = rng.choice([f"<h1>{self.text(1, 12)}</h1>", f"<h1>{self.text(1, 12)}</h1>", ""]) + self.paragraphs(rng.choice([1, 2, 6, 14, 14]))
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            inner = self.region(rng.choice(["advert", "advert", "share", "notice", "sidebar", "form", "comments", "menu"]))
            body = body + inner if rng.random() < 0.4 else body.replace("<p>", inner + "<p>", rng.choice([1, 1, 2]))
        if rng.random() < 0.25:
            body = f"<div{_attributes(rng, names, 0.3)}>{body}</div>"
        main = f'<{tag}{_attributes(rng, names, 0.6 if tag in ("article", "main") else 0.02)} data-main="1">{body}</{tag}>'
        before = pick(["header", "menu", "menu", "notice", "advert", "form", "share"], 4)
        after = pick(["footer", "sidebar", "comments", "advert", "notice", "share", "menu", "form"], 4)
        if rng.random() < 0.4:
            side = pick(["sidebar", "menu", "advert", "comments"], 2)
            main = f'<div{_attributes(rng, WRAPPERS, 0.2)}>{main + side if rng.random() < 0.6 else side + main}</div>'
        whole = before + main + after
        if rng.random() < 0.3:
            whole = f'<div{_attributes(rng, WRAPPERS, 0.2)}>{whole}</div>'
        return (f"<!DOCTYPE html><html><head><title>{self.text(1, 9)}</title><style>p{{}}</style></head>"
                f"<body><script>var a='<p>';</script>{whole}</body></html>")
