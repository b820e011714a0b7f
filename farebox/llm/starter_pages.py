"""Generate synthetic labelled pages in common web layouts, so the extractor works without a labelled crawl.

The model uses structure, names and lengths but never the words themselves, so all text is placeholder text.
"""

import random
from collections.abc import Callable

from farebox.llm.dom import LABEL_ATTRIBUTE

HtmlFactory = Callable[[], str]

_CONTENT = f' {LABEL_ATTRIBUTE}="1"'
_EXCEPTION = f' {LABEL_ATTRIBUTE}="0"'

# Common class and id names for each page component.
_CLASS_NAMES = {
    "ad": "ad ads adv advert advertisement advertising adsbygoogle banner promo promotion sponsor sponsored "
    "anzeige werbung publicidad publicite reklama",
    "comment": "comment reply",
    "comments": "comments commentlist commentbox discussion disqus replies respond responses kommentare comentarios",
    "footer": "footer foot contentinfo copyright disclaimer legal",
    "header": "header header header masthead topbar",
    "menu": "menu menubar nav navbar navigation breadcrumb breadcrumbs pager pagination search skip toolbar",
    "notice": "alert consent cookie cookies dialog gdpr login modal newsletter notice popup signup subscribe",
    "post": "article articlebody blog content entry main post story",
    "related": "recommended related share sharing social tags teaser trending",
    "sidebar": "aside complementary side sidebar widget widgets",
    "text": "body content headline prose text",
}
# Names that look like boilerplate but aren't: wrappers named after an adjacent component, and sections named by topic.
_LAYOUT_CLASS_TEMPLATES = (
    "{}-layout",
    "page {}-left",
    "{}-open",
    "grid-beside-{}",
    "below-{}",
)
_TOPIC_NAMES = (
    "discussion",
    "legal-status",
    "market-share",
    "related-research",
    "responses",
    "search-strategy",
    "side-notes",
    "social-history",
    "notice-period",
    "recommended-dose",
    "promotion",
    "foot-care",
    "informed-consent",
    "results",
)


def generate_seed_pages(count: int, seed: int = 0) -> list[str]:
    return [
        _PageBuilder(random.Random(f"{seed}/{page_no}")).html()
        for page_no in range(count)
    ]


class _PageBuilder:
    """Builds one random page, whose components are identified by semantic tags, class names, both or neither."""

    def __init__(self, rng: random.Random):
        self.chance = rng
        self.semantic = rng.random() < 0.5
        self.named = rng.random() < 0.65
        self.longest = rng.choice(
            [30, 80, 250, 6 if self.named or self.semantic else 50]
        )

    def html(self) -> str:
        header = self.some(0.7, self.masthead, self.menu) + self.some(
            0.35, self.notice, self.advert
        )
        right_column = self.some(
            0.4, self.sidebar, self.advert, self.comments, self.related, self.form
        )
        main = "" if self.named and self.maybe(0.05) else self.article()
        left_column = self.some(0.15, self.sidebar, self.menu)
        if self.maybe(0.12):
            main = f"<table><tr><td>{left_column}</td><td>{main}</td><td>{right_column}</td></tr></table>"
        else:
            main = self.wrapped(
                left_column + self.wrapped(main, "main") + right_column, "content"
            )
        page = (
            header + main + self.some(0.8, self.footer) + self.some(0.15, self.notice)
        )
        if self.maybe(0.04):
            return f"<form>{page}</form>"
        return (
            self.article(bare=True) if self.maybe(0.04) else self.wrapped(page, "page")
        )

    def article(self, bare: bool = False) -> str:
        title_tag = self.chance.choice(["h1"] * 8 + ["h2", None])
        header = f"<{title_tag}>{self.words(1, 12)}</{title_tag}>" if title_tag else ""
        if self.semantic and self.maybe(0.25):
            header = f"<header>{header}</header>"
        body = self.blocks()
        if self.maybe(0.3):
            body = "".join(
                self.box("section", "text", self.blocks())
                for _ in range(self.chance.randint(1, 3))
            )
        elif self.maybe(0.25):
            body += self.repeated(self.titled_section)
        trailer = "".join(
            self.inserted(factory)
            for factory in (self.related, self.comments, self.footer)
            if self.maybe(0.12)
        )
        if bare or self.maybe(0.06):
            return "".join(
                element.replace(">", f"{_CONTENT}>", 1)
                for element in (header, *self.lines())
                if element
            )
        if title_tag == "h1" and self.maybe(0.1):
            return f'<article class="{self.chance.choice(_TOPIC_NAMES)}"{_CONTENT}>{header}{body}{trailer}</article>'
        return self.box("article", "post", header + body + trailer).replace(
            ">", f"{_CONTENT}>", 1
        )

    def titled_section(self) -> str:
        id_attribute = f' id="{self.chance.choice(_TOPIC_NAMES)}"'
        body = "".join(self.lines())
        if self.maybe(0.4):
            return f"<h2{id_attribute}>{self.words(1, 3)}</h2>{body}"
        tag = self.chance.choice(["section", "section", "div"])
        return f"<{tag}{id_attribute}>{self.some(0.85, self.heading)}{body}</{tag}>"

    def blocks(self) -> str:
        if self.maybe(0.06):
            return "<br><br>".join(
                self.sentences() for _ in range(self.chance.randint(1, 5))
            )
        boilerplate_factories = (
            self.advert,
            self.notice,
            self.form,
            self.related,
            self.sidebar,
            self.hidden,
        )
        lines = self.lines()
        for _ in range(self.chance.choice([0, 0, 1, 2, 4])):
            lines.insert(
                self.chance.randint(0, len(lines)),
                self.inserted(self.chance.choice(boilerplate_factories)),
            )
        return "".join(lines)

    def lines(self) -> list[str]:
        paragraph_tag = "div" if self.maybe(0.08) else "p"
        factories = (
            lambda: f"<{paragraph_tag}>{self.sentences()}</{paragraph_tag}>",
            lambda: f"<h2>{self.words(1, 8)}</h2>",
            lambda: f"<ul>{self.repeated(lambda: f'<li>{self.sentences(15)}</li>')}</ul>",
            lambda: f"<blockquote>{self.chance.choice(['{}', '<p>{}</p>']).format(self.sentences())}</blockquote>",
            lambda: f"<figure><img><figcaption>{self.sentences(12)}</figcaption></figure>",
            lambda: f"<table>{self.repeated(lambda: f'<tr><td>{self.words(1, 3)}<td>{self.words(1, 6)}')}</table>",
        )
        if self.maybe(0.08):
            # Simulate verse and dialogue: a long run of short lines doesn't make an article boilerplate.
            max_words = self.chance.choice([1, 3, 8])
            return [
                factories[0](),
                *(
                    f"<p>{self.words(1, max_words)}</p>"
                    for _ in range(self.chance.randint(5, 80))
                ),
            ]
        count = self.chance.choice([0, 0, 1, 2, 2, 4, 4, 8, 20])
        return [
            factory()
            for factory in (
                factories[0],
                *self.chance.choices(factories, [20, 3, 2, 2, 1, 1], k=count),
            )
        ]

    def masthead(self) -> str:
        tag = self.chance.choice(["h1", "div", "p"])
        site_name = self.link() if self.maybe(0.6) else self.words(1, 3)
        return self.box(
            "header",
            "header",
            f"<{tag}>{site_name}</{tag}>"
            + self.some(0.4, self.blurb, self.menu, self.form),
        )

    def menu(self) -> str:
        return self.box("nav", "menu", self.links())

    def notice(self) -> str:
        return self.box(
            "div",
            "notice",
            self.blurb() + self.some(0.5, self.link, lambda: "<button>xx</button>"),
        )

    def advert(self) -> str:
        if self.named and self.maybe(0.3):
            tag = self.chance.choice(["p", "p", "span", "figure"])
            return f'<{tag} class="{self.name("ad")}">{self.sentences(40)}</{tag}>'
        inner_html = self.link() if self.maybe(0.3) else self.blurb()
        return self.box(self.chance.choice(["div", "div", "aside"]), "ad", inner_html)

    def sidebar(self) -> str:
        return self.box(
            "aside", "sidebar", self.some(0.7, self.heading, self.blurb, self.links)
        )

    def related(self) -> str:
        teasers = self.repeated(
            lambda: f"<div><h3>{self.link()}</h3>{self.blurb()}</div>"
        )
        return self.box(
            "div",
            "related",
            self.some(0.5, self.heading)
            + (self.links() if self.maybe(0.7) else teasers),
        )

    def form(self) -> str:
        return f"<form>{self.some(0.5, self.blurb)}<label>{self.words(1, 4)}</label><input><button>xxxx</button></form>"

    def comments(self) -> str:
        tag = self.chance.choice(["div", "div", "li", "article", "p"])
        has_author = self.maybe(0.6)

        def build_comment() -> str:
            if tag == "p":
                return f"<p>{self.sentences(60)}</p>"
            return self.box(
                tag,
                "comment",
                f"<b>{self.link()}</b>" * has_author + f"<p>{self.sentences(60)}</p>",
            )

        return self.box(
            "section",
            "comments",
            self.some(0.6, self.heading) + self.repeated(build_comment),
        )

    def footer(self) -> str:
        return self.box("footer", "footer", self.blurb() + self.some(0.4, self.links))

    def hidden(self) -> str:
        return self.chance.choice(["<div hidden>{}</div>", "<p hidden>{}</p>"]).format(
            self.sentences(40)
        )

    def inserted(self, factory: HtmlFactory) -> str:
        """Build boilerplate nested in the article. Unless it is mostly links, only its name sets it apart from content."""
        was_named, self.named = self.named, self.named or factory != self.related
        html, self.named = factory(), was_named
        return html.replace(">", f"{_EXCEPTION}>", 1)

    def box(self, tag: str, component: str, inner_html: str) -> str:
        tag = tag if self.semantic or tag == "li" else "div"
        omit_attribute = (
            tag in ("nav", "aside", "footer", "article")
            and component != "comment"
            and self.maybe(0.6)
        )
        attribute = f' {"id" if self.maybe(0.2) else "class"}="{self.name(component)}"'
        return f"<{tag}{attribute if self.named and not omit_attribute else ''}>{inner_html}</{tag}>"

    def name(self, component: str) -> str:
        return self.chance.choice(_CLASS_NAMES.get(component, component).split())

    def wrapped(self, inner_html: str, component: str) -> str:
        for _ in range(self.chance.choice([0, 0, 1, 1, 2])):
            inner_html = self.box(
                "main" if component == "main" and self.maybe(0.5) else "div",
                component,
                inner_html,
            )
        if f"{_CONTENT}><h1" in inner_html and self.maybe(0.1):
            layout_class = self.chance.choice(_LAYOUT_CLASS_TEMPLATES).format(
                self.name(self.chance.choice(["menu", "sidebar", "ad"]))
            )
            inner_html = f'<div class="{layout_class}">{inner_html}</div>'
        return inner_html

    def heading(self) -> str:
        return f"<h3>{self.words(1, 4)}</h3>"

    def blurb(self) -> str:
        return self.chance.choice(["{}", "<p>{}</p>"]).format(
            self.sentences(self.chance.choice([10, 25, 60]))
        )

    def links(self) -> str:
        if self.maybe(0.6):
            return f"<ul>{self.repeated(lambda: f'<li>{self.link()}</li>')}</ul>"
        return self.repeated(lambda: self.link() + self.chance.choice([" ", " | "]))

    def link(self) -> str:
        return f'<a href="/">{self.words(1, self.chance.choice([1, 3, 8]))}</a>'

    def sentences(self, max_words: int | None = None) -> str:
        text = self.words(1, max_words or self.longest)
        return f"{text} {self.link()} {self.words(1, 10)}" if self.maybe(0.15) else text

    def words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            "x" * self.chance.randint(2, 8)
            for _ in range(self.chance.randint(min_words, max_words))
        )

    def repeated(self, factory: HtmlFactory) -> str:
        return "".join(factory() for _ in range(self.chance.randint(1, 5)))

    def some(self, probability: float, *factories: HtmlFactory) -> str:
        return "".join(factory() for factory in factories if self.maybe(probability))

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
