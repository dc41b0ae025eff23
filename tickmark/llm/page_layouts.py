"""Synthetic labelled pages in common web layouts, for training content extraction weights.

Each page is randomly assembled from an article and the typical boilerplate around and inside it, so
its labels are known by construction. Sections are identified by semantic HTML5 elements, by names
(class, id or role), or not at all. Some names are deliberately misleading: wrappers, sections and
code blocks use keywords that normally indicate boilerplate. The text is randomly generated.
"""

import random
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tickmark.llm.arrays import SPANS_TYPE
from tickmark.llm.tasks import map_partitions

STYLES = ("elements", "names", "nothing")

# Boilerplate kind -> (HTML5 element, common names, typical leading words).
_BOILERPLATE = {
    "header": ("header", "header masthead banner branding topbar", "Welcome"),
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination",
        "Home Menu",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies consent alert popup modal dialog",
        "Cookies We",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement promo sponsor sponsored",
        "Advertisement",
    ),
    "sidebar": (
        "aside",
        "sidebar widget rail complementary secondary",
        "About Archives",
    ),
    "related": ("aside", "related recommended popular trending", "Related More Read"),
    "share": ("footer", "share sharing social tags", "Share Follow Tags"),
    "form": (
        "form",
        "newsletter subscribe signup search login",
        "Subscribe Sign Search",
    ),
    "comments": (
        "section",
        "comments comment responses replies discussion",
        "Comments Responses",
    ),
    "footer": ("footer", "footer colophon copyright legal contentinfo", "© Copyright"),
}
_BOILERPLATE_NAMES = " ".join(names for _, names, _ in _BOILERPLATE.values()).split()
_INLINE_BOILERPLATE = (
    "advert advert advert footer form menu notice related share sidebar".split()
)
# Names for articles, wrappers, article parts, syntax-highlighted code and generic containers.
_ARTICLE_NAMES = (
    "article blog body content entry main news post primary story text".split()
)
_WRAPPER_NAMES = "col container grid inner layout page row site wrap wrapper".split()
_PART_NAMES = (
    "caption chapter example highlight intro lead note paragraph quote section".split()
)
_CODE_NAMES = "comment function keyword meta number string title".split()
_GENERIC_NAMES = (
    "area bar block box buttons container item links list section slot wrap".split()
)

_OPEN, _CLOSE = "\x02", "\x03"


def generate_labelled_pages(
    spark: SparkSession, count: int = 2000, styles: tuple = STYLES
) -> DataFrame:
    """Generate `count` deterministic pages, each with its `html` and `content` spans."""

    def generate_partition(seeds: Iterator[tuple[int]]) -> Iterator[tuple]:
        return (
            generate_labelled_page(seed, styles[seed % len(styles)])
            for (seed,) in seeds
        )

    return map_partitions(
        spark.range(count), generate_partition, f"html string, content {SPANS_TYPE}"
    )


def generate_labelled_page(seed: int, style: str) -> tuple[str, list[tuple[int, int]]]:
    """Generate one page and return its HTML and the spans of its article text."""
    marked_html = _PageGenerator(seed, style).page()
    markers = re.finditer(f"[{_OPEN}{_CLOSE}]", marked_html)
    offsets = [
        marker.start() - n_preceding for n_preceding, marker in enumerate(markers)
    ]
    return marked_html.replace(_OPEN, "").replace(_CLOSE, ""), list(
        zip(offsets[::2], offsets[1::2])
    )


class _PageGenerator(random.Random):
    """Generates one random page, with article text delimited by `_OPEN` and `_CLOSE` markers."""

    def __init__(self, seed: int, style: str):
        super().__init__(seed)
        self.style = style
        self.longest = self.choice([3, 8, 25, 80, 200])
        self.busyness = self.choice([0.1, 0.5, 0.8])

    def page(self) -> str:
        headline = self.tag("h1", self.content(8))
        placement = self.choice(
            ["inside"] * 4 + ["above", "site", "nowhere", "nowhere"]
        )
        main_html = headline * (placement == "above") + self.article(
            headline * (placement == "inside")
        )
        if self.maybe(0.05) and self.style == "elements":
            return self.furniture("menu") + self.some("footer")
        main_html = self.wrapped(
            self.some("advert") + main_html + self.some("share related comments")
        )
        if self.style == "elements" and self.maybe(0.3):
            main_html = f"<main>{main_html}</main>"
        columns = self.sample([main_html, self.some("sidebar advert form")], 2)
        header = (
            self.furniture("header", True)
            if placement == "site"
            else self.some("header")
        )
        header += self.some("menu notice advert")
        footer = self.some("footer notice")
        body = self.wrapped(header + self.wrapped("".join(columns)) + footer)
        if self.maybe(0.1):
            rows = (
                header or self.text(4),
                "<td>".join(columns),
                footer or f"© {self.text(6)}",
            )
            body = f"<table><tr><td>{'<tr><td>'.join(rows)}</table>"
        body = (
            f"<form>{'<input>' * self.maybe(0.5)}{body}</form>"
            if self.maybe(0.06)
            else body
        )
        return f"<html><body>{body}</body></html>" if self.maybe(0.8) else body

    def article(self, headline: str) -> str:
        if self.maybe(0.2):
            element = "header" if self.style == "elements" else "div"
            title = headline or self.tag("h2", self.content(8))
            headline = self.tag(element, title, f"{self.choice(_ARTICLE_NAMES)}-header")
        body = self.blocks(self.randint(1, 8), nests=True)
        if self.maybe(0.4):
            template = self.tag(
                "div", "{}", "-".join(self.sample(_ARTICLE_NAMES, self.randint(1, 2)))
            )
            if self.style != "nothing" and self.maybe(0.3):
                outer, inner = self.sample(_WRAPPER_NAMES, 2)
                template = self.tag("div", self.tag("div", "{}", inner), outer)
            body = template.format(body)
            while self.style != "nothing" and self.maybe(0.4):
                body += self.some("advert") + template.format(
                    self.blocks(self.randint(1, 4))
                )
        if self.style != "nothing" and self.maybe(0.4):
            body += self.some("share related form comments")
        names = "-".join(self.sample(_ARTICLE_NAMES, self.randint(1, 2)))
        element = self.choice(
            ["article", "article", "main"] if self.style == "elements" else ["div"]
        )
        element = "article" if self.style == "names" and self.maybe(0.3) else element
        html = self.tag(
            element, headline + body, f"{names} {self.incidental()}" * self.maybe(0.6)
        )
        return (
            html
            if self.maybe(0.85 if self.style != "nothing" else 0.95)
            else headline + body
        )

    def blocks(self, count: int, nests: bool = False) -> str:
        blocks = [self.paragraph(), *(self.block(nests) for _ in range(count - 1))]
        while self.style != "nothing" and self.maybe(self.busyness * 0.8):
            kind = self.choice(_INLINE_BOILERPLATE)
            blocks.append(self.furniture(kind))
        return "".join(self.sample(blocks, len(blocks)))

    def block(self, nests: bool) -> str:
        topic = [self.word(), self.choice(_BOILERPLATE_NAMES)][
            :: self.choice([-1, -1, -1, 2])
        ]
        id_attr = f' id="{"-".join(topic)}"' * self.maybe(0.6)
        level = self.choice("234")
        heading = f"{_OPEN}{' '.join(topic)}{_CLOSE}"
        heading = heading if self.maybe(0.6) else self.content(6)
        match self.randrange(14):
            case 0:
                return f"<h{level}{id_attr}>{heading}</h{level}>{self.paragraph()}"
            case 1 | 2 if nests:
                element = self.choice(["section", "section", "div"])
                inner = f"<h2>{heading}</h2>" * self.maybe(0.7) + self.blocks(
                    self.randint(1, 3)
                )
                return f"<{element}{id_attr}>{inner}</{element}>"
            case 3:
                return self.tag(
                    self.choice(["ul", "ol"]), self.several("<li>{}", self.phrases, 12)
                )
            case 4:
                cells = self.several("<td>{}", self.content, 5)
                return f"<table>{f'<tr>{cells}</tr>' * self.randint(1, 3)}</table>"
            case 5:
                prefix = self.choice(["", "hljs-", "token ", "code-"])
                names = (prefix + name for name in self.sample(_CODE_NAMES, 3))
                spans = "".join(
                    self.tag("span", self.content(5), name) for name in names
                )
                return self.choice(
                    ["<pre><code>{}</code></pre>", "<pre>{}</pre>"]
                ).format(spans)
            case 6:
                container = self.choice(
                    ["figure><img><figcaption", "dl><dd", "blockquote", "details"]
                )
                return (
                    f"<{container}>{self.phrases(20)}</{container.partition('>')[0]}>"
                )
            case 7:
                inner = (
                    self.paragraph() if self.maybe(0.5) else self.phrases(self.longest)
                )
                return self.tag(
                    "div", inner, self.choice([*_PART_NAMES, self.word(), "", "", ""])
                )
            case 8 if self.maybe(0.3):
                return f"{self.phrases(self.longest)}<br>"
        return self.paragraph()

    def paragraph(self) -> str:
        name = self.choice([*_PART_NAMES, self.word(), self.word()]) * self.maybe(0.1)
        return self.tag("p", self.phrases(self.longest), name)

    def phrases(self, max_words: int) -> str:
        inline = ""
        if self.maybe(0.2):
            name = self.choice([*_PART_NAMES, self.word()]) * self.maybe(0.3)
            inline = self.tag(
                self.choice("a a b code em i span".split()), self.content(4), name
            )
        elif self.style != "nothing" and self.maybe(0.03):
            inline = self.tag(
                self.choice(["a", "span"]), self.text(4), self.name_of("advert")
            )
        return (
            inline if inline and self.maybe(0.1) else inline + self.content(max_words)
        )

    def some(self, kinds: str) -> str:
        return "".join(
            self.furniture(kind) for kind in kinds.split() if self.maybe(self.busyness)
        )

    def furniture(self, kind: str, has_headline: bool = False) -> str:
        element, _, prefixes = _BOILERPLATE[kind]
        prefix = f"{self.choice(prefixes.split())} " * self.maybe(0.5)
        title = self.tag(
            self.choice(["h2", "h3"]), prefix or self.text(3)
        ) * self.maybe(0.5)
        blurb = self.choice(["{}", "<p>{}</p>"]).format(prefix + self.text(25))
        match kind:
            case "header":
                tag_name = (
                    "h1"
                    if has_headline or self.maybe(0.2)
                    else self.choice(["a", "div"])
                )
                inner = self.tag(tag_name, self.text(4)) + self.some("menu")
            case _ if self.style != "nothing" and self.maybe(0.25):
                inner = blurb
            case "menu" | "share":
                inner = prefix + self.links(2)
            case "related":
                inner = title + self.links(9)
            case "form":
                fields = self.choice(["<label>{}</label><input>", "{}<input>"]).format(
                    self.text(3)
                )
                inner = title + blurb * self.maybe(0.5) + fields
            case "comments":
                inner = title + self.comments()
            case "advert" if self.maybe(0.4):
                inner = f"<a>{'<img>' * self.maybe(0.5)}{self.text(8)}</a>"
            case "advert" | "notice":
                inner = blurb
            case "sidebar" | "footer" if self.style != "nothing" and self.maybe(0.3):
                inner = "".join(
                    self.several("<p>{}</p>", self.text, 40) for _ in range(2)
                )
            case _:
                inner = (
                    title * (kind == "sidebar")
                    + blurb
                    + self.links(4) * self.maybe(0.5)
                )
        if self.style == "elements" and self.maybe(
            0.5 if kind in ("advert", "notice") else 0.85
        ):
            is_named = self.maybe(0.9 if kind == "comments" else 0.4)
            return self.tag(element, inner, self.name_of(kind) * is_named)
        tag_name = (
            "p"
            if "<" not in inner and self.style != "nothing" and self.maybe(0.25)
            else "div"
        )
        return self.tag(
            "form" if kind == "form" else tag_name, inner, self.name_of(kind)
        )

    def comments(self) -> str:
        element = self.choice(["article", "div", "div", "li"])
        template = self.tag(
            element, "{}", self.choice(["comment", "reply", "response", ""]), "class"
        )
        byline = self.choice(
            ["<b>{}</b>", "<a>{}</a>", "<div>{}<time>now</time></div>", ""]
        )
        template, byline = (
            ("{}", "")
            if self.style != "nothing" and self.maybe(0.2)
            else (template, byline)
        )

        def generate_comment(max_words: int) -> str:
            return f"{byline.format(self.text(2))}<p>{self.text(max_words)}</p>"

        return self.several(template, generate_comment, self.choice([10, 60]))

    def links(self, max_words: int) -> str:
        if self.maybe(0.4):
            return self.several("<a>{}</a> ", self.text, max_words)
        return f"<ul>{self.several('<li><a>{}</a>', self.text, max_words)}</ul>"

    def wrapped(self, inner: str) -> str:
        while self.maybe(0.3):
            name = self.incidental() or "-".join(
                self.sample(_WRAPPER_NAMES + _ARTICLE_NAMES, 2)
            )
            inner = self.tag("div", inner, name * self.maybe(0.8))
        return inner

    def incidental(self) -> str:
        """Return a modifier name such as `has-sidebar`, or an empty string half of the time."""
        templates = [
            "has-{}",
            "with-{}",
            "no-{}",
            "tag-{}",
            "{}-open",
            "{}-right",
            "{1}-{0}-{2}",
        ]
        words = map(self.choice, (_BOILERPLATE_NAMES, _ARTICLE_NAMES, _WRAPPER_NAMES))
        return self.choice(templates).format(*words) * self.maybe(0.5)

    def name_of(self, kind: str) -> str:
        templates = [
            "{0}",
            "{0}",
            "{0}",
            "{0}-{1}",
            "{0}-{1}",
            "{2}-{0}",
            "{3}-{0}",
            "{0} {3}",
        ]
        templates += ["{0}-{3}"] * 3 * (kind == "advert")
        words = map(
            self.choice, (_BOILERPLATE[kind][1].split(), _GENERIC_NAMES, _WRAPPER_NAMES)
        )
        return self.choice(templates).format(*words, self.word())

    def tag(self, element: str, inner: str, name: str = "", attribute: str = "") -> str:
        name = (
            self.word() * self.maybe(0.7) if name and self.style == "nothing" else name
        )
        attribute = attribute or self.choice(["class"] * 6 + ["id"] * 3 + ["role"])
        return f'<{element}{f" {attribute}='{name}'" * bool(name)}>{inner}</{element}>'

    def several(self, template: str, generate_item, max_words: int) -> str:
        return "".join(
            template.format(generate_item(max_words)) for _ in range(self.randint(1, 6))
        )

    def content(self, max_words: int) -> str:
        return f"{_OPEN}{self.text(max_words)}{_CLOSE}"

    def text(self, max_words: int) -> str:
        """Generate filler text. Only its leading words and its length are used downstream."""
        count = self.randint(1, max_words)
        words = [self.word() for _ in range(min(count, 4))] + ["and"] * (count - 4)
        return " ".join(words) + "." * self.maybe(0.8 if max_words > 9 else 0.3)

    def word(self) -> str:
        return "".join(self.choices("abcdefghijklmnopqrstuvwxyz", k=7))

    def maybe(self, probability: float) -> bool:
        return self.random() < probability
