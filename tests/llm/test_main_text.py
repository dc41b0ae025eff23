"""Tests for article extraction on synthetic pages, with and without semantic markup."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import preserves_clashing_columns, prose, with_clashing_columns
from tests.llm.written_pages import HANDWRITTEN_PAGES
from tickmark.llm.arrays import SPANS_TYPE
from tickmark.llm.html_tokens import TEXT_NODE, Page
from tickmark.llm.main_text import (
    ContentModel,
    find_best_region,
    extract_main_text,
    fit_content_model,
    score_tokens,
)
from tickmark.llm.page_layouts import generate_labelled_pages
from tickmark.llm.queries import page_articles
from tickmark.llm.tables import read_table

BOILERPLATE_HTML = """<html><head><title>Tab</title><style>p {}</style></head><body class="has-sidebar">
<header><h1>Site</h1><nav><ul><li><a href="/a?b>c">Home<li><a href=/>News</a></ul></nav></header>
<div id="cookieNotice"><p>We use cookies on this site.</div>
<%s><h1>The  <i>head</i>line</h1>
<p>First &amp; fore&#x6D;ost,&nbsp;a <a href="x">link</a>:
   1 < 2<script>write("</p><p>no")</script><!-- <p>no</p> -->
<div class="ad-slot"><a href="y"><img src=z>Buy now</a></div>
<p>Then some more words<br>on two lines.<ul><li>One item<li>Another item</ul>
<form><label>Mail</label><input><button>Send</button></form>
<P>End.</P>
<section class="comments"><article><p>What a long and very wordy reader comment this is.</article>
</section></%s>
<aside><p>Read these other stories as well.</aside><footer>&copy; Us</footer>"""

EXPECTED_ARTICLE_TEXT = """The headline
First & foremost, a link: 1 < 2
Then some more words
on two lines.
One item
Another item
End."""

STORY_PARAGRAPHS = [
    "The river rose for three days, and on the fourth the old bridge gave way.",
    "Nobody was hurt, though the mill lost a week of grain to the water.",
    "The council will meet on Monday to decide how the crossing is rebuilt.",
]
ONE, TWO, THREE = (f"<p>{paragraph}</p>" for paragraph in STORY_PARAGRAPHS)
NAV_HTML = '<nav><a href="/">Home</a> <a href="/news">News</a></nav>'
COMMENTS_HTML = (
    "<div><b>Ann</b><p>I crossed it only last week, and it seemed sound to me.</p></div>"
    * 2
)

# Pages with misleading class or id names, mapped to their expected article lines.
MISLEADING_PAGES = {
    f"""<header><h1>The Gazette</h1>{NAV_HTML}</header><div class="content-sidebar-wrap">
    <article>{ONE}{TWO}{THREE}</article><aside>Read on</aside></div>""": STORY_PARAGRAPHS,
    f"""<header><h1>The Gazette</h1></header><div class="content-sidebar-wrap">
    {ONE}{TWO}{THREE}</div><footer>Contact us</footer>""": STORY_PARAGRAPHS,
    f'{NAV_HTML}<h1>Flood</h1><article class="post comments-open">{ONE}{TWO}{THREE}</article>': [
        "Flood",
        *STORY_PARAGRAPHS,
    ],
    f'<article><h1>Flood</h1>{ONE}<section id="social-history">{TWO}</section>{THREE}</article>': [
        "Flood",
        *STORY_PARAGRAPHS,
    ],
    f"""{NAV_HTML}<article>{ONE}{TWO}<section id="social-history"><h2>Social history</h2>{THREE}
    </section></article>""": [
        *STORY_PARAGRAPHS[:2],
        "Social history",
        STORY_PARAGRAPHS[2],
    ],
    f'<article>{ONE}<h2 id="related-work">Related work</h2>{TWO}{THREE}</article>': [
        STORY_PARAGRAPHS[0],
        "Related work",
        *STORY_PARAGRAPHS[1:],
    ],
    f"""<article>{ONE}<pre><code>x = 1 <span class="hljs-comment"># the level</span></code></pre>
    {TWO}</article>""": [
        STORY_PARAGRAPHS[0],
        "x = 1 # the level",
        STORY_PARAGRAPHS[1],
    ],
    f'<article><h1>Flood</h1>{ONE}{TWO}<section id="responses">{COMMENTS_HTML}</section></article>': [
        "Flood",
        *STORY_PARAGRAPHS[:2],
    ],
    f'<article>{ONE}{TWO}<section id="responses"><h2>Responses</h2>{THREE}</section>': STORY_PARAGRAPHS[
        :2
    ],
}


@pytest.fixture(scope="module")
def weights(spark) -> ContentModel:
    return fit_content_model(generate_labelled_pages(spark))


def pages(spark, sources: list[str | None]):
    return spark.createDataFrame(
        [(source,) for source in sources], "html string"
    ).coalesce(2)


def collect_main_text(df, weights: ContentModel) -> list[str]:
    return [row.text for row in extract_main_text(df, weights).collect()]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_best_region_is_maximum_sum_subarray(scores):
    bounds = range(len(scores) + 1)
    assert sum(scores[find_best_region(scores)]) == max(
        sum(scores[a:b]) for a in bounds for b in bounds
    )


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
def test_removes_boilerplate_around_and_inside_article(spark, weights, wrapper):
    assert collect_main_text(
        pages(spark, [BOILERPLATE_HTML % (wrapper, wrapper)]), weights
    ) == [EXPECTED_ARTICLE_TEXT]


def test_words_score_positive_and_tags_negative(weights):
    scores, _ = score_tokens(Page(BOILERPLATE_HTML % ("div", "div")), weights)
    assert all(
        (score > 0) == bool(element.text.split()) for element, score in scores.items()
    )
    assert all(
        (score < 0) == (element.name != TEXT_NODE) for element, score in scores.items()
    )


def test_element_content_outweighs_misleading_class_and_id_names(spark, weights):
    assert collect_main_text(pages(spark, MISLEADING_PAGES), weights) == list(
        map("\n".join, MISLEADING_PAGES.values())
    )


def test_extracts_articles_from_common_site_builder_layouts(spark, weights):
    assert collect_main_text(pages(spark, HANDWRITTEN_PAGES), weights) == list(
        HANDWRITTEN_PAGES.values()
    )


def test_boilerplate_boundaries_follow_browser_parsing_rules(spark, weights):
    cases = {
        '<p class="notice">We use<br>cookies</p>': [],
        '<p>kept <span class="ad">buy<br>now</span> too</p>': ["kept too"],
        "<p>kept <button><div>press</div></button> too</p>": ["kept too"],
        "<p>kept <svg><foreignObject><div>chart</div></foreignObject></svg> too</p>": [
            "kept too"
        ],
        '<p>kept <svg width="5"/> too <svg hidden/> here</p>': ["kept too here"],
        "<p><a class=ad href=http://shop.example/>buy now</a></p>": [],
        '<div style="DISPLAY:\tnone">secret</div><p style="visibility: hidden">too</p>': [],
        "<video src=clip>This browser plays no video</video>": [],
        "<datalist><option>choice</datalist>": [],
        "<template><template>inner</template><p>outer</template>": [],
        "<script>run()</script ignored><p>kept</p>": ["kept"],
    }
    template = "<article><h1>Title</h1><p>It starts.</p>%s<p>It ends.</p></article>"
    df = pages(spark, [template % markup for markup in cases])
    expected = [
        "\n".join(["Title", "It starts.", *lines, "It ends."])
        for lines in cases.values()
    ]
    assert collect_main_text(df, weights) == expected


def test_training_on_custom_labels_learns_new_layout(spark, weights):
    def build_page(seed: int) -> tuple[str, list, str]:
        cells = [
            prose(seed * 9 + n, random.Random(seed + n).randint(5, 30))
            for n in range(4)
        ]
        prefix = f"<p>{prose(-seed, 25)}</p><table><tr>"
        content = "".join(f"<td>{cell}</td>" for cell in cells)
        source = f"{prefix}{content}</tr></table><p>{prose(seed + 500, 25)}</p>"
        return source, [(len(prefix), len(prefix + content))], "\n".join(cells)

    schema = f"html string, content {SPANS_TYPE}, wanted string"
    edge_case_rows = [("<p>x", None, ""), (None, [None, (0, 9)], "")]
    train_df = spark.createDataFrame(
        [*map(build_page, range(40)), *edge_case_rows], schema
    )
    held_out_df = spark.createDataFrame(list(map(build_page, range(40, 70))), schema)
    expected = [row.wanted for row in held_out_df.collect()]
    assert collect_main_text(held_out_df, fit_content_model(train_df)) == expected
    assert not set(collect_main_text(held_out_df, ContentModel())) & set(expected)
    assert collect_main_text(held_out_df, weights) != expected


def generate_site_page(seed: int, style: str) -> tuple[str, str]:
    """Return the HTML and expected article text of a synthetic page.

    `style` sets what identifies the page's sections: `elements`, `classes` or `nothing`.
    """
    rng = random.Random(seed)

    def random_text(min_words: int, max_words: int) -> str:
        return prose(rng.getrandbits(32), rng.randint(min_words, max_words))

    def render_section(element: str, css_class: str, content: str) -> str:
        tag = element if style == "elements" else "div"
        css_class = f"c{rng.randrange(99)}" if style == "nothing" else css_class
        return f'<{tag} class="{css_class}">{content}</{tag}>'

    def render_links() -> str:
        return (
            "<ul>"
            + "".join(f"<li><a href=#>{random_text(1, 5)}</a>" for _ in range(5))
            + "</ul>"
        )

    blocks = [
        random_text(3, 9),
        *(random_text(1, 80) for _ in range(rng.randint(2, 9))),
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    comments = (
        f"<div><b>{random_text(1, 2)}</b><p>{random_text(5, 60)}</p></div>"
        for _ in range(seed % 6)
    )
    sections = [
        render_section(
            "header",
            "site-header",
            random_text(2, 3) + render_section("nav", "menu", render_links()),
        ),
        render_section("div", "cookie-notice", f"<p>{random_text(10, 30)}</p>"),
        render_section("article", "story", article),
        render_section("section", "comments", "".join(comments)),
        render_section(
            "aside", "sidebar", f"<p>{random_text(5, 30)}</p>{render_links()}"
        ),
        render_section("footer", "footer", random_text(5, 20)),
    ]
    return f"<html><body>{''.join(sections)}</body></html>", "\n".join(blocks)


def test_only_trained_model_is_accurate_on_held_out_pages_of_every_style(
    spark, weights
):
    for style in ("elements", "classes", "nothing"):
        sources, expected = zip(
            *(generate_site_page(seed, style) for seed in range(100, 300))
        )
        trained_texts = collect_main_text(pages(spark, sources), weights)
        assert sum(map(str.__eq__, trained_texts, expected)) >= 0.95 * len(expected)
        untrained_texts = collect_main_text(pages(spark, sources), ContentModel())
        assert sum(map(str.__eq__, untrained_texts, expected)) <= 0.2 * len(expected)


def test_handles_malformed_and_edge_case_pages(spark, weights):
    long_text = prose(1, 200_000)
    cases = [
        (None, ""),
        ("", ""),
        *[("just  text", "just text")] * 2,
        ("<nav>only a menu</nav>", ""),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<p>cut off<script>var a", "cut off"),
        ('<p>cut off<a href="', "cut off"),
        ("</div></p>stray</b> ends<!-- never closed", "stray ends"),
        ("<form><h1>Title</h1><p>all in one form</p></form>", "Title\nall in one form"),
        ("<p>one</p>" + "<div></div>" * 99 + "<p>two</p>", "one\ntwo"),
        ("<div>" * 30_000 + f"<p>{long_text}" + "<a " * 30_000, long_text),
    ]
    df = pages(spark, [source for source, _ in cases])
    assert collect_main_text(df, weights) == [text for _, text in cases]


def test_empty_input_and_clashing_columns(spark, weights):
    assert fit_content_model(generate_labelled_pages(spark, 0)) == ContentModel()
    assert collect_main_text(pages(spark, []), weights) == []
    df = with_clashing_columns(pages(spark, ["<main>a</main>"]), "text", "start")
    assert preserves_clashing_columns(extract_main_text(df, weights))


def article_of(source: str) -> str:
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


def test_query_extracts_every_article_exactly(spark, sample_dir):
    sources = dict(
        read_table(spark, sample_dir, "pages").select("page_id", "html").collect()
    )
    actual = {
        row.page_id: row[2:] for row in page_articles(spark, sample_dir).collect()
    }
    assert actual == {
        page_id: (text := article_of(page), len(text))
        for page_id, page in sources.items()
    }


def test_extracts_held_out_pages_without_article_element(spark, sample_dir, weights):
    sources = [row.html for row in read_table(spark, sample_dir, "pages").collect()]
    without_article_tags = [source.replace("article>", "div>") for source in sources]
    assert collect_main_text(pages(spark, without_article_tags), weights) == list(
        map(article_of, sources)
    )
