"""Handwritten HTML pages that mimic common site builders, mapped to their expected article text."""

A = "Work on the harbour wall began in March, when the tides were at their lowest for a decade."
B = "The engineers found older stone beneath it, laid without mortar and still perfectly sound."
C = "They now expect to finish before the autumn storms, a month earlier than was planned."
TITLE = "Harbour wall ahead of time"
PARAGRAPHS_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
H1 = f"<h1>{TITLE}</h1>"
LINKS_HTML = "<ul><li><a href=/>Home</a></li><li><a href=/a>Local news</a></li><li><a>Sport</a></ul>"
COMMENT_HTML = "<p>My grandfather worked on that wall, and he always said it would outlast us all.</p>"


def lines(*blocks: str) -> str:
    """Join text blocks with newlines."""
    return "\n".join(blocks)


FULL_TEXT = lines(TITLE, A, B, C)

HANDWRITTEN_PAGES = {
    f"""<body class="single single-post has-sidebar"><a class="skip-link" href=#c>Skip to it</a>
    <div id="page" class="site"><header id="masthead"><p class="site-title">The Quay</p>{LINKS_HTML}
    </header><div id="content"><main><article id="post-9" class="post-9 post category-social">
    <header class="entry-header">{H1}</header><div class="entry-content">{PARAGRAPHS_HTML}
    <div class="sharedaddy"><h3>Share this:</h3>{LINKS_HTML}</div></div>
    <footer class="entry-footer">Posted in <a>News</a></footer></article>
    <div id="comments"><h2>9 thoughts</h2><ol>{f"<li><article>{COMMENT_HTML}</article>" * 9}</ol></div>
    </main><aside id="secondary">{LINKS_HTML}</aside></div><footer>Proudly made</footer></div>""": FULL_TEXT,
    f"""<table><tr><td colspan=2><b>The Quay</b></td></tr><tr><td width=120>{LINKS_HTML}</td>
    <td>{H1}{PARAGRAPHS_HTML}</td></tr><tr><td colspan=2>&copy; 1999 The Quay</td></tr></table>""": FULL_TEXT,
    f"<body><div>{LINKS_HTML}</div>{H1}{PARAGRAPHS_HTML}<div class=footer>Contact us.</div></body>": FULL_TEXT,
    f"<div class=menu>{LINKS_HTML}</div><div class=text>{A}<br><br>{B}<br>{C}</div>": lines(
        A, B, C
    ),
    f"<nav>{LINKS_HTML}</nav><article>{H1}<div>{A}</div><div>{B}</div><div>{C}</div></article>": FULL_TEXT,
    f"""<main>{H1}<div class=row><div class=col><p>{A}</p></div></div><div class="row ad">Buy
    rope</div><div class=row><div class=col><p>{B}</p><p>{C}</p></div></div></main>""": FULL_TEXT,
    f"""<article><header>{H1}</header><section><h2>Start</h2><p>{A}</p></section><section>
    <h2>Finds</h2><p>{B}</p></section><section><h2>Next</h2><p>{C}</p></section>""": lines(
        TITLE, "Start", A, "Finds", B, "Next", C
    ),
    f"""<article>{H1}<p>{A}</p></article><section id=comments>{COMMENT_HTML * 20}</section>""": lines(
        TITLE, A
    ),
    f"""<div class="story">{H1}<p>{A}</p></div><div class="sidebar">{COMMENT_HTML * 12}</div>""": lines(
        TITLE, A
    ),
    f"""<div id="cookie-law-info-bar">This site uses cookies. <a>Accept</a></div><article>{H1}
    {PARAGRAPHS_HTML}</article><section><h2>You may also like</h2>
    {"<article><h3><a>Ferry times change</a></h3></article>" * 3}</section>""": FULL_TEXT,
    f"""<article>{H1}<p>{A}</p><h2>Comments</h2><p>{B}</p><h2 id=menu>Menu</h2><p>{C}</p>""": lines(
        TITLE, A, "Comments", B, "Menu", C
    ),
    f"""<article>{H1}<ul class="ingredients"><li>2 eggs<li>Flour</ul><ol class="steps"><li>Mix.
    <li>Bake.</ol></article><footer>{LINKS_HTML}</footer>""": lines(
        TITLE, "2 eggs", "Flour", "Mix.", "Bake."
    ),
    f"""<div role=banner>The Quay</div><div role=navigation>{LINKS_HTML}</div><div role=main>{H1}{PARAGRAPHS_HTML}
    </div><div role=complementary>{COMMENT_HTML}</div><div role=contentinfo>Imprint</div>""": FULL_TEXT,
    f"""<form id=aspnetForm><div id=header><input name=q>Search</div><div id=mainContent>{H1}{PARAGRAPHS_HTML}
    </div><div id=pageFooter>Terms of use.</div></form>""": FULL_TEXT,
    f"""<article>{H1}<p>{A}</p><figure><img src=w><figcaption>The wall</figcaption></figure>
    <div class="newsletter-signup"><h3>Stay informed</h3><form><input></form></div>
    <blockquote>{B}</blockquote><p class="sponsored">Paid for by Rope Ltd.</p><p>{C}</p>""": lines(
        TITLE, A, "The wall", B, C
    ),
    f"""<nav>{LINKS_HTML}</nav><article><h1>港の壁</h1><p>工事は三月に始まった。</p><p>秋には終わる。</p>
    </article><footer>All about the paper, its owners and its staff</footer>""": lines(
        "港の壁", "工事は三月に始まった。", "秋には終わる。"
    ),
    f"""<article>{H1}<p>{A}<sup><a href=#n>1</a></sup></p><p><a href=x>{B}</a></p><table><tr>
    <th>Year<th>Cost<tr><td>2020<td>5</table></article>""": lines(
        TITLE, f"{A}1", B, "Year", "Cost", "2020", "5"
    ),
    f"""<div class="layout layout--sidebar-left"><div class="layout__sidebar">{LINKS_HTML}</div>
    <div class="layout__main">{H1}{PARAGRAPHS_HTML}</div></div>""": FULL_TEXT,
    f"""<main><div class="breadcrumbs"><a>Home</a> / <a>News</a></div>{H1}<div class="alert">You
    have two articles left.</div>{PARAGRAPHS_HTML}<div class="tags"><a>harbour</a></div></main>""": FULL_TEXT,
    f"""<header>The Quay</header><div class=main><p>{A}</p><p>{B}</p></div>
    <div class=advert>Rope for sale</div><div class=main><p>{C}</p></div>""": lines(
        A, B, C
    ),
}
