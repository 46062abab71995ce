"""HTML test pages with one article in many layouts. Pages, comments and ads are all synthetic."""

from __future__ import annotations

import random

from tests.llm.corpora import prose

_rng = random.Random(0)
FIRST, SECOND, NOISE = (prose(_rng, n_words) + "." for n_words in (60, 40, 70))
MAIN_TEXT = f"The title\n\n{FIRST}\n\nShort\n\n{SECOND}"
PARAGRAPHS = f"<p>{FIRST}<p>Short<p>{SECOND}</p>"
ARTICLE = f"<h1>The title</h1>{PARAGRAPHS}"
NAV_LINKS = "<ul>" + '<li><a href="/">Some other page</a>' * 5 + "</ul>"
SHORT_COMMENT = NOISE[:200] + "."
COMMENT_HTML = f"<div class=c><a href=/reader>Reader</a><p>{NOISE}</p></div>"


def make_article_with_insert(insert_html: str) -> str:
    return f"<article><h1>The title</h1><p>{FIRST}</p>{insert_html}<p>Short<p>{SECOND}</article>"


LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1>{NAV_LINKS}</header><main><article>{ARTICLE}</article></main>
        <aside><p>{NOISE}</aside><footer>{NOISE}</footer>""",
    "class names": f"""<div class="cookieBanner"><p>{NOISE}</div><div id=x>{ARTICLE}</div>
        <div class='right-sidebar'><p>{NOISE}<p>{NOISE}</div>""",
    "no names": f"""<div>{NAV_LINKS}</div><div>We use cookies on this site.</div><div>{ARTICLE}</div>
        <div><h3>More</h3>{NAV_LINKS}</div><div>Copyright 2020. All rights reserved.</div>""",
    "table": f"<table><tr><td>{NAV_LINKS}<td>{ARTICLE}<tr><td>Imprint and contact</table>",
    "line breaks": f"{NAV_LINKS}<div><h1>The title</h1>{FIRST}<br><br>Short<br> <br>{SECOND}",
    "flat": f"<body>{NAV_LINKS}<div>We use cookies on this site.</div>{ARTICLE}<div>Imprint</div>",
    "wrapped paragraphs": f"""{NAV_LINKS}<h1>The title</h1><div><div><p>{FIRST}</div><div><p>Short</div>
        <div><p>{SECOND}</div></div><div>Imprint</div>""",
    "comments inside": f"""<article class="post has-comments">{ARTICLE}<article><p>{NOISE}</article>
        <section><h2>Comments (2)</h2><p>{NOISE}<p>{NOISE}</section></article>""",
    "paragraphs as divs": f"""<div>{NAV_LINKS}</div><div><h1>The title</h1><div>{FIRST}</div>
        <div>Short</div><div>{SECOND}</div></div><div>Imprint</div>""",
    "furniture inside": f"""<article><header><h1>The title</h1></header><p>{FIRST}</p>
        <div class="ad-slot"><p>{NOISE}</div><p>Short<form><label>Your mail</label></form>
        <p>{SECOND}</p><ins class=adsbygoogle>Buy now</ins>{NAV_LINKS}<footer>Filed</article>""",
    "long comments": f"""<article>{ARTICLE}</article>
        <section id="comments">{f"<article><p>{NOISE}</article>" * 30}</section>""",
    "unnamed comments": f"""<div>{ARTICLE}</div>
        <div><h3>6 replies</h3>{f"<div><b>Reader</b><p>{NOISE}</div>" * 6}</div>""",
    "wrappers": f"""<body class="has-comments"><form><div class="with-sidebar"><nav>{NAV_LINKS}</nav>
        <div>{ARTICLE}</div></div></form>""",
    "sections": f"""<nav>{NAV_LINKS}</nav><h1>The title</h1><div class=a><p>{FIRST}<p>Short</div>
        <div class=b>{NAV_LINKS}</div><div class=a><p>{SECOND}</div>""",
    "comments under a heading": f"""<article>{ARTICLE}<h2>Comments</h2><div><p>{NOISE}</div>
        <div><p>{NOISE}</div></article>""",
    "comments as paragraphs": f"{NAV_LINKS}<div>{ARTICLE}<h3>3 Comments</h3><p>{NOISE}<p>{NOISE}</div>",
    "comments in German": f"<article>{ARTICLE}<section><h2>Kommentare</h2><p>{NOISE}</article>",
    "comments under a label": f"<article>{ARTICLE}<div aria-label=Comments><p>{NOISE}</article>",
    "comments known by shape": f"<div class=a>{ARTICLE}</div><div class=b>{COMMENT_HTML * 40}</div>",
    "comments in the main part": f"<main><div>{ARTICLE}</div><div>{COMMENT_HTML * 8}</div></main>",
    "comments as a list": f"<div>{ARTICLE}</div><ol>{f'<li>Reader says:<p>{NOISE}' * 20}</ol>",
    "comments as articles": f"""<main><article>{ARTICLE}</article>
        <section>{f"<article><b>Reader</b><p>{NOISE * 3}</article>" * 6}</section></main>""",
    "teasers": f"""<main><article>{ARTICLE}</article>
        {f"<article><h2><a href=/more>Other news</a></h2><p>{SHORT_COMMENT}</article>" * 3}</main>""",
    "a topic as a class": f"""<div class="post category-social">{ARTICLE}</div>
        <div id=comments>{NOISE * 5}</div>""",
    "a body with a sidebar": f"""<h1>The title</h1><div class="text has-sidebar">{PARAGRAPHS}</div>
        <aside>{NOISE}</aside>""",
    "a body without adverts": f"<article><h1>The title</h1><div class=no-ads>{PARAGRAPHS}</div>",
    "headline in a header": f"""<nav>{NAV_LINKS}</nav><div><header><h1>The title</h1></header>
        <div>{PARAGRAPHS}</div></div><footer>{SHORT_COMMENT}</footer>""",
    "headline in a named box": f"""<div><div class=post-header><h1>The title</h1></div>
        <div class=post-body>{PARAGRAPHS}</div></div>""",
    "headline of second rank": f"""<div><h1><a href="/">Site</a></h1>{NAV_LINKS}</div>
        <div><h2>The title</h2><div>{PARAGRAPHS}</div></div><div>Imprint</div>""",
    "site name of first rank": f"""<div><h1>Site</h1>{NAV_LINKS}</div>
        <div><h2>The title</h2>{PARAGRAPHS}</div><div>Imprint</div>""",
    "a sidebar of prose": f"<div>{ARTICLE}</div><div><h3>About</h3><p>{SHORT_COMMENT}</p>{NAV_LINKS}</div>",
    "columns of one class": f"""<div class=col>{ARTICLE}</div>
        <div class=col><h3>About</h3><p>{SHORT_COMMENT}</p>{NAV_LINKS}</div>""",
    "rows of one class": f"""<div class=row>{NAV_LINKS}<p>Welcome to our site.</div>
        <div class=row>{ARTICLE}</div><div class=row><p>© 2020 Site. All rights reserved.</div>""",
    "an advert's label": make_article_with_insert(
        "<div><span>Advertisement</span></div>"
    ),
    "a labelled advert": make_article_with_insert(
        f"<div><small>Sponsored</small><p>{SHORT_COMMENT}</p></div>"
    ),
    "further reading": make_article_with_insert(
        f"<div><h4>Read also</h4>{NAV_LINKS}</div>"
    ),
    "names in one word": make_article_with_insert(
        f"<div class=adbox>{NOISE}</div><p id=cookiebar>{SHORT_COMMENT}"
    ),
    "hidden by class": make_article_with_insert(
        f"<div class=hidden>{NOISE}</div><i class=sr-only>Skip</i>"
    ),
    "a form around it": f"<form>{NAV_LINKS}<div>{ARTICLE}</div></form><footer>{NOISE * 3}</footer>",
    "a menu left open": f"<nav>{NAV_LINKS}<article>{ARTICLE}</article><footer>{NOISE * 3}</footer>",
    "a long notice": f"<div>{f'<p>{NOISE * 2}' * 3}<button>OK</button></div><div>{ARTICLE}</div>",
    "headline in the page's title": f"""<title>The title | Site</title><header><h1>Site</header>
        <div><h2>The title</h2><div class=share>{NAV_LINKS}</div><div>{PARAGRAPHS}</div></div>""",
    "links under the headline": f"<div><h1>The title</h1>{NAV_LINKS}<div>{PARAGRAPHS}</div></div>",
    "comments headed by names": f"""<div>{ARTICLE}</div>
        <div>{f"<div><h4>Reader</h4><p>{NOISE}</div>" * 30}</div>""",
    "comments signed at the end": f"""<div>{ARTICLE}</div>
        <div>{f"<div><p>{NOISE}</p><a href=/reader>Reader</a></div>" * 30}</div>""",
    "signed comments inside": f"<article>{ARTICLE}<div>{COMMENT_HTML * 3}</div></article>",
    "further reading without a box": make_article_with_insert(
        f"<h4>Read also</h4>{NAV_LINKS}"
    ),
    "an invitation": make_article_with_insert(
        "<div><p>Get the news every week.<form><input></form></div>"
    ),
}
