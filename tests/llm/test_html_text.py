"""Test article extraction on synthetic pages with various layouts, including malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.html_text import extract_text, extract_main_text
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import create_df, generate_prose, generate_words

TITLE = "A headline"
FIRST = generate_prose(1, 80)
BRIEF = "Not so."
LAST = generate_prose(2, 80)
ARTICLE = "\n".join([TITLE, FIRST, BRIEF, "Later", LAST, BRIEF])
BODY = f"<p>{FIRST}</p><p>{BRIEF}</p><h2>Later</h2><p>{LAST}</p><p>{BRIEF}</p>"
STORY = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href=/{word}>{word}</a>" for word in generate_words(3, 6))
    + "</ul>"
)
OTHER_PARAGRAPH = f"<p>{generate_prose(4, 300)}</p>"
KEYWORDS = " ".join(generate_words(5, 40))

PAGES = {
    "semantic": f"""<title>T</title><style>p {{}}</style><header><h1>Site</h1>{OTHER_PARAGRAPH}</header>
        <nav>{LINKS}</nav><div class=ad>{OTHER_PARAGRAPH}</div><article>{STORY}</article>
        <aside><article>{OTHER_PARAGRAPH}</article></aside><script>x = "</p>"</script><footer>{OTHER_PARAGRAPH}""",
    "classes": f"""<body class=has-sidebar><div id=cookieNotice>{OTHER_PARAGRAPH}</div><h1>{TITLE}</h1>
        <div class="post-body tag-cookies">{BODY}</div><div id=comments>{OTHER_PARAGRAPH}</div>""",
    "inside": f"""<main><article><header><h1><a href=/>{TITLE}</a></h1><p>By Nobody</p></header>
        <div class=advert>{OTHER_PARAGRAPH}</div>{BODY}<h3>More</h3>{LINKS}<form>{OTHER_PARAGRAPH}</form>
        <section class=comments><article>{OTHER_PARAGRAPH}</article></section></article></main>""",
    "unnamed": f"""<div>{LINKS}</div><div>Sign in</div><div>{STORY}</div><div>Short note</div>
        <div>{KEYWORDS}</div><div>© 2020 <a href=/>Imprint</a></div>""",
    "opaque": f"""<div class=a>{generate_prose(6, 60)}</div><div class=b><h1>{TITLE}</h1><p>{FIRST}
        <div class=c>{generate_prose(7, 40)}</div><p>{BRIEF}</div>{LINKS}<div class=b><h2>Later</h2>
        <p>{LAST}<p>{BRIEF}</div><div class=d>{f"<div><b>Nobody</b>{OTHER_PARAGRAPH}</div>"[:900] * 3}""",
    "breaks": f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{FIRST}<br> <br>{BRIEF}<h2>Later</h2>
        {LAST}<br><br>{BRIEF}</table><center><a href=/>Imprint</a></center>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{LINKS}<tr><td>© 2020 Nobody</table>",
    "wrapped": f"<form><div class=layout-sidebar>{LINKS}{STORY}</div></form><footer>Bye</footer>",
    "unclosed": f"<head><nav><a href=/>Home</nav><article>{STORY.replace('</p>', '')}",
}


@pytest.mark.parametrize("build", PAGES)
def test_extracts_article_without_boilerplate(build):
    assert extract_main_text(PAGES[build]) == ARTICLE


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    blocks = [
        LINKS,
        "lost",
        "lost too",
        KEYWORDS,
        FIRST,
        "kept",
        "kept too",
        LAST,
        "edge",
        LINKS,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert extract_main_text(page).split("\n") == [FIRST, "kept", "kept too", LAST]


def test_detects_short_untagged_article_by_headline():
    article = f"<h1>{TITLE}</h1><p>{KEYWORDS}<h2>Steps</h2><ol><li>One<li>Two</ol>"
    page = f"<div>{LINKS}</div><div>{article}</div><div><p>{FIRST}</div>"
    assert extract_main_text(page).split("\n") == [
        TITLE,
        KEYWORDS,
        "Steps",
        "One",
        "Two",
    ]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<article><p> Fish &amp;\n\tch<b>ips</b>&nbsp;&#8364;5 &lt;p&gt;<br>next<!-- no -->
        <span hidden>no <span>no</span> no</span><button>no</button></p><p> </p><p>x</article>"""
    assert extract_main_text(page) == "Fish & chips €5 <p> next\nx"


FRAGMENTS = "<p> </p> <div> </div> <h1> <a> <svg> <![x <!-- --> <script> & &#x < > <article> text"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " ", FIRST, "&#" + "9" * 5000])))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line == " ".join(line.split()) for line in text.split("\n"))


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    large_page = "<div>" * 20_000 + "<article>" + f"<p>{FIRST}" * 3000
    cases = [(None, ""), ("", ""), (LINKS, ""), (large_page, "\n".join([FIRST] * 3000))]
    cases += [(PAGES["semantic"], ARTICLE)] * 2
    rows = [(html, 7, None) for html, _ in cases]
    pages_df = create_df(spark, rows, "html string, text int, url string")
    assert_same_rows(extract_text(pages_df), [(*case, None) for case in cases])
    assert collect_rows(extract_text(pages_df.limit(0))) == []
