"""Tests that main text extraction recovers the exact article from HTML pages. All sites are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from emberline.llm import html_text
from emberline.llm.html_text import extract_main_text, infer_wrappers
from emberline.llm.kernels.articles import main_text
from emberline.llm.kernels.markup import CLOSE, OPEN, tokens
from emberline.llm.kernels.wrappers import (
    RARITY_FACTOR,
    generalise,
    page_expression,
    prune,
)
from emberline.sources.tables import create_literal_df
from tests.llm.corpora import (
    LONG_TEXT,
    prose,
    collect_sorted_dicts,
    with_conflicting_columns,
)

COOKIE_NOTICE = "This site stores small files on your device, and by reading on you agree to all of that."
MENU = '<a href="/">Home</a> | <a href="/all">All our stories</a>'
NAMES = ["".join(random.Random(n).choices("bcfghjk", k=9)) for n in range(2000)]

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header>
        <div class=cookie-bar>{notice}</div><main><article><header><h1>{title}</h1></header>{first}
        <div class="ad slot">{advert}</div>{rest}<footer>{advert}</footer></article>
        <section id=comments>{comments}</section></main>
        <aside><p>{advert}</aside><form><p>{notice}<button>Go</button></form>""",
    "named": """<div id=topMenu>{menu}</div><div class="page has-sidebar"><div class=story>
        <h1>{title}</h1><div class=story-text>{first}{rest}</div><div class=share>Share it</div>
        </div><div class=sidebar><p>{advert}</div><div class=comment-list>{comments}</div></div>""",
    "opaque": """<div class=xa>{menu}</div><div class=xb><p>{notice}</p></div><div class=xc>
        <div class=xd><h1>{title}</h1>{first}<div class=xe>Advertisement</div>{rest}
        <ul class=xf><li><a href=/more>{advert}</a></ul></div><div class=xg>{comments}</div></div>
        <div class=xh>{advert}</div>""",
    "nameless": """<div>{menu}</div><div><p>{notice}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div>{comments}</div><div><p>{notice} All rights reserved.</p></div>""",
    "table": """<form><table><tr><td>{menu}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}
        <td>{advert}</table><p>{notice}</p></form>""",
    "flat": """<header><h1>Site</h1>{menu}</header><h1>{title}</h1>{first}{rest}
        <div>{comments}</div><div>{advert}</div>""",
    "lead": """<div class=banner><h1>Site</h1><p>{notice}</div><div class=post><h2>{title}</h2>
        {first}<div class=more>{rest}</div></div><div class=below>{comments}</div>""",
    "chatty": """<div class="entry ads-on"><div class=top><h1>{title}</h1></div>{first}{rest}
        <div class=xs><h3>Replies</h3><div class=xt>{advert}</div><div class=xt>Yes</div></div>
        </div><div class=xk>{remarks}</div>""",
    "framed": """<div class=box><p>{notice}</div><div class=xp>{advert}</div><div class=box>
        <h1>{title}</h1><div class=xq>{first}</div>{rest}</div><div class=xp>{advert}</div>
        <div class=box><p>{advert}</div><div class=xr><article><h3><a href=/1>One</a></h3>
        <p>{advert}</article><article><h3><a href=/2>Two</a></h3><p>{advert}</article></div>""",
    "sections": """<div>{menu}</div><div class=xm><div class=xn><h1>{title}</h1></div>
        <section>{first}</section><section>{rest}</section><div class=xo>{advert}</div></div>""",
    "widgets": """<div>{menu}</div><div class="widget Blog"><div class=widget-content>
        <h3>{title}</h3>{first}{rest}</div><div class=comments><h4>{advert}</h4>{remarks}</div>
        </div><div class="widget Profile"><h2>About us</h2><p>{notice}</div>""",
    "open": """<nav>{menu}</nav><article class="post comments-open"><h2>{title}</h2>{first}{rest}
        </article><div id=comments><h3>{advert}</h3>{remarks}{remarks}</div>""",
    "paper": """<article><header><h1>{title}</h1><div>{advert}</div>{first}</header>
        <section id=discussion title="the hidden cost">{rest}</section></article>""",
    "classy": "<article><h1>{title}</h1>{first}<div class='%s ad'>{advert}</div>{rest}</article>"
    % " ".join(NAMES[:30]),
}
LAYOUTS["deep"] = "<div>" * 1500 + LAYOUTS["opaque"]
LAYOUTS["crowded"] = (
    f"<div>{''.join(f'<div class={name}><a href=/>{name}</a></div>' for name in NAMES[:700])}</div>"
    + LAYOUTS["opaque"]
)


def page(layout: str, seed: int) -> tuple[str, str]:
    """Generate a page and return its HTML and expected article text."""
    rng = random.Random(seed)

    def generate_text(num_words: int) -> str:
        return prose(rng.getrandbits(32), num_words)

    title = generate_text(5)
    first_paragraph = generate_text(40)
    tags = rng.choices(
        ["<p>{}</p>"] * 4 + ["<h2>{}</h2>", "<ul><li>{}</ul>"], k=seed % 7
    )
    blocks = [generate_text(40 if tag.startswith("<p") else 6) for tag in tags]
    comment_template = "<div class=xi><div class=xj>{}</div><p>{}</p></div>"
    body = LAYOUTS[layout].format(
        menu=MENU,
        notice=COOKIE_NOTICE,
        title=title,
        first=f"<p>{first_paragraph}</p>",
        rest="".join(map(str.format, tags, blocks)),
        advert=generate_text(6),
        comments="".join(
            comment_template.format(generate_text(2), generate_text(50))
            for _ in range(seed % 5)
        ),
        remarks="".join(f"<p>{generate_text(50)}" for _ in range(6)),
    )
    head = f"<!DOCTYPE html><html><head><title>{title}</title></head>"
    return f"{head}<body>{body}</body></html>", "\n".join(
        [title, first_paragraph, *blocks]
    )


def learn_page_wrapper(*pages: str):
    wrapper, *others = map(page_expression, pages)
    for other in others:
        generalise(wrapper, other)
    return wrapper


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>A</h1><p>x", "<h1>A</h1><p>y"], "<h1>#constant</h1><p>#text</p>"),
        (["<h1>A</h1><p>x", "<p>y"], "(<h1>#text</h1>)?<p>#text</p>"),
        (
            ["<div>a</div>", "<div>b</div><div>c</div><div>d</div>"],
            "(<div>#text</div>)+",
        ),
        (["<td>a<td>b", "<td>a<td>c"], "<td>#constant</td><td>#text</td>"),
        (
            ["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"],
            "((<dt>#text</dt>)?(<dd>#text</dd>)?)+",
        ),
        (["<h2>a</h2><p>b", "<p>c<h2>d"], "((<h2>#text</h2>)?(<p>#text</p>)?)+"),
    ],
)
def test_mismatches_become_slots_optionals_and_repeats(pages, expression):
    assert learn_page_wrapper(*pages).expression() == expression


def test_extracts_articles_from_every_layout(spark, monkeypatch):
    monkeypatch.setattr(html_text, "GROUP_PAGES", 8)
    cases = [
        (f"https://{name}.test/{n}", *page(name, n))
        for name in LAYOUTS
        for n in range(30)
    ]
    cases += [
        ("https://alone.test/", *page("semantic", 3)),
        *[("https://copies.test/", *page("named", 4))] * 5,
        ("https://flat.test/long", f"<p>{LONG_TEXT}<p>End", f"{LONG_TEXT}\nEnd"),
        ("https://flat.test/null", None, ""),
        (None, "", ""),
        ("no host", "plain  text", "plain text"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    pages = create_literal_df(spark, rows, "page_id long, url string, html string")
    extracted = collect_sorted_dicts(
        extract_main_text(with_conflicting_columns(pages, "text", "host", "_wrapper"))
    )
    for row, (url, _, text) in zip(extracted, cases, strict=True):
        assert (row["url"], row["text"], row["n_chars"]) == (url, text, len(text))
        assert row["_wrapper"] == row["host"] == "extra"
    assert collect_sorted_dicts(
        infer_wrappers(pages.repartition(9))
    ) == collect_sorted_dicts(infer_wrappers(pages))
    assert extract_main_text(pages.limit(0)).count() == 0


def test_learned_wrapper_succeeds_where_single_page_extraction_fails():
    html, text = page("opaque", 1)
    assert main_text(html, None) != text
    assert (
        main_text(
            html, learn_page_wrapper(*(page("opaque", n)[0] for n in range(2, 12)))
        )
        == text
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<P>a<b>b</b> &amp;lt;\n\t&#233;&nbsp;&#x1F525;<br>c", "ab &lt; é 🔥\nc"),
        ('<script>x="</p><p>"</script><style>p{}</style><!-- <p>no -->yes', "yes"),
        ("<p title='a>b'>1 < 2 <svg><text>no</text></svg>> 0</p>", "1 < 2 > 0"),
        ("<article><p>a<p hidden>no<h2>b</h2>c<p>d</article>", "a\nb\nc\nd"),
        (
            "<article><p>see <a href=x>it</a> here<p><a href=y>all</a></article>",
            "see it here\nall",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        (
            "<div><svg /><iframe src=x><p>&#" + "9" * 5000 + "; kept</p></div>",
            "\ufffd kept",
        ),
        ("<p>cut <a href='x", "cut"),
        ("<div>" * 5000 + "deep" + "</div>" * 9000, "deep"),
    ],
    ids=range(10),
)
def test_html_is_parsed_like_a_browser(html, text):
    assert main_text(html, None) == text


@pytest.mark.parametrize("pages", [1, 2, 3, 20])
def test_constant_headings_and_linked_cells_are_preserved(pages):
    recipe_template = """<div>{}</div><div class=xa><h1>{}</h1><h2>{}</h2><table><tr><td><a href=/x>{}</a>
        <td>{}</table><h2>{}</h2><p>{}</div>"""
    page_blocks = [
        (prose(n, 4), "Ingredients", prose(n, 1), "1 cup", "Method", prose(n))
        for n in range(pages)
    ]
    html_pages = [recipe_template.format(MENU, *blocks) for blocks in page_blocks]
    assert main_text(html_pages[0], learn_page_wrapper(*html_pages)) == "\n".join(
        page_blocks[0]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_expression_matches_all_training_pages(layout):
    pages = [page(layout, seed)[0] for seed in range(15)]
    expression = (
        learn_page_wrapper(*pages).expression().replace("#constant", "(#text|#link)")
    )
    pattern = re.compile(expression.replace(".", r"\.").replace(")+", ")++"))
    for html in pages:
        tag_formats = {OPEN: "<{}>", CLOSE: "</{}>"}
        assert pattern.fullmatch(
            "".join(tag_formats.get(k, k).format(v) for k, v in tokens(html))
        )


def test_pruning_bounds_wrapper_size_without_losing_text():
    pages = [f"<article><h1>{name}</h1><p id={name}>{name}" for name in NAMES]
    wrapper = learn_page_wrapper(pages[0])
    for html in pages[1:]:
        generalise(wrapper, page_expression(html))
        assert len(list(prune(wrapper).walk())) <= 2 * RARITY_FACTOR * 6
    html = "<article>" + "".join(f"<p id={name}>{name}" for name in NAMES)
    assert main_text(html, wrapper).split("\n") == NAMES
    assert main_text(html, prune(learn_page_wrapper(html))).split("\n") == NAMES


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<div class=a>",
    "<p>",
    "<li>",
    "<td>",
    "<h1>",
    "<a href>",
    *"<xy",
]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_wrapper_handles_malformed_html(pages):
    wrapper = learn_page_wrapper(*pages)
    total_chars = sum(
        node.chars for html in pages for node in page_expression(html).walk()
    )
    assert sum(node.chars for node in wrapper.walk()) == total_chars
    assert all(isinstance(main_text(html, wrapper), str) for html in pages)
