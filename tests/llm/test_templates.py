"""Test that articles are extracted from synthetic sites in full and without boilerplate."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest

from kickstand.llm.corpus import PAGES
from kickstand.llm.markup import Page
from kickstand.llm.templates import extract_main_text, main_text, nest_classes
from tests.llm.support import with_conflicting_columns, prose
from tests.support import bag, make_dataframe

SINGLE_PAGE_CASES = {
    "": "",
    "just\n text": "just text",
    "<p>a &amp;lt; b &#233;&#x1F6F4;&nbsp;<b>bo</b>ld < 3<p>two<br>lines": "a &lt; b é🛴 bold < 3\ntwo\nlines",
    "<TITLE>t</TITLE><script>x='</p><p>no'</script><!-- <p>no --><P title='a>b'>yes</P><style>p{": "yes",
    "<h1>Site</h1><article><h1>Head</h1><p>Body</article>": "Head\nBody",
    "<h1>Head</h1><article><p>Body</article>": "Head\nBody",
    "<nav>menu</nav><footer>foot</footer>": "",
    "<ul><li>one<li>two</ul></div></p><table><tr><td>abc<td>def<tr><td>g</table><p>a paragraph": (
        "one\ntwo\nabc\ndef\ng\na paragraph"
    ),
    "<form><h1>Head</h1><p>wrapped in a form</p><form><label>Mail</label><p>Sign up</p></form></form>": (
        "Head\nwrapped in a form"
    ),
    "<header><h1>Site</h1></header><div id=cookieBar>We bake</div><main><article><header><h1>Head</h1></header>"
    "<p>Body <span class='ad'>buy <span>it</span> now</span>text<button>Like</button></p><p hidden>no</p>"
    "<aside>More</aside><p><a href=x>linked</a></p><section class='comments'><article><p>A long comment by a reader"
    "</article></section></article><div>A long teaser that is not part of it</div></main>": "Head\nBody text\nlinked",
    "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
    f"<p>a &#{'9' * 5000}; b &#{'0' * 5000}233; c": "a \ufffd b é c",
    "<article><p>Watch <video><p>No player</p></video>this<BUTTON><div>Like</div></button></article>": "Watch this",
    "<article><p>One<label>open<p>Two<label>shut</label><p>Three<svg/> four</svg></article>": "One\nTwo\nThree four",
    "<div class='has-sidebar'><article class='post tag-social category-search'><p>Body</article></div>"
    "<div class='category-menu'>All the sections of the site</div>": "Body",
    "<header><h1>Site</h1></header><div class=post><header><h1>Head</h1></header><p>Body<p>More</div>": (
        "Head\nBody\nMore"
    ),
}


def make_article_blocks(seed: int) -> list[str]:
    return [prose(seed, 4), *(prose(100 * seed + i, 40) for i in range(1 + seed % 5))]


def make_non_semantic_page(seed: int, blocks: list[str]) -> str:
    """Build a page with no semantic markup, a notice inside the article and a long static sidebar."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    promo = "<div class=k><p>Try our paper for a month</p></div>" * (seed % 2)
    comments = "".join(
        f"<div class=r><p>{prose(-seed - i, 9, 'bb')}</p></div>"
        for i in range(seed % 3)
    )
    return (
        f"<html><body><div class=t>The Daily Example</div><div class=w><div class=s><p>{prose(0, 400, 'cc')}</p></div>"
        f"<div class=m><h1>{blocks[0]}</h1><p>Printed on recycled pixels</p>{paragraphs}{promo}</div>"
        f"<div class=u>{comments}</div></div><div class=f>Page {seed}</div>"
        + "</body></html>" * (seed % 4 > 0)
    )


@pytest.mark.parametrize("html", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_extraction_falls_back_to_markup_without_template(html):
    assert main_text(Page(html), []) == SINGLE_PAGE_CASES[html]


def test_classes_must_be_ordered_and_nested():
    outer = {"tokens": [1, 2, 3]}
    inner = {"tokens": [7, 8]}
    assert nest_classes([1, 7, 0, 8, 7, 8, 2, 3], [outer, inner]) == [outer, inner]
    assert nest_classes([1, 7, 2, 8, 3], [outer, inner]) == [outer]
    assert nest_classes([1, 3, 2, 7, 8], [outer, inner]) == [inner]
    assert nest_classes([1, 2, 3, 7], [outer, inner]) == [outer]


@pytest.mark.parametrize("broadcast_tokens", [0, 10_000])
def test_template_extracts_articles_from_non_semantic_markup(spark, broadcast_tokens):
    # A third of the first site's pages duplicate one article, and its last article is shorter than its comments.
    articles = [
        make_article_blocks(seed if seed % 3 else 7) for seed in range(1, 26)
    ] + [["Brief", "Two words"]]
    assert main_text(Page(make_non_semantic_page(0, articles[0])), []) != "\n".join(
        articles[0]
    )
    expected = [
        (
            seed,
            f"https://{'News' if seed % 2 else 'news'}.test/{seed}",
            make_non_semantic_page(seed, blocks),
            "\n".join(blocks),
        )
        for seed, blocks in enumerate(articles)
    ]
    for seed in range(4):
        blocks = [*make_article_blocks(3), f"Edit {seed // 2}"]
        html = "<article>{}</article>".format(
            "".join(f"<p>{block}" for block in blocks)
        )
        expected.append(
            (100 + seed, f"http://mirror.test/{seed}", html, "\n".join(blocks))
        )
    long_text = prose(9, 300_000)
    expected += [
        (None, None, None, ""),
        (7, "", "", ""),
        (8, "no url", f"<p>{long_text}", long_text),
    ]
    expected += [(9, "http://same.test/", "<nav>Menu</nav><p>Same</p>", "Same")] * 4

    pages_df = with_conflicting_columns(
        make_dataframe(spark, [row[:3] for row in expected], PAGES).coalesce(3)
    )
    assert bag(extract_main_text(pages_df, broadcast_tokens)) == Counter(
        (*row[:2], row[3]) for row in expected
    )


def test_extraction_handles_non_semantic_layouts_with_varying_boilerplate(spark):
    layouts = {
        "numbered": "<div class=c1>{side}</div><div class=c2><h1>{head}</h1>{first}<div class=c3>{advert}</div>{rest}"
        "</div><div class=c4>{remarks}</div><div class=c5>{advert}</div>",
        "bare": "<div>{advert}</div><div><div>{side}</div><div><h1>{head}</h1>{first}{rest}</div><div>{remarks}</div>",
        "table": "<table><tr><td>{advert}<tr><td>{side}<td><h1>{head}</h1>{first}{rest}<tr><td>{remarks}</table>",
        "nested": "<div id=x><h1>{head}</h1><div id=y>{first}{rest}</div><div id=z>{remarks}</div></div>{side}",
        "article": "<article><h1>{head}</h1>{first}<div class=q>{advert}</div>{rest}<div class=z>{remarks}</div>",
        "boxes": "<div class=a>{side}</div><div class=b><h1>{head}</h1>{boxes}</div><div class=z>{remarks}</div>",
    }
    pages = []
    for (host, layout), seed in itertools.product(layouts.items(), range(1, 13)):
        heading, *body = make_article_blocks(seed)
        parts = {
            "first": f"<p>{body[0]}</p>",
            "rest": "".join(f"<p>{block}</p>" for block in body[1:]),
            "boxes": "".join(f"<div class=p>{block}</div>" for block in body),
            "side": f"<p>{prose(-seed, 30, 'cc')}</p><ul><li><a href=x>{prose(seed, 50, 'cc')}</a></ul>",
            "advert": prose(seed, 8, "cc"),
            "remarks": "".join(
                f"<div class=r><b>Ann</b><p>{prose(seed * 9 + n, 35, 'bb')}</div>"
                for n in range(seed)
            ),
        }
        html = "<body>" + layout.format(head=heading, **parts)
        pages.append((seed, f"https://{host}.test/", html, "\n".join([heading, *body])))
    actual = bag(
        extract_main_text(
            make_dataframe(spark, [page[:3] for page in pages], PAGES).coalesce(2)
        )
    )
    assert [page[:2] for page in pages if (*page[:2], page[3]) not in actual] == []
