import html
import re

import pytest

from gridmart.llm.html_blocks import Page
from gridmart.llm.html_extraction import extract_main_text
from gridmart.llm.html_slots import ContentOutline
from gridmart.llm.html_templates import infer_templates
from gridmart.llm.queries import extract_articles
from tests.llm.samples import make_df, sort_rows, words
from tests.support import LARGE_DATA_CONF, settings

PAGES_SCHEMA = "page_id bigint, url string, html string, template string"
HOST_HTML_SCHEMA = "host string, html string"
LICENCE_TEXT = "Shared under the same terms as everything else here."


def make_sentence(n_words, seed):
    return " ".join(words(n_words, seed))


def make_non_semantic_page(seed):
    """Return a synthetic page with no semantic markup, and its expected article text."""
    blocks = [
        make_sentence(4, seed),
        *(
            make_sentence(5 if seed == 0 else 90, seed + 100 * k)
            for k in range(1 + seed % 3)
        ),
    ]
    blocks += [LICENCE_TEXT] * (seed % 3 == 1)
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    comments = "".join(
        f"<div><p>{make_sentence(14, seed - k - 9)}</p></div>"
        for k in range(2 - seed % 3)
    )
    page = (
        f"<div>Welcome to the site, where we have been writing since long ago.</div>"
        f"<div><div><h2>{blocks[0]}</h2><div>Tell your friends</div>"
        f"{paragraphs}<p>Join us!</p></div>"
        f"<div>{make_sentence(6, -seed - 50)}</div><div>{comments}</div></div><div>Page {seed} of many</div>"
    )
    return page, "\n".join(blocks)


def extract_without_site_context(page):
    return "\n".join(block.text for block in ContentOutline(Page(page)).article({}))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("plain  text", "plain text"),
        (
            "<p>a &amp;lt; b&#33; &#x1F600; 1 < 2<p>c<b>d</b>e<br>f\n g",
            "a &lt; b! 😀 1 < 2\ncde\nf g",
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y<script>z',
            "y",
        ),
        (
            "<title>t</title><h1>H</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "H\na\nb\nc\nd",
        ),
        ("<div>a<p>b</p>c</div></div></p><p>d", "a\nb\nc\nd"),
        ("<div>A long notice for everyone</div><article><h1>H</h1></article>", "H"),
        (
            "<header><h1>Site</h1></header><nav>n</nav><article><header><h1>H</h1>by me</header>"
            "<p>a <a href=x>b</a></p><div class='x ad-slot'>buy</div><form><p>f</form><p hidden>h"
            "<section id=comments><article>c</article></section></article><aside>s</aside>",
            "H\na b",
        ),
        (
            "<form><div class=has-sidebar><h1>H</h1><p>text</div></form><footer>f</footer>",
            "H\ntext",
        ),
        ("<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><p>text", "text"),
        (
            "<section><h1>H</h1><p>first part</section><section>end",
            "H\nfirst part\nend",
        ),
        (
            "<title>Long title | X</title>"
            "<div><header><h2>Long title</h2>by me</header><p>text</div>"
            "<div><p>a remark that is longer</div>",
            "Long title\ntext",
        ),
        ("<div>" * 20_000 + "deep" + "</p>" * 20_000, "deep"),
        ("a&#" + "9" * 5000 + ";" + "<button>" * 20_000 + "<i x='" * 20_000, "a�"),
    ],
    ids=range(13),
)
def test_extracts_text_without_template(page, expected):
    assert extract_without_site_context(page) == expected


def test_template_extracts_articles_from_non_semantic_markup(spark):
    site = [make_non_semantic_page(n) for n in range(24)]
    assert not any(
        extract_without_site_context(page) == article for page, article in site
    )
    rows = [
        (n, f"http://site.example/{n}", page, "mine")
        for n, (page, _) in enumerate(site)
    ]
    actual = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [article for _, article in site]


def test_extraction_handles_layout_shift_from_optional_banner(spark):
    site = [make_non_semantic_page(n) for n in range(1, 40)]
    pages = [
        "<div>Mind the gap.</div>" * (n % 4 == 0) + page
        for n, (page, _) in enumerate(site)
    ]
    rows = [(n, "http://site.example/", page, None) for n, page in enumerate(pages)]
    actual = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [article for _, article in site]


def test_retains_template_for_layout_on_five_percent_of_host_pages(spark):
    site = [make_non_semantic_page(n) for n in range(24)]
    site += [
        (f"<article><p>{make_sentence(30, n)}</article>", make_sentence(30, n))
        for n in range(456)
    ]
    rows = [(n, "http://site.example/", page, None) for n, (page, _) in enumerate(site)]
    actual = (
        extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [article for _, article in site]


def test_retains_templates_for_twelve_equally_frequent_layouts(spark):
    site = [make_non_semantic_page(n) for n in range(1, 1 + 12 * 12)]
    rows = [
        (
            n,
            "http://site.example/",
            f"<div class={'abcdefghijkl'[n // 12]}>{page}</div>",
            None,
        )
        for n, (page, _) in enumerate(site)
    ]
    with settings(spark, LARGE_DATA_CONF):
        actual = (
            extract_main_text(make_df(spark, rows, PAGES_SCHEMA))
            .orderBy("page_id")
            .collect()
        )
    assert [row.text for row in actual] == [article for _, article in site]


def test_template_covers_one_layout_and_excludes_boilerplate_from_data_chars(spark):
    rows = [
        (
            "site.example",
            f"Part {name}<div class={name}>{'<div>' * 5}<h2>Hello</h2><p>{name}{n}",
        )
        for name in "abcdefghijklmnopqrst"
        for n in range(8)
    ]
    templates = [
        row.template
        for row in infer_templates(make_df(spark, rows, HOST_HTML_SCHEMA)).collect()
    ]
    assert len(templates) == 20
    for template in templates:
        assert len(template.paths) == 9 and len(template.fixed_texts) == 2
        assert sorted(template.data_chars) == [0] + [2] * 8


def test_handles_edge_case_rows_and_duplicate_pages(spark):
    paragraphs = [make_sentence(50, n) for n in range(3000)]
    cases = [
        (1, None, "<p>no url", "no url"),
        (2, "http://a.example/", None, ""),
        (None, "http://a.example/", "", ""),
        (2, "http://a.example/", "<p>".join(paragraphs), "\n".join(paragraphs)),
        *[(3, "http://copies.example/", "<h2>Same</h2><p>page", "Same\npage")] * 12,
    ]
    actual = extract_main_text(make_df(spark, cases, PAGES_SCHEMA)).collect()
    assert sort_rows(actual) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_extracts_exact_article_text_from_sample_pages(spark, data_root, scale):
    expected = []
    for page in spark.read.parquet(f"{data_root}/{scale}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert sort_rows(
        extract_articles(spark, f"{data_root}/{scale}").collect()
    ) == sort_rows(expected)
