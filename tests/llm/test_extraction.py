"""Tests for main-text extraction from HTML pages. All pages are synthetic."""

import html
import re

import pytest

from cinderline.llm.extraction import (
    infer_templates,
    extract_main_text,
    extract_article,
    page_texts,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_df, prose, read_rows, add_conflicting_columns


def bare_layout(number, paragraphs):
    """Build a page with no semantic tags or class names, and more boilerplate than article text."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    comments = "".join(
        f"<div><p>{prose(f'{number}/{n}', 4)}</p><p>Reply</p></div>"
        for n in range(number % 3)
    )
    return (
        f"<body><div><p>{prose('about', 200)}</p><p>{prose('terms', 90)}</p></div>"
        f"<div>{body}<p>Tell your friends</p></div><div>{comments}</div><div><p>{prose(-number, 6)}</p></div>"
    )


def named_layout(number, paragraphs):
    title, *body = paragraphs
    return (
        f'<html><head><title>{title}</title><body class="has-sidebar"><header><h1>Site</h1></header>'
        f'<div class="cookie-notice">{prose(-number, 80)}</div><div id="post-{number}"><h1>{title}</h1>'
        f'<div class="copy">{"<div class=adSlot>Buy now</div>".join(f"<p>{text}</p>" for text in body)}</div></div>'
        f'<section id="comments"><article><p>{prose(number + 0.5, 300)}</p></article></section>'
    )


def rotating_layout(number, paragraphs):
    """Build a page with opaque class names, one div per paragraph, and long rotating promos in and beside the article."""
    blocks = [f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs]
    blocks.insert(1, f'<div class="q7">{prose(f"offer {number % 3}", 30)}</div>')
    return f'<div class="zx">{prose(f"teaser {number % 4}", 400)}</div><div class="k2">{"".join(blocks)}</div>'


def make_html_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def make_comments_html(number):
    return make_html_paragraphs(prose(f"{number}:{i}", 7) for i in range(2))


def numbered_layout(number, paragraphs):
    comments = (
        f'<div class="c4"><div class="c5">{make_comments_html(number)}</div></div>'
    )
    return f'<div class="c1">{make_comments_html(-number)}</div><div class="c2ad">{make_html_paragraphs(paragraphs)}{comments}</div>'


def uniform_layout(number, paragraphs):
    blocks = (
        make_comments_html(-number),
        make_html_paragraphs(paragraphs),
        make_comments_html(number),
    )
    return "".join(f'<div class="box">{content}</div>' for content in blocks)


def sectioned_layout(number, paragraphs):
    sections = "".join(f"<section><p>{text}</p></section>" for text in paragraphs)
    return f"<div>{sections}</div><div>{make_comments_html(number)}</div>"


def table_layout(number, paragraphs):
    rows = (
        f"<td>{make_comments_html(-number)}",
        f"<td>{'<br><br>'.join(paragraphs)}<td>{make_comments_html(number)}",
    )
    return f"<TABLE><tr>{'<tr>'.join(rows)}</TABLE>"


LAYOUTS = (
    bare_layout,
    named_layout,
    rotating_layout,
    numbered_layout,
    uniform_layout,
    sectioned_layout,
    table_layout,
)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_host_template_separates_articles_from_boilerplate(request, session):
    articles = {
        n: [prose(f"{n}.{i}", 20) for i in range(2 + n % 4)]
        for n in range(12 * len(LAYOUTS))
    }
    for number in range(0, len(articles), 4):
        articles[number].append("A line that many articles quote.")
    rows = [
        (n, f"https://site{n // 12}.example/{n}", LAYOUTS[n // 12](n, articles[n]))
        for n in articles
    ]
    pages = make_df(request.getfixturevalue(session), "pages", rows)
    extracted = extract_main_text(pages, infer_templates(pages)).select(
        "page_id", "text"
    )
    assert dict(collect_sorted_rows(extracted)) == {
        number: "\n\n".join(blocks) for number, blocks in articles.items()
    }
    assert extract_article(rows[0][2], {}) != "\n\n".join(articles[0])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp; b&#33;\n\t c&nbsp;d <i>e</i>f", "a & b! c d ef"),
        ("<p>&lt;p&gt; &amp;amp; 1 < 2", "<p> &amp; 1 < 2"),
        ("<p><b>open<br><p>next<br>line", "open\n\nnext line"),
        (
            '<script>var x="</p><p>no"</script><!-- <p>no --><STYLE>p{}</STYLE><p title="a>b">yes',
            "yes",
        ),
        (
            "<nav><p>long menu text</nav><aside>side note</aside><form>sign up here</form><p>hi<footer>small print",
            "hi",
        ),
        (
            "<article><header><h1>Title</h1>By someone</header><ul><li>one<li>two</ul></article>",
            "Title\n\none\n\ntwo",
        ),
        (
            "<p>seen <span hidden>not <span>this</span> one</span>too<button>Go</button>",
            "seen too",
        ),
        (
            "<form><main><p>wrapped</p><ul><li><a href=x>More</a></ul></main></form>",
            "wrapped",
        ),
        ("<article><table><tr><td>a<td>b<tr><td>c</table></article>", "a\n\nb\n\nc"),
        ("plain text", "plain text"),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
        ("<nav><a href=/>Home</a></nav><p>cut off <a href='", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(14),
)
def test_falls_back_to_html_structure_without_template(page, text):
    assert extract_article(page, {}) == text


def test_returns_one_result_per_edge_case_row(spark):
    long_text = prose(1, 300_000)
    rows = [
        (1, None, "<p>no address"),
        (2, "http://a.example", None),
        (3, "http://a.example", ""),
    ]
    rows += [(4, "http://b.example", "<nav>Menu</nav><article><p>copied")] * 9 + [
        (None, "x", f"<p>{long_text}")
    ]
    pages = add_conflicting_columns(make_df(spark, "pages", rows)).selectExpr(
        "*", "0 AS text", "0 AS template"
    )
    extracted = extract_main_text(pages, infer_templates(pages))
    assert extracted.columns == pages.columns
    expected = [
        (None, long_text),
        (1, "no address"),
        (2, ""),
        (3, ""),
        *[(4, "copied")] * 9,
    ]
    assert collect_sorted_rows(extracted.select("page_id", "text")) == expected


def test_handles_empty_input(spark):
    pages = make_df(spark, "pages", [])
    assert extract_main_text(pages, infer_templates(pages)).isEmpty()


def test_extracts_exact_article_from_every_generated_page(spark, medium_dir):
    expected = []
    for page in read_rows(medium_dir, "pages"):
        blocks = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1].split(
            "<p>"
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_texts(spark, medium_dir)) == sorted(expected)


@pytest.mark.parametrize(
    "crawls", [[3] * 8, [60, 1, 1, 1, 1]], ids=["all thrice", "one mostly"]
)
@pytest.mark.parametrize("footers", [1, 100], ids=["identical", "other furniture"])
def test_preserves_article_text_of_duplicate_pages(strained, crawls, footers):
    rows, expected = [], []
    for number, crawl_count in enumerate(crawls):
        title, *body = (prose(f"{number}.{i}", 20 if i else 4) for i in range(4))
        for crawl in range(crawl_count):
            page = f'<h1>{title}</h1><div class="copy">{make_html_paragraphs(body)}</div><footer>{crawl % footers}</footer>'
            expected.append((len(rows), "\n\n".join([title, *body])))
            rows.append(
                (
                    len(rows),
                    f"https://site.example/{number}?visit={crawl}",
                    f"<body>{page}",
                )
            )
    pages = make_df(strained, "pages", rows)
    assert (
        collect_sorted_rows(
            extract_main_text(pages, infer_templates(pages)).select("page_id", "text")
        )
        == expected
    )
