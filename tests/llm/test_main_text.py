"""Tests for article extraction using page markup and per-site template detection."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import PAGES_SCHEMA, random_words, read_table_rows, table
from wakeline.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from wakeline.llm import jobs
from wakeline.llm.articles import article_of, surrounding_layouts
from wakeline.llm.html_outline import Outline
from wakeline.llm.main_text import extract_main_text, detect_site_templates

ARTICLE_HTML = (
    "<h1>Title</h1><p>First words of the story.</p><p>And its last words.</p>"
)
ARTICLE_TEXT = "Title First words of the story. And its last words."
READER_COMMENT = "A reader has far more to say than the author had. " * 5

SINGLE_PAGE_CASES = {
    "": "",
    "just text": "just text",
    "<p>a &amp; b&#33; &lt;i&gt;\n\t c&nbsp;d </p><p>e<b>f</b>g<br>h": "a & b! <i> c d efg h",
    "<title>t</title><script>x='</p><p>'</script><style>p{}</style><!-- c --><p>a": "a",
    "<nav>menu</nav><footer>legal</footer>": "",
    "<div>Site name</div><article></article>": "",
    "<div class='cookie-notice'>We use cookies.</div><ul><li><a href=/>Home</a></ul>": "",
    f"<header>Site</header><div class=x>{ARTICLE_HTML}</div><aside>More</aside>": ARTICLE_TEXT,
    f"<div>Teaser</div><article>{ARTICLE_HTML}<footer>Share</footer></article><p>Other</p>": ARTICLE_TEXT,
    "<article><header><h1>Title</h1></header><div><p>Its text</div></article>": "Title Its text",
    f"<main>{ARTICLE_HTML}<section id=comments><article><p>{READER_COMMENT}</article></section></main>": ARTICLE_TEXT,
    f"<div>{ARTICLE_HTML}</div><div class='readerComments'><p>{READER_COMMENT}</div>": ARTICLE_TEXT,
    f"<div class='page has-sidebar'><div>{ARTICLE_HTML}</div><div class=sidebar>Links</div></div>": ARTICLE_TEXT,
    f"<form><div>{ARTICLE_HTML}</div><form>Search <input> <button>Go</button></form></form>": ARTICLE_TEXT,
    f"<table><tr><td><a href=a>Home</a> | <a href=b>News</a><td>{ARTICLE_HTML}</table>": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}<div class=ad>Buy</div><p hidden>x<p style='display: none'>y</article>": ARTICLE_TEXT,
    "<article><p>See<span class=ad>Buy</span> this:<p><a href=x>a source</a>": "See this: a source",
    f"<div class=a>Buy this now</div><div class=b>{ARTICLE_HTML}</div><div class=c><p>{READER_COMMENT}": ARTICLE_TEXT,
    f"<article>{ARTICLE_HTML}</article><article><p>{READER_COMMENT}</article>": ARTICLE_TEXT,
    f"<div><div class=part>{ARTICLE_HTML}</div><div class=part><p>More.</div></div>End": f"{ARTICLE_TEXT} More.",
    "<main><h1>Title</h1><article><p>Its text</article></main>End": "Title Its text",
    "<div class=a><header><h1>Title</h1></header><p>Its text</div>End": "Title Its text",
    "<header><h1>Site</h1></header><div><h2>Title</h2><p>Its text</div>": "Title Its text",
    "<b><p>one</b> two</p></div></i><p>three <![odd]> <": "one two three <",
    "<P title='a > b'>one<svg/> two<SCRIPT>1 < 2</script >!<div CLASS=ad>x<a b='": "one two!",
    "<div>" * 5000 + "deep": "deep",
    **{
        f"<div class='content has-sidebar'><p>{'a' * n}</div>": "a" * n
        for n in (9, 499, 500)
    },
    **{f"<div class=cookie-notice><p>{'a' * n}</div>": "" for n in (499, 500, 9000)},
    "<form><nav>Home</nav><div><p>Short</div></form>": "Short",
    f"<article>{ARTICLE_HTML}<section id=side-effects><p>None.</section></article>": f"{ARTICLE_TEXT} None.",
    f"<article>{ARTICLE_HTML}<h2 id=related-work>Others</h2></article>": f"{ARTICLE_TEXT} Others",
    "<article><p>The <span class=share-price>42 dollars</span> rose.": "The 42 dollars rose.",
    f"<article>{ARTICLE_HTML}<div class=share-buttons>Mail</div><p class=related-posts>More": ARTICLE_TEXT,
    **{
        f"<article>{ARTICLE_HTML}<ul>{'<li><a href=x>Book</a>' * n}": ARTICLE_TEXT
        + " Book" * n
        for n in (2, 3)
    },
    **{
        f"<ul>{'<li><a href=x>Home</a>' * n}</ul>{ARTICLE_HTML}": ARTICLE_TEXT
        for n in (2, 3)
    },
}


@pytest.mark.parametrize("page", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES)))
def test_detects_boilerplate_from_markup(page):
    assert article_of(Outline(page), ()) == SINGLE_PAGE_CASES[page]


def test_parses_malformed_html():
    rng = random.Random(0)
    fragments = "<p> </p> <a> </a> <li> <td> <div> </div> <b> </b> <nav> <script> < > & <!-- x".split()
    fragments += [
        "<article>",
        "</article>",
        "<span class=ad>",
        "</span>",
        "</>",
        "<![",
        "&#0;",
        "<?",
    ]
    for _ in range(3000):
        assert isinstance(
            article_of(Outline("".join(rng.choices(fragments, k=25))), ()), str
        )


def make_site_page(page_number: int) -> tuple[str, str]:
    """Return a page with no semantic markup and its expected article text."""
    unique_texts = [
        " ".join(random_words(12, seed=2 * page_number + part)) for part in range(2)
    ]
    paragraphs = [
        unique_texts[0],
        "A sentence that many articles repeat.",
        unique_texts[1],
    ]
    page = (
        f"<div class=k1 id=n{page_number}><div>Welcome to our site</div><div>Since 1901</div></div>"
        f"<div class=k2>{''.join(f'<p>{text}</p>' for text in paragraphs)}"
        "<p class=k5>Read us every day.</p>"
        f"<div class=k3>Offer number {page_number % 2}</div></div><div class=k4><p>{READER_COMMENT}</p></div>"
    )
    return page, " ".join(paragraphs)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_templates_are_learned_per_host(spark, set_limit, broadcast_bytes):
    set_limit(MAX_BROADCAST_BYTES, broadcast_bytes)
    set_limit(MAX_GROUP_ROWS, 10)
    long_text = " ".join(random_words(50_000, seed=0))
    cases = [(f"https://Site.example/{n}", *make_site_page(n)) for n in range(20)]
    styled_html = ARTICLE_HTML.replace("<p>", "<p class=text>")
    cases += [
        (f"https://copies.example/{n}", f"<nav>{n}</nav>{styled_html}", ARTICLE_TEXT)
        for n in range(9)
    ]
    cases += [
        (
            "https://other.example/",
            "<div>Since 1901</div><div>Mine</div>",
            "Since 1901 Mine",
        ),
        ("https://site.example/long", f"<p>{long_text}", long_text),
        ("https://site.example/null", None, ""),
        (None, ARTICLE_HTML, ARTICLE_TEXT),
    ]
    pages = [(n, url, page) for n, (url, page, _) in enumerate(cases)]
    expected = [(n, url, text) for n, (url, _, text) in enumerate(cases)]
    actual = extract_main_text(table(spark, pages + pages[:1], PAGES_SCHEMA)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected + expected[:1])


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def extract_article_text(page: str) -> str:
    inner_html = re.search(r"(?s)<article>(.*?)(</article>|$)", page)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def group_by_host(pages: list[tuple]) -> dict[str, list[tuple]]:
    pages_by_host = defaultdict(list)
    for page in pages:
        pages_by_host[page[1].split("/")[2].lower()].append(page)
    return pages_by_host


def test_templates_match_reference_counts(spark, small_dir):
    pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    expected = set()
    for host, host_pages in group_by_host(pages).items():
        outlines = [Outline(page) for *_, page in host_pages]
        subtree_counts = Counter(
            key for page in outlines for key in {e.subtree for e in page.elements}
        )
        page_layouts, min_count = map(surrounding_layouts, outlines), max(
            3, 0.1 * len(host_pages)
        )
        layout_counts = Counter(
            key
            for main, keys in page_layouts
            if subtree_counts[main] < min_count
            for key in keys
        )
        for counts, min_fraction in ((subtree_counts, 0.1), (layout_counts, 0.5)):
            expected |= {
                (host, key)
                for key, n in counts.items()
                if n >= max(3, min_fraction * len(host_pages))
            }
    templates_df = detect_site_templates(table(spark, pages, PAGES_SCHEMA)).selectExpr(
        "host", "explode(template)"
    )
    assert expected and set(templates_df.collect()) == expected


def test_templates_remove_dynamic_boilerplate_without_semantic_markup(spark, small_dir):
    def strip_semantic_markup(page: str) -> str:
        plain_html = re.sub(
            r"<(/?)(nav|footer|article|aside|div)\b[^>]*>", r"<\1div>", page
        )
        return re.sub(r"<(/?)h1>", r"<\1p>", re.sub(r"</?a\b[^>]*>", "", plain_html))

    host_groups = group_by_host(
        read_table_rows(small_dir, "pages", "page_id", "url", "html")
    ).values()
    pages = [
        page
        for host_pages in host_groups
        if len(host_pages) >= 5
        for page in host_pages
    ]
    expected = {(n, url, extract_article_text(page)) for n, url, page in pages}
    plain_df = table(
        spark,
        [(n, url, strip_semantic_markup(page)) for n, url, page in pages],
        PAGES_SCHEMA,
    )
    assert len(pages) > 100 and set(extract_main_text(plain_df).collect()) == expected
    assert expected.isdisjoint(
        extract_main_text(plain_df, detect_site_templates(plain_df).limit(0)).collect()
    )


def test_job_matches_reference(spark, small_dir):
    pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    expected = {
        (n, url, extract_article_text(page), len(extract_article_text(page)))
        for n, url, page in pages
    }
    assert set(map(tuple, jobs.page_texts(spark, small_dir).collect())) == expected
