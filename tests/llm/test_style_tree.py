import html
import re

from queuetide.llm import queries
from queuetide.llm.style_tree import extract_main_text
from tests.llm.corpus import (
    collect_sorted,
    generate_text,
    read_sorted_rows,
    with_conflicting_columns,
)
from tests.support import frame

PAGES_SCHEMA = "page_id long, url string, html string"

# All pages and URLs in this file are synthetic.
TEMPLATE = generate_text(-1, 150)


def collect_main_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = frame(
        spark, PAGES_SCHEMA, ((page_id, *page) for page_id, page in enumerate(pages))
    ).repartition(3)
    return [
        row.text
        for row in collect_sorted(
            extract_main_text(
                with_conflicting_columns(pages_df, "text", "layout", "kept")
            ),
            "page_id",
        )
    ]


def extract_article_text(page_html: str) -> str:
    article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_extracts_exact_article_text_from_sample(spark, sample_dir):
    rows = collect_sorted(queries.page_main_text(spark, sample_dir), "page_id")
    for row, page in zip(rows, read_sorted_rows(sample_dir, "pages"), strict=True):
        text = extract_article_text(page["html"])
        assert row == (page["page_id"], page["url"], text, len(text))


def test_style_tree_extracts_articles_without_semantic_markup(spark, sample_dir):
    def strip_semantic_markup(page_html: str) -> str:
        return re.sub(r"<(/?)(nav|article|footer)>", r"<\1div>", page_html).replace(
            'class="ad"', 'class="x"'
        )

    pages = read_sorted_rows(sample_dir, "pages")
    texts = collect_main_texts(
        spark,
        [
            (page["url"], strip_semantic_markup(page["html"]).replace("h1>", "p>"))
            for page in pages
        ],
    )
    assert sum(
        text == extract_article_text(page["html"]) for text, page in zip(texts, pages)
    ) >= 0.95 * len(pages)


def test_removes_unmarked_comments_longer_than_article(spark):
    def make_page(n: int) -> str:
        comments = "".join(
            f"<div class=c><p>{generate_text(100 * n + reply, 60)}</div>"
            for reply in range(4)
        )
        return f"<div class=a><h1>Title {n}</h1><p>{generate_text(n, 150)}</div><div class=b>{comments}</div>"

    texts = collect_main_texts(
        spark, [("http://site.example", make_page(n)) for n in range(1, 6)]
    )
    assert texts == [f"Title {n} {generate_text(n, 150)}" for n in range(1, 6)]


def test_detects_templates_per_host(spark):
    def make_page(n: int) -> str:
        return f"<div class=a>{TEMPLATE}</div><div class=b><p>{generate_text(n, 40)}<div class=c>{TEMPLATE}</div></div>"

    pages = [(f"https://ONE.example:8{n}/{n}", make_page(n)) for n in range(2, 10)]
    *same_host_texts, other_host_text = collect_main_texts(
        spark, [*pages, ("https://two.example/", make_page(2))]
    )
    assert same_host_texts == [generate_text(n, 40) for n in range(2, 10)]
    assert other_host_text == f"{TEMPLATE} {generate_text(2, 40)} {TEMPLATE}"


def test_keeps_subtree_with_fixed_text_when_layout_varies(spark):
    def make_page(n: int, n_stars: int) -> str:
        return f"<article><p>{generate_text(n, 40)}</p><div class=rating>{'<p>star</p>' * n_stars}</div></article>"

    varied_pages = [("//varied.example", make_page(n, n + 1)) for n in range(10)]
    fixed_pages = [("//fixed.example", make_page(n, 3)) for n in range(10)]
    assert [
        text.count("star")
        for text in collect_main_texts(spark, varied_pages + fixed_pages)
    ] == [*range(1, 11), *[0] * 10]


def test_removes_dynamic_boilerplate_by_markup_or_low_weight(spark):
    def make_page(n: int) -> str:
        return (
            f"<body class=has-sidebar><div><a href=/>{generate_text(n + 10, 90)}</a></div><div>{generate_text(n + 20, 8)}</div>"
            f"<div><h1>Title {n}</h1><p>{generate_text(n, 200)}</p><div class='adSlot'>{generate_text(n + 30, 9)}</div></div>"
            f"<section id=comments><article>{generate_text(n + 40, 500)}</article></section><form>Sign up {n}</form>"
        )

    texts = collect_main_texts(
        spark, [("http://site.example", make_page(n)) for n in range(5)]
    )
    assert texts == [f"Title {n} {generate_text(n, 200)}" for n in range(5)]


def test_preserves_main_text_of_duplicate_pages(spark):
    page = f"<nav>Home</nav><div class=title>Title</div><div class=story><p>{TEMPLATE}</p></div>"
    assert (
        collect_main_texts(spark, [("http://site.example", page)] * 12)
        == [f"Title {TEMPLATE}"] * 12
    )


def test_handles_edge_case_and_long_pages(spark):
    expected = {
        None: "",
        "": "",
        "only\n text": "only text",
        "<nav>menu</nav><div>slogan</div><article></article>": "",
        "<p>a &amp;lt; b&nbsp;&#233;&#x1F642; 1 < 2<p>un<b>bro</b>ken<br>word": "a &lt; b é🙂 1 < 2 unbroken word",
        "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>x --><![odd]>seen": "seen",
        "<p hidden>x</p><p style='display: none'>x</p><p>seen<button>x</button><span class=ad>x</span>": "seen",
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><ul><li>a<li>b</ul>": "Title a b",
        "<form><h1>Title</h1><table><tr><td>a<td>b<tr><td>c<td>d</table></form>": "Title a b c d",
        "</div></p>stray</i> ends<script>cut short": "stray ends",
        "<div>" * 5000 + "deep": "deep",
        f"&#{'9' * 5000};": "�",
        "<article>" + f"<p>{TEMPLATE}</p>" * 2000: " ".join([TEMPLATE] * 2000),
    }
    urls = [None, "", "no address"] * len(expected)
    assert collect_main_texts(spark, list(zip(urls, expected))) == list(
        expected.values()
    )


def test_handles_empty_input(spark):
    assert collect_main_texts(spark, []) == []
