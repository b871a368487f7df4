import html
import re

import pytest

from tests.llm.corpus import generate_words, records
from tests.support import make_df, collect_rows, collect_sorted
from tillbook.llm import queries
from tillbook.llm.dom import Page
from tillbook.llm.style_tree import extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_sentence(seed: int) -> str:
    return " ".join(generate_words(seed, 25))


def make_non_semantic_page(page_id: int, paragraphs: list[str]) -> str:
    """Build a synthetic page with no semantic markup to identify the article."""
    article = "".join(f"<p>{text}" for text in paragraphs)
    return (
        f"<body><div><div>Home News</div><div>{make_sentence(-1 - page_id % 3)}</div></div>"
        f"<div>{article}<div>Tell your friends</div></div><div>{make_sentence(9000)} Visitor {page_id}</div>"
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p>a &amp;&#233;\n <b>b</b>c<br>d<p>e<hr>f", ["a &é bc d", "e", "f"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text",
            ["text"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "<div hidden><div>x</div>y</div><p style='display: none'>z<p>seen</div></b>",
            ["seen"],
        ),
        ("<p>a<span class=ad><span>x</span>y</span>b <button>go</button></p>", ["ab"]),
        ("<![if x]>1 < 2 <![odd", ["1 < 2"]),
    ],
)
def test_parses_html_leniently(source, blocks):
    assert [text for _, text in Page(source).blocks] == blocks


@pytest.mark.parametrize(
    "source, blocks",
    [
        (
            "<form><nav>menu</nav><h1>Title</h1><p>the whole story</p><footer>end</footer>",
            ["Title", "the whole story"],
        ),
        (
            "<div class=has-sidebar><h1>Title</h1><p>the story<div class=sidebar>more</div>",
            ["Title", "the story"],
        ),
        (
            "<div>a long welcome to the site</div><div role=main>the story</div>",
            ["the story"],
        ),
        (
            "<form><h1>Sign in</h1><p>with your name and password</form><main>story</main>",
            ["story"],
        ),
        (
            "<div class=cookie-notice><h1>Cookies</h1><p>we use many of them</div><p>story",
            ["story"],
        ),
    ],
)
def test_full_page_wrapper_is_not_boilerplate(source, blocks):
    page = Page(source)
    assert [text for node, text in page.blocks if page.credits()[node]] == blocks


def test_removes_site_template_using_entropy_only(spark, as_if_large):
    articles = [
        [
            "Introduction",
            *(make_sentence(100 * page_id + k) for k in range(4, 5 + page_id % 3)),
        ]
        for page_id in range(30)
    ]
    articles += [articles[0]] * 30
    rows = [
        (
            page_id,
            f"https://Site.example/{page_id}",
            make_non_semantic_page(page_id, blocks),
        )
        for page_id, blocks in enumerate(articles)
    ]
    pages_df = make_df(
        spark, [*rows, (99, "//other.example", rows[0][2])], PAGES_SCHEMA
    )
    actual = dict(
        collect_rows(extract_main_text(pages_df, trust_markup=False).drop("url"))
    )
    assert "Home News" in actual.pop(99)
    assert actual == {
        page_id: "\n\n".join(blocks) for page_id, blocks in enumerate(articles)
    }


def test_content_shared_by_few_pages_of_large_site_is_not_boilerplate(spark):
    rows, expected = [], {}
    for page_id in range(3000):
        blocks = [make_sentence(page_id)]
        article = f"<p>{make_sentence(page_id)}</p>"
        if page_id < 5:
            blocks += ["Installation", str(100 + page_id), str(200 + page_id)]
            article += f"<h2 id=installation>Installation</h2><table><tr><td>{100 + page_id}<td>{200 + page_id}</table>"
        rows.append(
            (
                page_id,
                f"//site.example/{page_id}",
                f"<article>{article}<div>Tell your friends</div></article>",
            )
        )
        expected[page_id] = "\n\n".join(blocks)
    assert (
        dict(
            collect_rows(
                extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).drop("url")
            )
        )
        == expected
    )


def test_keeps_numbers_inside_article_element(spark):
    template = "<article><p>{}<table><tr><td>{}<td>{}</table></article>"
    articles = [
        (make_sentence(page_id), str(100 + page_id), f"{page_id} kg")
        for page_id in range(30)
    ]
    rows = [
        (page_id, f"//site.example/{page_id}", template.format(*blocks))
        for page_id, blocks in enumerate(articles)
    ]
    actual = dict(
        collect_rows(extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).drop("url"))
    )
    assert actual == {
        page_id: "\n\n".join(blocks) for page_id, blocks in enumerate(articles)
    }


def test_article_duplicated_across_layouts_counts_once_in_site_size(spark):
    layouts = [
        f"<div>{{}}</div><div>Tell your friends</div><{tag}>"
        for tag in ("ul", "ol", "dl", "table")
    ]
    rows = [
        (page_id, "//site.example", layout.format(make_sentence(page_id)))
        for page_id in range(2)
        for layout in layouts
    ]
    actual_df = extract_main_text(make_df(spark, rows, PAGES_SCHEMA)).drop("url")
    assert collect_sorted(actual_df) == collect_sorted(
        [(page_id, make_sentence(page_id)) for page_id, _, _ in rows]
    )


def test_falls_back_to_markup_when_site_has_too_few_pages(spark):
    semantic_html = f"""<div class="page has-sidebar"><header><h1>Site</h1></header><div id=cookieNotice>We use cookies</div>
        <article><header><h1>Title</h1></header><p>{make_sentence(1)}<div class="inline-ad">Buy</div><ul><li>point</ul>
        <form><p>Subscribe</form><section id=comments><article><p>First!</article></section></article>
        <div>Elsewhere</div><aside>More</aside></div>"""
    plain_html = f"<div><a href=/>Home</a> <a href=/b>News</a></div><div><p>{make_sentence(2)} <a href=x>link</a></div>"
    expected = {
        semantic_html: f"Title\n\n{make_sentence(1)}\n\npoint",
        plain_html: f"{make_sentence(2)} link",
        "<div>" * 3000 + "deep": "deep",
        "<p>many" * 30_000: "\n\n".join(["many"] * 30_000),
    } | dict.fromkeys([None, "", "<nav>only a menu</nav>"], "")
    rows = [
        (page_id, f"http://{page_id}.example", source)
        for page_id, source in enumerate(expected)
    ]
    rows += [rows[0], (None, None, plain_html), (1, "no host", "<p>many" * 30_000)]
    actual_df = extract_main_text(
        make_df(spark, rows, PAGES_SCHEMA).selectExpr(
            "*", "'mine' AS site", "'old' AS text"
        )
    )
    assert collect_sorted(actual_df) == collect_sorted(
        [(page_id, url, "mine", expected[source]) for page_id, url, source in rows]
    )


def test_extracts_articles_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = {
        row["page_id"]: (row["text"], row["n_chars"])
        for row in records(queries.page_texts(spark, data_dir))
    }
    for page in records(queries.read(spark, data_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        assert actual[page["page_id"]] == (text, len(text))
