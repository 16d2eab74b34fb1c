"""Tests for learning and removing per-host templates while preserving article text. All pages are synthetic."""

from collections import Counter, defaultdict
from math import log
from random import Random
from time import process_time

import pytest
from pyspark.sql import functions as F

from loanloom.llm import jobs
from loanloom.llm.dom import UNTITLED_RANK, Page
from loanloom.llm.pruning import ATTENUATION, score_nodes
from loanloom.llm.style_tree import (
    FULL_VARIETY,
    extract_main_text,
    learn_site_styles,
    parse_pages,
)
from tests.llm.support import generate_prose, records, table

PAGES_SCHEMA = "page_id long, url string, html string"

# This template has no semantic markup, so it can only be detected by its repetition across pages.
NON_SEMANTIC_HTML = """<div><div>The Daily Example</div><div><p>Home</p><p>About us</p></div></div>
<div class="k7"><h1>{title}</h1>{paragraphs}<div class="z">Support our work today.</div></div>
<div><p>Everything here is ours, and has been since the day we began.</p><div>Visit {visit}</div></div>"""

SEMANTIC_HTML = """<head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><form><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><!-- ad -->
<div id="cookieNotice">Cookies</div><div class="content-sidebar-wrap"><article><header><h1>A &amp; B</h1></header>
<p><b>One\n  two<br>three<p>F<i>ou</i>r&#33; &lt;p&gt;<span hidden>no</span></p><div class="ad">Buy</div>
<ul><li>Five<li>Six</ul><section id="comments"><article><h1>Nice</h1></article></section></article></div>
<aside>More</aside><div>Elsewhere</div><footer>&copy; Example</footer></form>"""


# SITE_CASES maps markup around an article (a title and paragraphs a, b and c) to the expected text blocks. Like the
# article text, x, y and z vary from page to page, and z is several times as long as the whole article.
STORY = "<h2>{title}</h2><p>{a}<p>{b}<p>{c}</p>"
WHOLE = "{title}|{a}|{b}|{c}"
COMMENT_HTML = "<div class=k2><p>{title}!<p>%s<div><a href=#>Reply</a></div></div>"
SITE_CASES = {
    f'<article class="post comments-open">{STORY}</article>': WHOLE,
    '<div class="story social-policy"><h1>{title}</h1><p>{a}</div><div class=ad>{x}</div>': "{title}|{a}",
    f'<div class="story comments">{STORY}</div><div class=comments>{{z}}</div>': WHOLE,
    f"<form><input name=q><div class=menu>{{x}}</div>{STORY}</form>": WHOLE,
    f"<div>{STORY}<form><p>{{x}}<button>Send</button></form></div>": WHOLE,
    "<article><h1>{title}</h1><section id=binary-search><p>{a}</section><p>{z}</article>": "{title}|{a}|{z}",
    f"<article>{STORY}<section id=cookies><h2>3. Cookies</h2><p>{{x}}</section></article>": WHOLE
    + "|3. Cookies|{x}",
    f"<div>{STORY}<section id=search><h3>Search</h3><p>{{x}}</section></div>": WHOLE
    + "|Search|{x}",
    f"<article>{STORY}<section id=comments><h2>Comments</h2><p>{{x}}</section></article>": WHOLE,
    f"<article>{STORY}<div id=related><h2>Related</h2><ul><li><a>{{x}}</a><li><a>{{y}}</a></ul></div></article>": WHOLE,
    f"<article>{STORY}<div id=search class=widget><h2>Search</h2><p>{{x}}</div></article>": WHOLE,
    f"<article>{STORY}<video><source src=a.mp4><p>{{x}}</p></video></article>": WHOLE,
    "<div><p>{z}<p class=sources><a>{a}</a> <a>{b}</a> <a>{c}</a></div>": "{z}|{a} {b} {c}",
    "<article><p>{a}<ul><li><a>{b}</a><li><a>{c}</a></ul></article>": "{a}|{b}|{c}",
    "<article><p>{a}<p>{b}<p>{c}</article><div>{x}</div>": "{a}|{b}|{c}",
    "<article><p>{a}<p>{b}<p>{c}</article><div>{z}</div>": "{a}|{b}|{c}",
    "<article><p>body</p><div class=comments><h1>Comments</h1><p>{z}</div></article>": "body",
    "<div><h1>{title}</h1><p>{a}</div><div id=comments><h2>Replies</h2><article>{z}</article></div>": "{title}|{a}",
    f"<div>{STORY}</div><div>{COMMENT_HTML % '{x}'}{COMMENT_HTML % '{y}'}</div>": WHOLE,
    f"<ul><li><a>{{x}}</a><li><a>{{y}}</a></ul><div>{STORY}</div>": WHOLE,
    "<header><h1>{x}</h1></header><div><header><h1>{title}</h1></header><div>{a}</div></div>": "{title}|{a}",
    "<article><p>{a}</article><article><p>{b}</article><div><article>{title}</article></div>": "{a}|{b}",
    "<article><h2>Method</h2><p>{a}<table><tr><th>Day<th>Use<tr><td>{b}</table></article>": "Method|{a}|Day|Use|{b}",
    "<header><h1>{title}</h1><p>{x}</header><div class=ad>{z}</div><article></article>": "",
}

# Sites that repeat content on every page, keyed by markup and the page count at which the repetition is detectable.
REPEATED_CONTENT_CASES = {
    (f"<div>{STORY}<p>Subscribe to our letter today.</div>", 20): WHOLE,
    (f"<article>{STORY}<p>Subscribe to our letter today.</article>", 20): WHOLE,
    (
        f"<article>{STORY}<section id=newsletter><h2>Newsletter</h2><p>Join us today.</section></article>",
        2,
    ): WHOLE,
    (f"<p>The Daily Example{STORY}<h3>Follow us</h3><p>We are everywhere.", 6): WHOLE,
    (
        f"<div>The Daily Example</div><div>{STORY}</div><div>All of it is ours.</div>",
        2,
    ): WHOLE,
    (
        "<div>The Daily Example</div><div>{a}</div><div>All of it is ours.</div>",
        2,
    ): "{a}",
    (f"<article>{STORY}<p>The end.</article>", 3): WHOLE + "|The end.",
    (f"<article><p>{'One story. ' * 50}<p>{{title}}</article>", 20): "One story. " * 49
    + "One story.|{title}",
}


def run_extraction(spark, pages: list[tuple[str | None, str | None]]) -> list[dict]:
    pages_df = table(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    parsed_df = parse_pages(
        pages_df.withColumns(
            dict.fromkeys(("shape", "text", "nodes", "dom", "a.b"), F.lit("extra"))
        )
    )
    return records(
        extract_main_text(parsed_df, learn_site_styles(parsed_df)), "page_id"
    )


def test_preserves_articles_and_removes_boilerplate_for_any_host_size(spark):
    rng, pages, expected = Random(4), [], []
    sites = {
        (markup, n_pages): blocks
        for markup, blocks in SITE_CASES.items()
        for n_pages in (1, 2, 20)
    } | REPEATED_CONTENT_CASES
    for host, ((markup, n_pages), blocks) in enumerate(sites.items()):
        for _ in range(n_pages):
            lengths = {
                "title": 20,
                "a": 150,
                "b": 150,
                "c": 150,
                "x": 90,
                "y": 90,
                "z": 1800,
            }
            texts = {
                name: generate_prose(rng, 60)[:length] + "."
                for name, length in lengths.items()
            }
            pages.append((f"https://{host}.example.com/", markup.format(**texts)))
            expected.append(
                (markup, n_pages, blocks.format(**texts).replace("|", "\n\n"))
            )
    assert {
        case[:2]
        for case, row in zip(expected, run_extraction(spark, pages))
        if row["text"] != case[2]
    } == set()


def test_entropy_alone_removes_template_but_keeps_duplicated_articles(spark):
    rng = Random(1)
    articles = [
        [
            generate_prose(rng, 1),
            *(generate_prose(rng, 3) for _ in range(rng.randint(1, 5))),
        ]
        for _ in range(20)
    ]
    for article in articles[1::2]:
        article.append("The end.")
    articles += [[*articles[0], f"Update {i}."] for i in range(40)] + [articles[1]] * 10
    urls = ["https://News.example.com/a", "http://user@news.example.com:80/b"]
    pages = [
        (
            urls[n % 2],
            NON_SEMANTIC_HTML.format(
                title=title, paragraphs="".join(f"<p>{text}" for text in body), visit=n
            ),
        )
        for n, (title, *body) in enumerate(articles)
    ]
    *results, other_host_row = run_extraction(
        spark, [*pages, ("https://other.example.com/", pages[0][1])]
    )
    assert [row["text"] for row in results] == list(map("\n\n".join, articles))
    assert {row["n_template_blocks"] for row in results} == {6} and other_host_row[
        "n_template_blocks"
    ] == 0


def test_removes_small_section_template_regardless_of_host_size(spark):
    rng, url = Random(3), "https://example.com/"
    articles = [(generate_prose(rng, 1), generate_prose(rng, 8)) for _ in range(5)]
    section_pages = [
        (
            url,
            f"<div class=garden>{NON_SEMANTIC_HTML.format(title=title, paragraphs=f'<p>{text}', visit=n)}</div>",
        )
        for n, (title, text) in enumerate(articles)
    ]
    other_texts = [generate_prose(rng, 3) for _ in range(1000)]
    results = run_extraction(
        spark,
        section_pages
        + [(url, f"<div class=story>{text}</div>") for text in other_texts],
    )
    assert [row["text"] for row in results] == [
        *map("\n\n".join, articles),
        *other_texts,
    ]
    assert results[:5] == run_extraction(spark, section_pages)


def test_importances_match_reference_style_tree(spark):
    rng = Random(5)

    def generate_subtree(depth: int) -> str:
        parts = [
            f"<p>{'w' * rng.choice([1, 1, 2, rng.randrange(3, 200)])}</p>"
            for _ in range(rng.randint(1, 3))
        ]
        return "".join(
            parts
            + [
                f"<div>{generate_subtree(depth - 1)}</div>"
                for _ in range(rng.randint(0, depth))
            ]
        )

    pages = [
        (host, generate_subtree(3) + f"{n}")
        for host, n_pages in (("a", 1), ("b", 5), ("c", 60))
        for n in range(n_pages)
    ]
    containers_by_node = defaultdict(list)
    for container in (
        container for host, html in pages for container in Page(html, host).containers
    ):
        containers_by_node[container.key].append(container)

    def compute_importances(containers: list) -> tuple:
        def normalize(information: float) -> float:
            return (
                min(1, information / log(min(n_pages, FULL_VARIETY)))
                if n_pages > 1
                else 1
            )

        n_pages = len(containers)
        layout_counts = Counter(tuple(container.layout) for container in containers)
        block_counts = Counter(
            text for container in containers for text in container.texts
        )
        content = sum(
            len(text) * count * normalize(log(n_pages / count))
            for text, count in block_counts.items()
        )
        presentation = normalize(
            sum(
                count / n_pages * log(n_pages / count)
                for count in layout_counts.values()
            )
        )
        return n_pages, presentation, content / sum(map(len, block_counts.elements()))

    rows_with_duplicates = [
        (0, f"https://{host}/", html) for host, html in pages + pages[::3]
    ]
    styles = learn_site_styles(
        parse_pages(table(spark, PAGES_SCHEMA, rows_with_duplicates))
    ).collect()
    expected = {
        node: pytest.approx(compute_importances(containers), abs=1e-8)
        for node, containers in containers_by_node.items()
    }
    assert {
        row.node: (row.pages, row.presentation, row.content) for row in styles
    } == expected


def test_deep_branch_importance_reflects_descendant_text_and_never_exceeds_parent():
    def make_node(parent: int | None, length: int, content: float) -> dict:
        markup = {
            "parent": parent,
            "tag": "div",
            "credit": 1,
            "title": UNTITLED_RANK,
            "mould": length,
        }
        stats = {
            "pages": 9,
            "length": length,
            "links": 0,
            "records": 0,
            "presentation": 0,
            "content": content,
        }
        return markup | stats | {"repeated": []}

    chain = [
        make_node(0, 4, 0),
        *(make_node(parent, 4, 0) for parent in range(2, 17)),
        make_node(17, 500, 1),
    ]
    root, main, *branch = score_nodes(
        [make_node(None, 0, 1), make_node(0, 900, 1), *chain]
    )
    assert (root.importance, main.importance) == (1, 1)
    assert [node_score.importance for node_score in branch] == pytest.approx(
        [ATTENUATION * 500 / 564] * 17
    )


def test_job_uses_style_tree_to_remove_template(spark, tmp_path, monkeypatch):
    rng = Random(6)
    articles = [(generate_prose(rng, 1), generate_prose(rng, 8)) for _ in range(8)]
    pages = [
        NON_SEMANTIC_HTML.format(title=title, paragraphs=f"<p>{text}", visit=n)
        for n, (title, text) in enumerate(articles)
    ]
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, "https://example.com/", html) for page_id, html in enumerate(pages)],
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def extract_texts() -> list[str]:
        return [
            row["text"]
            for row in records(jobs.html_extraction(spark, str(tmp_path)), "page_id")
        ]

    assert extract_texts() == list(map("\n\n".join, articles))
    monkeypatch.setattr(
        jobs,
        "learn_site_styles",
        lambda parsed_df: learn_site_styles(parsed_df.limit(0)),
    )
    assert all(text.startswith("The Daily Example") for text in extract_texts())


def test_handles_edge_case_pages_and_empty_input(spark):
    url = "https://example.com/"
    long_text = "word " * 100_000 + "end"
    cases = {
        (None, SEMANTIC_HTML): "A & B\n\nOne two three\n\nFour! <p>\n\nFive\n\nSix",
        (url, None): "",
        (url, ""): "",
        ("not a url", "just text"): "just text",
        (url, "<nav>Only a menu</nav>"): "",
        (url, "<div>" * 5000 + long_text): long_text,
    }
    duplicates = [
        ("https://copies.example.com/", "<div>Title</div><div>The only article.</div>")
    ] * 5
    texts = [row["text"] for row in run_extraction(spark, [*cases, *duplicates])]
    assert texts == [*cases.values(), *["Title\n\nThe only article."] * 5]
    assert run_extraction(spark, []) == []


def test_handles_malformed_markup_and_link_lists(spark):
    cases = [
        ("a</div></p>b<hr>c", ["a", "b", "c"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("<![odd[x]]>a<svg><svg>b</svg>c</svg>d<script>e", ["ad"]),
        ("a&#" + "9" * 5000 + ";", ["a�"]),
        (
            "<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><p>See <a>this</a>.",
            ["See this."],
        ),
        ("<p>a <3 b</p><a href='c", ["a <3 b"]),
        ("<p>Fish & chips &amp", ["Fish & chips &"]),
        ("<div class=cookie><button><div>OK</div></div><p>a", ["a"]),
        ("<div><textarea></div>a</textarea></div>b", ["b"]),
        (
            "<p>a <span class=topAd><span>b</span>c</span> <i style='DISPLAY: none'>d</i><b class=comment>e",
            ["a e"],
        ),
        (
            "<article><h2 id=related-work>a</h2><h2 class=related>b</h2></article>",
            ["a"],
        ),
        (
            "<form><div class=menu>a</div><div class=sidebar-wrap><div><h1>b</h1><p>c</div></div></form>",
            ["b", "c"],
        ),
        ("<aside><div><h1>a</h1><p>b</div></aside>c", ["c"]),
    ]
    results = run_extraction(spark, [(None, html) for html, _ in cases])
    assert [row["text"].split("\n\n") for row in results] == [
        blocks for _, blocks in cases
    ]


@pytest.mark.parametrize("markup", ["<a ", '<a b="c>" ', "<!-- ", "<div><main></main>"])
def test_parses_unclosed_markup_in_linear_time(markup):
    start = process_time()
    assert [block.text for block in Page("<p>kept</p>" + markup * 30_000).blocks] == [
        "kept"
    ]
    assert process_time() - start < 10


def test_parser_does_not_raise_on_random_tag_soup():
    rng = Random(2)
    tags = "p div main article h1 li td tr body html form span a br select".split()
    parts = [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{}/>", "<{} class=ad id hidden>")
    ]
    for _ in range(3000):
        Page(
            "".join(
                rng.choices(
                    [*parts, *["x", "<", "&", "<!", "<![", "&#xD800;"] * 3], k=15
                )
            )
        )
