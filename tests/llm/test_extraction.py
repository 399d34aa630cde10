"""Test main-text extraction on synthetic sites, and the suffix array against a naive sort."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.helpers import bag
from tests.llm.corpus import random_text
from tillhouse.llm.extraction.main_text import extract_main_text
from tillhouse.llm.extraction.markup import parse_page
from tillhouse.llm.extraction.suffixes import find_shared_substrings, build_suffix_array


def extract(spark, rows, **options):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns = dict.fromkeys(("host", "slice", "text", "page"), lit("mine"))
    return extract_main_text(
        pages_df.withColumns(conflicting_columns), **options
    ).collect()


def make_html_paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@given(st.lists(st.integers(0, 2)), st.integers(2, 9))
def test_suffix_array_is_sorted_to_requested_depth(tokens, depth):
    suffix_array, ranks = build_suffix_array(np.array(tokens, int), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and prefixes == sorted(
        prefixes
    )
    assert ranks.tolist() == [prefixes.index(prefix) + 1 for prefix in prefixes]


@given(st.lists(st.lists(st.integers(0, 1), max_size=12)))
def test_shared_substring_is_counted_once_per_page(pages):
    pages_by_ngram = defaultdict(set)
    for page_id, page in enumerate(pages):
        for start in range(len(page) - 2):
            pages_by_ngram[tuple(page[start : start + 3])].add(page_id)
    tokens = np.array([token for page in pages for token in page], int)
    page_ids = np.array(
        [page_id for page_id, page in enumerate(pages) for _ in page], int
    )
    starts, counts = find_shared_substrings(tokens, page_ids, 3, 2)
    actual = {
        tuple(tokens[start : start + 3]): count for start, count in zip(starts, counts)
    }
    assert actual == {
        ngram: len(ids) for ngram, ids in pages_by_ngram.items() if len(ids) > 1
    }


HTML_FRAGMENTS = "< > </ <p> </p> <li> <b> <td> <![ <!-- &# x <article> </div>".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    page = parse_page("".join(fragments))
    assert all(block == " ".join(block.split()) != "" for block in page.blocks)


MARKUP_CASES = {
    None: "",
    "": "",
    "no tags &amp; all": "no tags & all",
    "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- c -->": "",
    "<p> a\n\t<b>b</b>c&nbsp;&#233; <br>d<p>&lt;e&gt;<ul><li>f<li>g</ul>": "a bc é\nd\n<e>\nf\ng",
    "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><form>f</form><footer>e": "a",
    "<div class='cookieBar'>c</div><p>a<span hidden>h</span></p><div id=comments><p>r</div>": "a",
    "x<article><header><h1>T</h1>by</header><p>a<div class=ad>b</div><article>r</article>": "T\na",
    "<article><p>a teaser for another</article><article><h1>T</h1><p>a</article>": "T\na",
    "<div><h1>T</h1><p>the whole text</div><div><article>a remark</article>": "T\nthe whole text",
    "<article class=with-comments><h1>T</h1><h2><a>part</a></h2><p>a</article>x": "T\npart\na",
    "<form><div class=has-sidebar><h1>T</h1><p>the text<div class=sidebar>s": "T\nthe text",
    "<div><a>Home</a> | <a>About</a></div><p><a>all link</a></p>": "all link",
    "<div>" * 5000 + "deep": "deep",
    make_html_paragraphs(*["same words"] * 20_000): "\n".join(["same words"] * 20_000),
}


def test_pages_without_host_use_markup_rules_only(spark):
    rows = [
        (page_id or None, None, html) for page_id, html in enumerate(MARKUP_CASES)
    ] * 2
    expected = [
        (page_id or None, None, text, 0)
        for page_id, text in enumerate(MARKUP_CASES.values())
    ] * 2
    assert bag(extract(spark, rows)) == bag(expected)


@pytest.mark.parametrize("slice_bytes", [30_000, 10**7])
def test_removes_unmarked_template_but_keeps_quotations_and_duplicates(
    shuffling_spark, slice_bytes
):
    header, footer, notice, quotation = (random_text(seed, 20) for seed in "abcd")
    layouts = {
        "flat": lambda body: make_html_paragraphs(header, *body, footer),
        "nested": lambda body: f"<div>{header}</div><div>{make_html_paragraphs(*body)}</div><div>{body[0][::-1]}",
        "marked": lambda body: f"<article>{make_html_paragraphs(body[0], notice, *body[1:])}</article>",
    }
    rows, expected = [], []
    for host, layout in layouts.items():
        for n in range(90):
            body = [
                random_text(n, 30),
                *[quotation] * (n % 3 == 0),
                random_text(f"{n}b", 60),
            ]
            rows.append((len(rows), f"https://{host}.example/{n}", layout(body)))
            expected.append("\n".join(body))
    for n in range(12):
        body = [header, random_text("copied", 200), f"Edition {n}"]
        rows.append(
            (len(rows), "//mirror.example", f"<article>{make_html_paragraphs(*body)}")
        )
        expected.append("\n".join(body))

    actual = sorted(extract(shuffling_spark, rows, slice_bytes=slice_bytes))
    assert [row.text for row in actual] == expected
    assert actual[0].n_template_chars == len(header + footer)


def site(host, pages):
    return [
        (page_id, f"https://{host}/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]


@pytest.mark.parametrize(
    "layout", ["{}", "<nav>Home</nav><div>{}</div>"], ids=["flat", "nested"]
)
def test_removes_per_section_templates_on_large_host(shuffling_spark, layout):
    articles = [[random_text(n, 30), random_text(f"{n}b", 60)] for n in range(300)]
    articles += [
        [random_text("lead", 30), random_text("copied", 200), f"Edition {n}"]
        for n in range(6)
    ]
    pages = [
        layout.format(
            make_html_paragraphs(
                random_text(f"top{n % 10}", 20), *body, random_text(f"end{n % 10}", 20)
            )
        )
        for n, body in enumerate(articles)
    ]
    actual = sorted(
        extract(shuffling_spark, site("hot.example", pages), slice_bytes=30_000)
    )
    assert [row.text for row in actual] == ["\n".join(body) for body in articles]


def test_removes_notice_repeated_in_every_article_on_small_host(spark):
    articles = [(random_text(n, 30), random_text(f"{n}b", 60)) for n in range(5)]
    notice = random_text("notice", 20)
    pages = [
        f"<article>{make_html_paragraphs(lead, notice, rest)}</article>"
        for lead, rest in articles
    ]
    actual = sorted(extract(spark, site("small.example", pages)))
    assert [row[2:] for row in actual] == [
        ("\n".join(body), len(notice)) for body in articles
    ]


def test_keeps_shared_quotation_on_host_with_only_three_articles(spark):
    articles = [(random_text("quotation", 20), random_text(n)) for n in range(3)]
    pages = [f"<article>{make_html_paragraphs(*body)}</article>" for body in articles]
    actual = sorted(extract(spark, site("tiny.example", pages)))
    assert [row.text for row in actual] == ["\n".join(body) for body in articles]


@pytest.mark.parametrize("slice_bytes", [200, 5000, 10**7])
def test_page_counts_are_exact_regardless_of_slice_size(spark, slice_bytes):
    three_page_block = random_text("on three", 20)
    two_page_block = random_text("on two", 20)
    texts = [
        [
            random_text(n),
            *[three_page_block] * (n < 3),
            *[two_page_block] * (n in (3, 4)),
        ]
        for n in range(40)
    ]
    texts += [texts[0], texts[3]] * 4
    pages = site("thin.example", [make_html_paragraphs(*blocks) for blocks in texts])
    actual = sorted(extract(spark, pages, slice_bytes=slice_bytes))
    expected = [
        "\n".join(block for block in blocks if block != three_page_block)
        for blocks in texts
    ]
    assert [row.text for row in actual] == expected


def test_empty_input_returns_no_rows(spark):
    assert extract(spark, []) == []
