from __future__ import annotations

import html
import random
import re
from itertools import combinations

from tests.helpers import to_multiset
from tests.llm.corpus import documents, prose
from tidewatch.llm import queries
from tidewatch.llm.main_text import (
    find_best_region,
    label_by_markup,
    learn_weights,
    extract_main_text,
)
from tidewatch.llm.markup import WORD_KINDS

PAGES_SCHEMA = "page_id long, html string"
# All pages in this file are synthetic test data.
FIRST = prose(1, 60)
SECOND = prose(2, 45)
NOISE = prose(3, 30)
ARTICLE_HTML = f"<p>{FIRST}</p>\n<p>{SECOND}</p>"
MENU_HTML = "".join(
    f"<div><a href='/{word}'>{word}</a></div>" for word in NOISE.split()
)
TEASERS_HTML = "<ul>" + f"<li><a href='/more'>{prose(4, 9)}</a></li>" * 8 + "</ul>"


def reference_article_text(page: str | None) -> str:
    inner_html = "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL))
    blocks = (
        " ".join(html.unescape(block).split())
        for block in re.split("<[^>]*>", inner_html)
    )
    return "\n".join(filter(None, blocks))


def extract_sample_texts(spark, corpus_dir, samples: list[str | None]) -> list[str]:
    weights = learn_weights(
        label_by_markup(queries.read_corpus_table(spark, corpus_dir, "pages"))
    )
    assert all(
        (weight > 0) == (kind in WORD_KINDS) for (kind, _), weight in weights.items()
    )
    pages = documents(spark, enumerate(samples), PAGES_SCHEMA)
    return [
        text
        for _, text in sorted(
            pages.select("page_id", extract_main_text(weights)).collect()
        )
    ]


def test_page_texts_returns_article_text(spark, corpus_dir, corpus_duck):
    assert to_multiset(queries.page_texts(spark, corpus_dir)) == to_multiset(
        (page_id, url, reference_article_text(page), len(reference_article_text(page)))
        for page_id, url, page in corpus_duck.sql("FROM pages").fetchall()
    )


def test_extracts_same_article_from_unseen_layouts(spark, corpus_dir):
    layouts = [
        f"<div>{TEASERS_HTML}{ARTICLE_HTML}{TEASERS_HTML}</div><div class=content>Only a few words</div>",
        f"<table><tr><td>{TEASERS_HTML}</td><td>{ARTICLE_HTML}</td></tr></table><div>{MENU_HTML}{NOISE}</div>",
        f"<div id=main><header>{NOISE}</header>{ARTICLE_HTML}{TEASERS_HTML}</div>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><div>Made by us</div>{MENU_HTML}</div>",
        f"<header>{NOISE}</header><main>{ARTICLE_HTML}</main><aside>{NOISE}</aside><p>{NOISE}</p>",
        f"<div class='post has-sidebar'>{ARTICLE_HTML}<ol id=comments><li><article>{NOISE * 9}</ol></div>",
        f"<article><p>{FIRST}<div class=ad-slot><div>{NOISE}</div>{MENU_HTML}</div><p>{SECOND}",
        f"<main><article>{ARTICLE_HTML}</article><article>{NOISE}</article><div>{NOISE}</div></main>",
        f"<FORM><div class=cookie-notice>{NOISE}</div><MAIN>{ARTICLE_HTML}</MAIN>{NOISE}</FORM>",
        f"<title>{NOISE}</title><script>'</p>{NOISE}'</script><!--<p>{NOISE}-->{ARTICLE_HTML}<style>p",
        f"<article title='a > b'>{ARTICLE_HTML}<p hidden>{NOISE}</p><form><p>{NOISE}</form></article>",
    ]
    assert extract_sample_texts(spark, corpus_dir, layouts) == [
        f"{FIRST}\n{SECOND}"
    ] * len(layouts)


def test_extracts_full_article_from_boilerplate_like_wrapper(spark, corpus_dir):
    with_ad = f"<p>{FIRST}</p><div class=ad>{NOISE}</div><p>{SECOND}</p>"
    layouts = [
        f"<form><nav>{MENU_HTML}</nav><article>{with_ad}</article><footer>{NOISE}</footer></form>",
        f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></form><div>Made by us</div>",
        f"<div class='content-sidebar-wrap'>{ARTICLE_HTML}<div class=sidebar>{NOISE}</div></div>",
        f"<article class='post tag-social'>{with_ad}</article><div>{NOISE}</div>",
        f"<form><div class=content-sidebar-wrap><article class=tag-social>{with_ad}</article>",
        f"<div class=widget><p>{FIRST}</p></div><div class=widget><p>{SECOND}</p></div>",
        f"<header>left open<article>{ARTICLE_HTML}</article>",
    ]
    assert extract_sample_texts(spark, corpus_dir, layouts) == [
        f"{FIRST}\n{SECOND}"
    ] * len(layouts)


def test_boilerplate_words_have_learned_weight_and_never_outscore_main_text(spark):
    page = f"<p>short text</p><aside>{NOISE * 500}</aside>"
    pages = documents(spark, [(page, "short text")], "html string, label string")
    trained, untrained = (
        learn_weights(df, "html", "label") for df in (pages, pages.limit(0))
    )
    assert (
        0
        < trained["furniture word", "unmarked"]
        < untrained["furniture word", "unmarked"]
    )
    assert set(
        pages.select(extract_main_text(trained), extract_main_text(untrained)).first()
    ) == {"short text"}


def test_handles_html_entities_whitespace_and_malformed_or_long_pages(
    spark, corpus_dir
):
    cases = {
        "<p> a\n <b>b</b>old &lt;i&gt; &amp;amp; &#x1F600; <br/>1 < 2": "a bold <i> &amp; 😀\n1 < 2",
        "no markup": "no markup",
        f"<p class=notice>left open<p>a &#{'9' * 5000}; b": "a \ufffd b",
        "cut off <a href='": "cut off",
        "<div>" * 20_000
        + "<p>many words</p>" * 20_000: "\n".join(["many words"] * 20_000),
        "<nav>menu</nav>": "",
        "": "",
        None: "",
    }
    assert extract_sample_texts(spark, corpus_dir, list(cases)) == list(cases.values())


def test_training_labels_change_extracted_text(spark):
    page = "<div>one two</div><div>three</div><div>four</div>"
    labelled_rows = [(page, "one two\nthree\nfour")] * 50 + [(None, None)]
    pages = documents(spark, labelled_rows, "html string, label string")
    trained, untrained = (
        learn_weights(df, "html", "label") for df in (pages, pages.limit(0))
    )
    actual = (
        pages.filter("html IS NOT NULL")
        .select(extract_main_text(trained), extract_main_text(untrained))
        .first()
    )
    assert tuple(actual) == ("one two\nthree\nfour", "one two")


def test_find_best_region_returns_maximum_subarray():
    rng = random.Random(0)
    for _ in range(200):
        scores = [rng.randint(-4, 3) for _ in range(rng.randint(0, 12))]
        sums = [
            sum(scores[start:end])
            for start, end in combinations(range(len(scores) + 1), 2)
        ]
        assert sum(scores[find_best_region(scores)]) == max([0, *sums])
    assert find_best_region([2, -2, 2]) == slice(0, 1)
