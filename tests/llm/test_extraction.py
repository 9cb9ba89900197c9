"""Tests for wrapper induction and main text extraction. All pages are synthetic."""

from __future__ import annotations

import re
from html import unescape
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.article import find_article_blocks
from starloom.llm.extraction import extract_main_text, infer_wrappers
from starloom.llm.queries import page_texts
from starloom.llm.wrappers import (
    MOST_TERMS,
    dumps,
    generalise,
    infer_wrapper,
    loads,
    read_page,
)
from tests.compare import assert_rows, rows
from tests.llm.samples import make_corpus_df, prose, read_rows

COOKIE_NOTICE = "This site stores small files on your machine, and by reading on you agree to all of that."
# Each layout is a tuple of HTML templates: (page, paragraph, reader comment).
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
        "</header>{body}<div class='inline-ad'>{advert}</div><footer>{fixed}</footer></article>"
        "<section id=comments>{comments}</section></main><aside>{advert}</aside>"
        "<form><label>{fixed}</label></form>",
        "<p>{}",
        "<article><b>{}</b><p>{}</p></article>",
    ),
    "named": (
        "<div class='page has-sidebar'><div id=topMenu>{menu}</div>{notice}<div class=post>"
        "<h1 class=title>{title}</h1><div class=entry-content>{body}</div></div>"
        "<div class=comment-list>{comments}</div><div class=sidebar>{advert}</div></div>",
        "<p>{}</p>",
        "<div class=comment><h4>{}</h4>{}</div>",
    ),
    "meaningless names": (
        "<div class=k1>{menu}</div>{notice}<div class=k2><div class=k3><h1>{title}</h1>{body}"
        "<div class=k4><p>Note<p>{fixed}</div><ul class=k5>{menu}</ul></div>"
        "<div class=k6><h3>Your views</h3>{comments}</div></div><div class=k8>{advert}</div>",
        "<p>{}</p>",
        "<div class=k7><span>{}</span><p>{}</p></div>",
    ),
    "comments beside the body": (
        "<div class=k1>{menu}</div><div class=k2><h1>{title}</h1><div class=k3>{body}</div>"
        "{comments}</div><div class=k4>{fixed}</div>",
        "<div class=k5>{}</div>",
        "<div class=k6><div class=k7>{}</div><div class=k8>{}</div></div>",
    ),
    "bare": (
        "<div>{menu}</div>{notice}<div>{advert}</div><div><h1>{title}</h1>{body}</div>"
        "<div>{comments}</div><div>{fixed}</div>",
        "<div>{}</div>",
        "<div><a href=u>{}</a><p>{}</p></div>",
    ),
    "table": (
        "<table><tr><td colspan=3>{fixed}<tr><td>{menu}<td><h2>{title}</h2>{body}<td>{advert}"
        "<tr><td>{fixed}</table>",
        "{}<br><br>",
        "",
    ),
    "numbered names": (
        "<div id=b10>{menu}</div><div id=b11><div class=c12>{advert}</div><div class=c13>"
        "<h1 class=c14>{title}</h1>{body}<div class=c15><h3>{count} replies</h3>{comments}</div>"
        "</div></div><div id=b12>{fixed}</div>",
        "<p class=c16>{}</p>",
        "<div class=c17><b>{}</b> {}</div>",
    ),
    "one name for all": (
        "<div class=box>{menu}</div><div class=box><h1>{title}</h1>{body}</div>"
        "<div class=box>{advert}</div><div class=box><h4>Said</h4><ol>{comments}</ol></div>",
        "<p>{}</p>",
        "<li><i>{}</i><p>{}</li>",
    ),
    "names that change": (
        "<div class=a{salt}>{menu}</div><div class=b{salt}><h1>{title}</h1>{body}</div>"
        "<div class=c{salt}>{comments}</div><div class=d{salt}>{advert}</div>",
        "<p>{}</p>",
        "<div class=e><h5>{}</h5><p>{}</p></div>",
    ),
    "sections": (
        "<form><div class=x1>{menu}</div><div class=x2><div class=x3><h1>{title}</h1></div>"
        "<div class=x4>{body}</div></div><div class=x5>{fixed}</div></form>",
        "<section><p>{}</p></section>",
        "",
    ),
}
MALFORMED_HTML = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <li> <td> </ul> <h1> </h2> <br> <nav> <article> <dt> <dd> <!-- < &lt"
        " <script> <section> </section> <a=' one two".split()
        + ["<div class=a>", "<a href=x>", "<div class=a>x</div><div class=b>y</div>"]
    ),
    max_size=40,
).map("".join)


def site(layout, n_pages):
    rng, (page_template, paragraph_template, comment_template) = (
        Random(layout),
        LAYOUTS[layout],
    )
    for _ in range(n_pages):
        title = prose(rng, 5)
        blocks = [prose(rng, 40) for _ in range(rng.randint(1, 12))]
        authors = prose(rng, rng.randint(0, 9)).split()
        comments = [
            comment_template.format(author, prose(rng, 45)) for author in authors
        ]
        html = page_template.format(
            title=title,
            body="".join(map(paragraph_template.format, blocks)),
            menu="".join(
                f"<li><a href=/>{prose(rng, 2)}</a>" for _ in range(rng.randint(3, 7))
            ),
            notice=rng.choice(["", f"<div><p>{COOKIE_NOTICE}</p></div>"]),
            fixed=COOKIE_NOTICE,
            advert=prose(rng, 25),
            comments="".join(comments),
            count=len(comments),
            salt=rng.getrandbits(30),
        )
        yield html, "\n".join([title, *blocks])


def infer_wrapper_from_pages(*pages):
    return infer_wrapper(read_page(html)[0] for html in pages)


def extract_main_texts(pages):
    wrapper = loads(dumps(infer_wrapper_from_pages(*pages)))
    return [
        "\n".join(
            blocks[index] for index in find_article_blocks(generalise(wrapper, page))
        )
        for page, blocks in map(read_page, pages)
    ]


@pytest.mark.parametrize(
    ("pages", "pattern"),
    [
        (["<td></td>", "<nav></nav><td></td>"], "page[nav!? td]"),
        (
            ["<tr></tr><div></div>", "<tr></tr><tr></tr><tr></tr><div></div>"],
            "page[tr+ div]",
        ),
        (
            ["<dt><dd>", "<dt><dd><dt><dd>", "<dt><dd><dt><dd><dt><dd>"],
            "page[(dd? dt?)+]",
        ),
        (["<div><li><li></div>", "<div></div>"], "page[div[li*]]"),
    ],
)
def test_tag_mismatches_become_optionals_and_repetitions(pages, pattern):
    assert infer_wrapper_from_pages(*pages).pattern() == pattern


def test_text_mismatches_become_slots():
    label, value = infer_wrapper_from_pages("<dt>Price<dd>5", "<dt>Price<dd>7").parts
    assert label.literal is not None and value.literal is None


@given(st.lists(MALFORMED_HTML, min_size=1, max_size=5), MALFORMED_HTML)
def test_alignment_preserves_all_blocks_for_any_page_and_wrapper(host_pages, html):
    def collect_block_indices(term):
        return [
            *(term.blocks or ()),
            *(block for part in term.parts for block in collect_block_indices(part)),
        ]

    page, blocks = read_page(html)
    aligned_wrapper = generalise(
        loads(dumps(infer_wrapper_from_pages(*host_pages))), page
    )
    assert sorted(collect_block_indices(aligned_wrapper)) == list(range(len(blocks)))
    article_indices = find_article_blocks(aligned_wrapper)
    assert article_indices == sorted(set(article_indices))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages = dict(site(layout, 40))
    assert extract_main_texts(pages) == list(pages.values())


def test_handles_host_with_mixed_layouts():
    pages = {html: text for layout in LAYOUTS for html, text in site(layout, 12)}
    assert extract_main_texts(pages) == list(pages.values())


@pytest.mark.parametrize("layout", ["semantic", "named", "sections"])
@pytest.mark.parametrize("count", [1, 2])
def test_descriptive_markup_needs_only_one_or_two_pages(layout, count):
    pages = dict(site(layout, count))
    assert extract_main_texts(pages) == list(pages.values())
    assert extract_main_texts([*pages] * 5) == [*pages.values()] * 5


def test_page_missing_article_element_returns_empty_text():
    pages = dict(site("meaningless names", 9))
    html_without_article = re.sub(
        "<div class=k3>.*<div class=k6>", "<div class=k6>", next(iter(pages))
    )
    assert extract_main_texts([html_without_article, *pages]) == ["", *pages.values()]


def test_extracts_full_body_split_by_ads():
    blocks = [prose(Random(n_words), n_words) for n_words in (200, 20, 30)]
    html = "<div class=ad>Buy</div>".join(
        f"<div class=story><p>{text}</div>" for text in blocks
    )
    assert extract_main_texts([html]) == ["\n".join(blocks)]


def test_converts_article_markup_to_plain_text():
    html = """<TITLE>no</TITLE><script>a = "</p><p>no"</script><Article data-x="a>b"><h1>A &amp;amp;
        B</h1><!-- <p>no --><p>un<b>broken</b> 1 < 2 &#233;&eacute;<br>next <a href=x>link</a>
        <ul><li>one<li>two</ul><p hidden>no<table><tr><td>a<td>b<tr><td>c<td>d</table><p>cut <i"""
    expected = "A &amp; B\nunbroken 1 < 2 éé\nnext link\none\ntwo\na\nb\nc\nd\ncut"
    assert extract_main_texts([html]) == [expected]


@pytest.mark.parametrize("opening", ["<div>", "<div class=story>"])
@pytest.mark.parametrize(
    "furniture", ["nav", "aside", "form", "div class=ad", "div hidden"]
)
def test_removes_boilerplate_at_any_depth(opening, furniture):
    blocks = [prose(Random(seed), 20) for seed in range(150)]
    boilerplate = f"<{furniture}>Buy</{furniture.split()[0]}>"
    html = "<article>" + "".join(opening + block + boilerplate for block in blocks)
    assert extract_main_texts([html]) == ["\n".join(blocks)]


@pytest.mark.parametrize("depth", [47, 48, 5000])
def test_deeply_nested_article_ends_at_its_closing_tag(depth):
    blocks = [prose(Random(n_words), n_words) for n_words in (200, 20, 30)]
    body = "<div>{}</div><p>{}</p><p>{}</p>".format(*blocks)
    html = "<div>" * depth + f"<article><h1>Title</h1>{body}</article><nav>Home</nav>"
    assert extract_main_texts([html]) == ["\n".join(["Title", *blocks])]


@pytest.mark.parametrize(
    "reply", ["<div>", "<div class=reply>", "<div class=reply><article>"]
)
@pytest.mark.parametrize("depth", [0, 60])
def test_excludes_deeply_nested_comments_from_article(reply, depth):
    first = prose(Random(1), 40)
    last = prose(Random(2), 40)
    thread = f"{reply}Agreed" * 2000 + "</div>" * 2000 + "<p>A later comment</p>"
    html = (
        f"<article><p>{first}</p><div id=comments>{thread}</div><p>{last}</p></article>"
    )
    assert extract_main_texts(["<div>" * depth + html]) == [f"{first}\n{last}"]


def test_handles_edge_case_pages_and_host_with_only_duplicates(spark):
    html, text = next(site("semantic", 1))
    blocks = [prose(Random(seed), 5) for seed in range(20_000)]
    cases = [
        *[(1, "http://copies.invalid/a", html, text)] * 5,
        (None, None, html, text),
        (2, "no url at all", None, ""),
        (3, "http://b.invalid", "", ""),
        (4, "http://b.invalid", "plain words", "plain words"),
        (4, "http://b.invalid", f"&#{'9' * 5000};", "\ufffd"),
        (5, "http://c.invalid", "<nav>only a menu</nav>", ""),
        (6, "http://d.invalid", "<div>" * 50_000 + "deep", "deep"),
        (
            7,
            "http://e.invalid",
            "".join(f"<div id=n{block}>{block}</div>" for block in blocks),
            "\n".join(blocks),
        ),
    ]
    result_df = extract_main_text(
        make_corpus_df(spark, "pages", [case[:3] for case in cases])
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in cases])


def test_wrappers_are_partition_independent_and_reusable_across_crawls(cluster_like):
    pages = [
        (page_id, f"https://{layout.replace(' ', '')}.invalid/{page_id}", html, text)
        for layout in LAYOUTS
        for page_id, (html, text) in enumerate(site(layout, 40))
    ]
    crawl = [page[:3] for page in pages if page[0] < 30]
    wrappers_df, multi_partition_df = (
        infer_wrappers(make_corpus_df(cluster_like, "pages", crawl, n_partitions))
        for n_partitions in (1, 5)
    )
    assert rows(wrappers_df) == rows(multi_partition_df)
    assert all(
        len([*loads(row.wrapper).walk()]) <= MOST_TERMS for row in wrappers_df.collect()
    )
    unseen_pages = [page for page in pages if page[0] >= 30]
    result_df = extract_main_text(
        make_corpus_df(cluster_like, "pages", [page[:3] for page in unseen_pages]),
        wrappers_df,
    )
    assert_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in unseen_pages]
    )


def make_template_page(rng, template_id, extra_nav_html=""):
    """Build a page whose notice is only identifiable as boilerplate from other pages with the same template."""
    title = prose(rng, 5)
    blocks = [prose(rng, 40) for _ in range(4)]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    html = (
        f"<nav class=m{template_id}><div class=x{rng.getrandbits(30)}></div>{extra_nav_html}</nav>"
        f"<div class=k{template_id}><h1>{title}</h1>{body}<div class=f{template_id}>{COOKIE_NOTICE}</div></div>"
    )
    return html, "\n".join([title, *blocks])


def assert_extracted_texts(spark, pages, wrappers_df=None):
    crawl = [
        (page_id, "http://a.invalid", html) for page_id, (html, _) in enumerate(pages)
    ]
    result_df = extract_main_text(
        make_corpus_df(spark, "pages", crawl), wrappers_df
    ).select("page_id", "text")
    assert_rows(result_df, [(page_id, text) for page_id, (_, text) in enumerate(pages)])


def infer_and_check_wrappers(spark, pages, n_partitions=3):
    """Infer wrappers for a single host and assert that their visit counts sum to the page count."""
    crawl = [
        (page_id, "http://a.invalid", html) for page_id, (html, _) in enumerate(pages)
    ]
    wrappers_df = infer_wrappers(make_corpus_df(spark, "pages", crawl, n_partitions))
    assert sum(loads(row.wrapper).visits for row in wrappers_df.collect()) == len(pages)
    return wrappers_df


def test_infers_multiple_wrappers_when_host_layouts_exceed_wrapper_capacity(
    cluster_like,
):
    rng = Random(1)
    pages = [
        make_template_page(rng, template_id)
        for template_id in range(200)
        for _ in range(3)
    ]
    wrappers_df = infer_and_check_wrappers(cluster_like, pages)
    assert wrappers_df.count() > 1 and rows(wrappers_df) == rows(
        infer_and_check_wrappers(cluster_like, pages, 1)
    )
    assert_extracted_texts(cluster_like, pages)
    assert_extracted_texts(
        cluster_like,
        [make_template_page(rng, template_id) for template_id in range(200)],
        wrappers_df,
    )


def test_counts_pages_with_too_many_terms_or_dynamic_class_names(spark):
    rng = Random(2)
    cells = "".join(f"<div class=c{n}>x</div>" for n in range(30))
    grid = "".join(f"<div class=r{n}>{cells}</div>" for n in range(30))
    pages = [make_template_page(rng, "", grid) for _ in range(4)]
    assert len([*read_page(pages[0][0])[0].walk()]) > MOST_TERMS
    pages += site("names that change", 600)
    assert infer_and_check_wrappers(spark, pages).count() > 1
    assert_extracted_texts(spark, pages)


def test_page_texts_extracts_articles_from_sample_pages(spark, corpus_dir):
    expected = []
    for page_id, url, html in read_rows(corpus_dir, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        text = "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(page_texts(spark, corpus_dir), expected)
