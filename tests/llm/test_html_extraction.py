"""All pages here, including their ads and reader comments, are synthetic test data."""

import html
import random
import re
from collections import Counter
from functools import reduce

import pytest

from tests.llm.samples import random_text, read_rows, with_conflicting_columns
from tripmosaic.llm import html_extraction, queries
from tripmosaic.llm.html_extraction import MAX_TERMS, extract_main_text, infer_wrappers
from tripmosaic.llm.html_tokens import parse
from tripmosaic.llm.layouts import iter_page_nodes, prune_to_template
from tripmosaic.llm.wrappers import GROUP, TEXT, Term, dumps, generalise, loads
from tripmosaic.sources.small import create_small_df

# Descriptive layouts use semantic tags or class names. In opaque layouts, content can only be
# distinguished from boilerplate by comparing pages from the same host.
DESCRIPTIVE_LAYOUTS = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1>"
    "<p>{stamp}</p></header>{start}<aside>{advert}</aside>{rest}<footer>{fixed}</footer></article>"
    "<section id=comments>{comments}</section></main><form><label>{fixed}</label></form>",
    "classes": "<form><div class='page has-sidebar'><div id=topNav>{menu}</div>"
    "<div class=cookie-bar>{fixed}</div><div class=post id=post-{n}><h1>{title}</h1>"
    "<div class=entry>{start}<div class=ad>{advert}</div>{rest}</div>"
    "<div class=comment-list>{comments}</div></div><div class=sidebar><p>{advert}</div></div></form>",
}
OPAQUE_LAYOUTS = {
    "opaque": "<div class=qa>{menu}</div><div class=qb><p>{fixed}</p></div><div class=qc><div class=qd>"
    "<h1>{title}</h1>{start}<div class=qe>Sign up today</div>{rest}<ul class=qh>{menu}</ul></div>"
    "<div class=qf>{comments}</div></div><div class=qg>{advert}</div>",
    "bare": "<div>{menu}</div><div>{fixed}</div><div><h1>{title}</h1>{start}{rest}</div><div>{advert}</div>"
    "<div>{comments}</div><div>{stamp}</div>",
    "table": "<table><tr><td colspan=2>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{start}{rest}"
    "<tr><td>{stamp}</table>",
    "numbered": "<div class=c1>{menu}</div><div class=c2><h2>{title}</h2>{start}<div class=c3>{advert}</div>"
    "{rest}</div><div class=c4>{comments}</div><div class=c5><p>{advert}</div>",
    "rows": "<div class=row>{menu}</div><div class=row><div class=col-8><h1>{title}</h1>{start}{rest}"
    "<div><h3>3 Comments</h3><p>{advert}</div></div><div class=col-4>{advert}</div></div>"
    "<div class=row>{comments}</div><div class=row>{stamp}</div>",
    "apart": "<div class=qa>{menu}</div><div class=qb><h1>{title}</h1></div><div class=qc>{advert}</div>"
    "<div class=qd>{start}{rest}</div><div class=qe>{fixed}</div>",
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(2)
    )


def make_page(layout: str, n: int) -> tuple[str, str]:
    rng = random.Random(n)

    def random_words(min_words: int, max_words: int) -> str:
        return random_text(rng.randrange(10**6), rng.randint(min_words, max_words))

    block_templates = ["<p>{}</p>"] * 5 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    block_templates += [
        "<table><tr><td>{}</table>",
        "<figure><img src=x><figcaption>{}</figure>",
    ]
    title = random_words(3, 8)
    blocks = [random_words(5, 90) for _ in range(rng.randint(3, 9))]
    body = [
        f"<p>{blocks[0]}",
        *(rng.choice(block_templates).format(block) for block in blocks[1:]),
    ]
    comment_template = "<div class=k><div class=l>{}</div><div class=m>{}</div></div>"
    page = layout.format(
        n=n,
        title=title,
        start="".join(body[:2]),
        rest="".join(body[2:]),
        menu="".join(
            f"<li><a href=/{entry}>{random_words(1, 2)}</a></li>"
            for entry in range(rng.randint(3, 7))
        ),
        fixed=random_text(1, 200),
        advert=random_words(5, 15),
        stamp=f"Page {n}",
        comments="".join(
            comment_template.format(random_words(1, 2), random_words(20, 120))
            for _ in range(rng.randint(0, 9))
        ),
    )
    return f"<html><head><title>{title}</title></head><body>{page}", "\n".join(
        [title, *blocks]
    )


def infer_wrapper(*documents: str) -> Term:
    return reduce(generalise, (parse(document)[0] for document in documents))


def as_pattern(term: Term) -> str:
    inner = "[^<]+" if term.label == TEXT else "".join(map(as_pattern, term.parts))
    inner = (
        inner
        if term.label in (TEXT, GROUP)
        else f"<{term.label}>{inner}</{term.label}>"
    )
    return f"(?:{inner}){{{int(not term.optional)},{'' if term.repeated else 1}}}"


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    def build_page(title: str, has_notice: bool, num_records: int) -> str:
        records = "".join(
            f"<header>{title}{n}</header><div>same</div>" for n in range(num_records)
        )
        return f"<main>{title}</main>{'<aside>note</aside>' * has_notice}{records}<footer>end</footer>"

    wrapper = infer_wrapper(
        build_page("a", False, 1), build_page("b", True, 3), build_page("c", False, 2)
    )
    assert re.sub(r"\((#\w+)\)\+", r"\1", str(wrapper)) == (
        "<body><main>#slot</main>(<aside>#literal</aside>)?"
        "(<header>#slot</header><div>#literal</div>)+<footer>#literal</footer></body>"
    )
    assert str(loads(dumps(wrapper))) == str(wrapper)
    marks = {
        node.mark for node in iter_page_nodes(infer_wrapper(build_page("a", False, 1)))
    }
    assert str(
        prune_to_template(infer_wrapper(build_page("b", True, 3)), marks)
    ) == str(infer_wrapper(build_page("b", False, 3)))


@pytest.mark.parametrize("seed", range(20))
def test_wrapper_matches_all_training_pages(seed):
    rng = random.Random(seed)

    def random_elements(depth: int) -> str:
        tags = rng.choices(["div", "nav", "section"], k=rng.randint(1, 4))
        return "".join(
            f"<{tag}>{random_elements(depth - 1) if depth and rng.random() < 0.5 else 'x'}</{tag}>"
            for tag in tags
        )

    documents = [random_elements(1) for _ in range(4)]
    pattern = as_pattern(infer_wrapper(*documents))
    assert all(
        re.fullmatch(pattern, f"<body>{document}</body>") for document in documents
    )


def test_articles_come_back_exactly_from_many_layouts(spark, either_join):
    page_specs = [
        (name, layout, n)
        for name, layout in (DESCRIPTIVE_LAYOUTS | OPAQUE_LAYOUTS).items()
        for n in range(25)
    ]
    page_specs += [
        (f"{name}-alone{n}", layout, n)
        for name, layout in DESCRIPTIVE_LAYOUTS.items()
        for n in range(10)
    ]
    page_specs += [
        (f"{name}-copies", layout, 0) for name, layout in DESCRIPTIVE_LAYOUTS.items()
    ] * 4
    samples = [
        (f"http://{host}.example/{n}", *make_page(layout, n))
        for host, layout, n in page_specs
    ]
    actual = extract_main_text(
        pages(
            spark,
            [(page_id, url, page) for page_id, (url, page, _) in enumerate(samples)],
        )
    ).collect()
    assert len(actual) == len(samples)
    assert [row.url for row in actual if row.text != samples[row.page_id][2]] == []


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages(spark):
    samples = [make_page(OPAQUE_LAYOUTS["opaque"], n) for n in range(30)]
    pages_df = pages(
        spark,
        [(n, "http://site.example/", page) for n, (page, _) in enumerate(samples)],
    )
    train_df = pages_df.filter("page_id < 20")
    wrappers_df = infer_wrappers(train_df)
    assert (
        wrappers_df.collect()
        == infer_wrappers(train_df.repartition(3, "html")).collect()
    )
    actual = extract_main_text(pages_df.filter("page_id >= 20"), wrappers_df).collect()
    assert [row.text for row in sorted(actual)] == [text for _, text in samples[20:]]


def mismatched_page_ids(
    spark, samples: list[tuple[str, str]], train_filter: str = "true"
) -> list[int]:
    pages_df = pages(
        spark,
        [(n, "http://large.example/", page) for n, (page, _) in enumerate(samples)],
    )
    actual = extract_main_text(
        pages_df, infer_wrappers(pages_df.filter(train_filter))
    ).collect()
    assert len(actual) == len(samples)
    return sorted(row.page_id for row in actual if row.text != samples[row.page_id][1])


def layout_with_notice(name: str, num_boxes: int, extra_html: str = "") -> str:
    """Build a layout whose in-article notice can only be detected as boilerplate by comparing pages."""
    article = "<article><h1>{title}</h1>{start}<section><p>Printed on demand</section>{rest}</article>"
    boilerplate = "".join(
        f"<div class=b{box}>box {box}</div>" for box in range(num_boxes)
    )
    return f"<div class={name}>{article}{boilerplate}</div>{extra_html}"


def test_detects_boilerplate_in_rare_layouts_of_large_host(spark, either_join):
    layouts = [
        layout_with_notice(f"l{n}", 40) for n in range(30) for _ in range(3 + n // 10)
    ]
    # This notice appears on three pages, each with a different layout.
    layouts += [
        layout_with_notice("spread", 1, f"<div class=l{n}>more</div>") for n in range(3)
    ]
    samples = [make_page(layout, n) for n, layout in enumerate(layouts)]
    assert len(list(infer_wrapper(*(page for page, _ in samples)).walk())) > MAX_TERMS
    assert mismatched_page_ids(spark, samples) == []


def test_oversized_template_is_preserved_and_applies_to_unseen_pages(spark):
    layout = layout_with_notice("huge", MAX_TERMS // 2, "<div class=only{n}>once</div>")
    assert (
        mismatched_page_ids(
            spark, [make_page(layout, n) for n in range(6)], "page_id < 4"
        )
        == []
    )


def test_splitting_every_host_does_not_change_extracted_text(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "MAX_TERMS", 1)
    test_articles_come_back_exactly_from_many_layouts(spark, None)


def test_extracts_main_text_from_sample_pages(spark, larger_data_dir):
    expected = []
    for page_id, url, page in read_rows(
        larger_data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_main_text(spark, larger_data_dir).collect()) == sorted(
        expected
    )


def test_handles_null_malformed_and_oversized_html(spark):
    lines = [f"line {n}" for n in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        (
            "<P title='a > b'>wo<b>rd</b> &amp;lt;\n\t&#x1F600;&eacute;<BR>next<!-- <p>no --></q>",
            "word &lt; \U0001f600é\nnext",
        ),
        (
            "<p>seen<script>'</p>'</script> too<div hidden>no</div><style>p {}",
            "seen too",
        ),
        ("<p>&#" + "9" * 5_000, "\ufffd"),
        (
            "<header>never closed<article><h1>Title</h1><p>text<article>a reply</article>",
            "Title\ntext",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>" + "<p>".join(lines), "\n".join(lines)),
        ("<p>cut off<a href='" + "<a " * 50_000, "cut off"),
    ]
    rows = [
        (n, f"http://host{n}.example", page) for n, (page, _) in enumerate(cases)
    ] + [(None, None, "<p>x")] * 2
    expected = [(n, text, len(text)) for n, (_, text) in enumerate(cases)] + [
        (None, "x", 1)
    ] * 2
    assert Counter(
        extract_main_text(pages(spark, rows)).drop("url").collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
