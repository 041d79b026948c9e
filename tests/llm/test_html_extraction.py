import html
import re
from itertools import product

import numpy as np
import pytest

from paperloom.llm import queries
from paperloom.llm.boosting import BoostedTrees, BoostingConfig
from paperloom.llm.dom import Forest
from paperloom.llm.html_extraction import (
    decode_tree,
    default_extractor,
    extract_main_text,
    train_extractor,
)
from paperloom.llm.page_layouts import compose_page
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    get_executed_plan,
    prose,
    table,
    with_clashing_columns,
)

ONE, TWO, THREE, OTHER = (
    f"{prose(seed, 25)}. {prose(seed + 10, 25)}." for seed in range(4)
)
LINKS = "<ul><li><a href=/>Home<li><a href=/a>News<li><a href=/b>About us</ul>"

# Synthetic test pages with layouts that do not appear in the training data.
PAGES = [
    (
        f"""<body class="single has-sidebar"><header id=masthead><h1><a>Site</a></h1><nav>{LINKS}</nav></header>
        <div class=cookie-banner>{OTHER}<button>OK</button></div><main><article><header><h1>Title</h1></header>
        <div class=entry-content><p>{ONE}</p><div class="ad-slot">{OTHER}</div><h2>Part</h2><p>{TWO}</p></div>
        <footer>Filed under <a>misc</a></footer></article><section id=comments><h2>Replies</h2>
        <article class=comment><p>{OTHER} {OTHER}</p></article><form><textarea>Say</textarea></form></section></main>
        <aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>""",
        f"Title {ONE} Part {TWO}",
    ),
    (
        f"""<div id=topMenu>{LINKS}</div><div id=wrap><div class=storyBody><h1>Title</h1><p>{ONE}<p>{TWO}
        <ul><li>first point<li>second point</ul><blockquote>{THREE}</blockquote></div>
        <div class=sideBar><h3>More</h3><p>{OTHER}</div></div><div class=site-footer>{OTHER}</div>""",
        f"Title {ONE} {TWO} first point second point {THREE}",
    ),
    (
        f"""<div class=a1>{LINKS}</div><div class=b2><h1>Title</h1><p>{ONE}</p><p>{TWO}</p><p>{THREE}</p></div>
        <div class=c3><a>Terms</a> | <a>Privacy</a></div>""",
        f"Title {ONE} {TWO} {THREE}",
    ),
    (
        f"""<title>no</title><style>p{{}}</style><script>x="</p><p>no"</script><article><!-- <p>no --><![if x]>
        <p>A &amp;amp; B&nbsp;&#233;&#x1F600; un<b>broken</b>\n\t word<br>next</i></span><p hidden>no<p>{ONE}""",
        f"A &amp; B é😀 unbroken word next {ONE}",
    ),
    (
        f"<nav>{LINKS}</nav><article>{f'<p>{ONE}</p>' * 8000}<p>{TWO}</p></article>",
        f"{ONE} " * 8000 + TWO,
    ),
    (
        f"{'<div>' * 5000}<article><h1>Title</h1><p>{'<b>' * 5000}{ONE}</article>",
        f"Title {ONE}",
    ),
    (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    (ONE, ONE),
    ("", ""),
    (None, ""),
]


@pytest.fixture(scope="module")
def extractor(spark):
    return default_extractor(spark)


def test_extracts_article_from_every_sample_page(spark, large_dir):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    actual = {
        row["page_id"]: row
        for row in collect_rows(queries.page_main_texts(spark, large_dir))
    }
    assert actual == {
        page["page_id"]: build_expected_row(page)
        for page in read_table_rows(large_dir, "pages")
    }


def test_handles_unseen_layouts_and_edge_case_pages(spark, extractor):
    cases = [*PAGES, PAGES[0]]
    pages_df = table(
        spark,
        [(None, page, "old") for page, _ in cases],
        "page_id long, html string, text string",
    )
    extracted_df = extract_main_text(with_clashing_columns(pages_df), extractor)
    rows = collect_rows(extracted_df)
    assert [
        row["text"][:600]
        for row, (_, expected) in zip(rows, cases, strict=True)
        if row["text"] != expected
    ] == []
    assert_clashing_columns_preserved(rows)
    assert "Exchange" not in get_executed_plan(extracted_df)
    assert collect_rows(extract_main_text(pages_df.limit(0), extractor)) == []


def test_precision_and_recall_on_held_out_layouts(extractor):
    forest = Forest.parse(compose_page(seed) for seed in range(10**6, 10**6 + 400))
    n_chars = np.array([len(text) for text in forest.texts])
    predicted = np.array(extractor.choose(forest))
    correct_chars = n_chars[predicted & (forest.marked > 0)].sum()
    assert (
        correct_chars >= 0.95 * n_chars[predicted].sum()
        and correct_chars >= 0.95 * n_chars[forest.marked > 0].sum()
    )


def test_decode_tree_finds_optimal_consistent_labeling():
    forest = Forest.parse(["<div>a<p>b</p><div><p>c</p><p></p></div></div>d"])
    nodes = range(len(forest.texts))

    def is_consistent(labeling):
        parents = {forest.parent[node] for node in nodes[1:] if labeling[node]}
        return all(
            labeling[node] == (node in parents)
            for node in nodes
            if not forest.texts[node]
        )

    labelings = np.array(
        list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    )
    for logits in np.random.default_rng(0).standard_normal((200, len(nodes))):
        assert (
            decode_tree(forest, logits)
            == labelings[(labelings @ logits).argmax()].tolist()
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).standard_normal((6000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) != (features[:, 2] > -0.2)
    model = BoostedTrees.fit(
        features[:5000], labels[:5000].astype(float), BoostingConfig(trees=40)
    )
    assert np.mean((model.logits(features[5000:]) > 0) == labels[5000:]) > 0.95


def test_training_requires_non_empty_pages(spark):
    with pytest.raises(ValueError):
        train_extractor(table(spark, [(None,), ("",)], "html string"))
