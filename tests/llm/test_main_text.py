"""Test HTML parsing, tree CRF inference and main text extraction on held-out pages. All pages are synthetic."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import prose, with_conflicting_columns
from tripflow.llm.html_tree import parse_page
from tripflow.llm.main_text import (
    extract_main_text,
    label_by_markup,
    load_extractor,
    predict_main_texts,
    save_extractor,
    train_extractor,
)
from tripflow.llm.tables import read_table
from tripflow.llm.tree_crf import Observations, Forest, TreeCrf
from tripflow.sources.local import create_local_dataframe


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b>\n c<p>d<br>e<br> <br>f", ["ab c", "d e", "f"]),
        ("<p>&amp;amp; &lt;p&gt; &#233;&nbsp;1 < 2", ["&amp; <p> é 1 < 2"]),
        ('<script>s="</p><!--"</script><STYLE>p{}</STYLE >a<!-- <p>b -->c', ["ac"]),
        ('<a title="x>y" href=z>a</a><svg><text>b</text></svg><svg/>c', ["ac"]),
        (
            '<p>a<span hidden>b<span>c</span>d</span>e</p><div style="display: none"><p>f</div>g',
            ["ae", "g"],
        ),
        (
            "<ul><li>a<li>b</ul></div></p><table><tr><td>c<td>d<tr><td>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("a<script>never closed <p>b", ["a"]),
        ("a<div class='never closed", ["a"]),
    ],
)
def test_blocks_match_visible_text(html, blocks):
    assert parse_page(html).blocks() == blocks


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    observations = Observations(
        Forest(parents, depths), np.arange(7)[:, None], 7, rng.integers(2, size=7), 2
    )
    model = TreeCrf(rng.normal(size=(7, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((7, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        pairwise_scores = model.pairwise[observations.edges, states[parents], states][
            parents >= 0
        ]
        expected[range(7), states] += np.exp(
            model.unary[range(7), states].sum() + pairwise_scores.sum()
        )
    np.testing.assert_allclose(
        model.marginals(observations), expected / expected.sum(axis=1, keepdims=True)
    )


def make_non_semantic_page(seed: int) -> tuple[str, str]:
    """Return (html, main text) for a page of plain divs, where only position distinguishes comments from content."""
    rng = random.Random(seed)

    def random_text() -> str:
        return prose(rng.random(), rng.choice([2, 25, 60]))

    blocks = [
        prose(seed, 5),
        prose(-seed - 1, 30),
        *(random_text() for _ in range(rng.randint(1, 5))),
    ]
    menu = "<div>" + "<a href=/>Home</a> " * rng.randint(2, 6) + "</div>"
    article = f"<div><h1>{blocks[0]}</h1>{''.join(f'<p>{block}</p>' for block in blocks[1:])}{menu * (seed % 2)}</div>"
    comments = "".join(
        f"<div><div>Reader</div><p>{random_text()}</p></div>"
        for _ in range(rng.randint(0, 5))
    )
    return (
        f"<title>{blocks[0]}</title>{menu}{article}<div>{comments}</div><div>{random_text()}</div>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        *map(make_non_semantic_page, range(60)),
        (None, ""),
        ("<p>unlabelled", None),
    ]
    return train_extractor(
        create_local_dataframe(spark, training_rows, "html STRING, main_text STRING")
    )


def test_extracts_held_out_pages_without_semantic_markup(model):
    pages, expected = zip(*map(make_non_semantic_page, range(100, 200)))
    assert [text for text, _ in predict_main_texts(pages, model)] == list(expected)


def test_load_extractor_preserves_predictions_and_rejects_feature_mismatch(
    spark, model, tmp_path
):
    pages = [make_non_semantic_page(seed)[0] for seed in range(100, 110)]
    save_extractor(spark, model, str(tmp_path / "current"))
    assert list(
        predict_main_texts(pages, load_extractor(spark, str(tmp_path / "current")))
    ) == list(predict_main_texts(pages, model))
    save_extractor(
        spark, TreeCrf(model.unary[1:], model.pairwise), str(tmp_path / "outdated")
    )
    with pytest.raises(ValueError, match="other page features"):
        load_extractor(spark, str(tmp_path / "outdated"))


@settings(max_examples=200)
@given(
    st.lists(
        st.sampled_from(
            "< > / p a h1 li br div svg script hidden = ' !-- &# 9 x".split() + [" "]
        )
    )
)
def test_handles_malformed_html(model, fragments):
    ((text, confidence),) = predict_main_texts(["".join(fragments)], model)
    assert set(filter(None, text.split("\n\n"))) <= set(
        parse_page("".join(fragments)).blocks()
    )
    assert 0.5 <= confidence <= 1


def test_extracts_text_for_every_edge_case_row(spark, model):
    page, text = make_non_semantic_page(200)
    long_page = page.replace("</h1>", f"</h1>{'<p>More of the story.</p>' * 20_000}")
    rows = [
        (1, None),
        (2, ""),
        (None, page),
        (None, page),
        (3, "<div>" * 3000),
        (4, long_page),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "page_id BIGINT, html STRING")
    )
    pages_df = pages_df.withColumnRenamed("id", "text")
    long_text = text.replace("\n\n", "\n\n" + "More of the story.\n\n" * 20_000, 1)
    expected = [(1, ""), (2, ""), (None, text), (None, text), (3, ""), (4, long_text)]
    assert_rows_equal(
        extract_main_text(pages_df, model).select("page_id", "text"), expected
    )
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled pages"):
        train_extractor(label_by_markup(pages_df.limit(2)))


def test_model_trained_on_markup_labels_generalizes_to_held_out_pages(
    spark, corpus_dir
):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages_df = read_table(spark, corpus_dir, "pages")
    extractor = train_extractor(label_by_markup(pages_df.filter("page_id % 2 = 0")))
    held_out_df = pages_df.filter("page_id % 2 = 1")
    expected = [
        (page_id, extract_article_text(html))
        for page_id, _, html in to_sorted_rows(held_out_df)
    ]
    assert_rows_equal(
        extract_main_text(held_out_df, extractor).select("page_id", "text"), expected
    )
