import random
from itertools import product

import numpy as np
import pytest

from panelspark.llm.crf import FeatureSequence, SequenceBatch, Crf
from panelspark.llm.html_blocks import leaf_blocks
from panelspark.llm.html_extraction import extract_articles, train_extractor
from tests.llm.support import create_documents_df, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, collect_rows

SCHEMA = "page_id long, url string, html string"


def made_up_page(seed):
    """Return a synthetic HTML page and its article text. Odd seeds use semantic tags, even seeds only class names."""
    rng = random.Random(seed)

    def random_text(max_words):
        return " ".join(
            generate_text(rng.randrange(10**9), rng.randint(2, max_words)).split()
        )

    def render(tag, css_class, inner_html, probability=0.7):
        markup = (
            f"<{tag}>{inner_html}</{tag}>"
            if seed % 2 and tag
            else f'<div class="{css_class}">{inner_html}</div>'
        )
        return markup if rng.random() < probability else ""

    title, *paragraphs = [
        random_text(8),
        *(random_text(60) for _ in range(rng.randint(1, 6))),
    ]
    body = "".join(
        f"<p>{paragraph}</p>" + render("", "ad", random_text(20), 0.15)
        for paragraph in paragraphs
    )
    html = render(
        "nav",
        "menu",
        "".join(f'<li><a href="/">{random_text(2)}</a>' for _ in range(4)),
    )
    html += render("", "cookie-notice", random_text(30), 0.3) + render(
        "article", "post", f"<h1>{title}</h1>{body}", 1
    )
    html += render(
        "", "comments", f"<p>{random_text(60)}</p><p>{random_text(60)}</p>"
    ) + render("footer", "footer", random_text(15))
    return html, "\n\n".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        *map(made_up_page, range(200)),
        (None, None),
        ("<nav><a href=/>Home</a></nav>", None),
    ]
    return train_extractor(
        create_documents_df(spark, labelled, "html string, text string"),
        sample_bytes=250_000,
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p> a\n <b>b</b>c<br>d&nbsp;&amp;lt; &#x1F600;<p>e", ["a bc d &lt; 😀", "e"]),
        (
            "<title>t</title><style>p{}</style><script>var t='</p>'</script><!-- c -->x",
            ["x"],
        ),
        ("<div>a<div>b</div>c</span></p></div></div>d", ["a", "b", "c", "d"]),
        ("<p>a <script>1</script>b <button>no</button>c</p>", ["a b c"]),
        ("<table><tr><td>a<td>b<tr><td>1 < 2</table><![odd]>", ["a", "b", "1 < 2"]),
        ("", []),
    ],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_unclosed_link_ends_with_parent_element():
    blocks = leaf_blocks(
        "<ul><li><a href=/>Home</ul><p>Text</p><a href=/><h2>Teaser</h2></a>"
    )

    assert [block.link_share for block in blocks] == [1, 0, 1]


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(9, 3)), rng.normal(size=(2, 3, 3)))
    lengths = np.array([3, 0, 5, 1])
    edges = rng.integers(0, 2, 9)
    batch = SequenceBatch(FeatureSequence(np.arange(9), np.ones(9), edges), lengths)

    states, (marginals, _) = crf.decode(batch), crf.marginals(batch)

    for steps in filter(len, np.split(np.arange(9), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(steps))))
        transition_scores = crf.transitions[
            edges[steps[1:]], paths[:, :-1], paths[:, 1:]
        ]
        potentials = np.exp(
            crf.weights[steps, paths].sum(axis=1) + transition_scores.sum(axis=1)
        )
        assert states[steps].tolist() == paths[potentials.argmax()].tolist()
        assert marginals[steps, 0] == pytest.approx(
            potentials @ (paths == 0) / potentials.sum()
        )


def test_exact_match_rate_on_held_out_pages(spark, model):
    pages = {seed: made_up_page(seed) for seed in range(1000, 1200)}

    result = extract_articles(
        create_documents_df(
            spark, [(seed, "u", html) for seed, (html, _) in pages.items()], SCHEMA
        ),
        model,
    )

    assert sum(
        text == pages[seed][1] for seed, _, text, _ in collect_rows(result)
    ) >= 0.98 * len(pages)


def test_handles_edge_case_pages(spark, model):
    paragraphs = [f"Paragraph {i} says 😀 at some length." for i in range(20_000)]
    long_html = "<article><h1>Long</h1><p><b>" + "<p><b>".join(paragraphs)
    nested_html = (
        "<div>" * 20_000
        + "<article><h1>Deep</h1><p>Far down in the page.</p></article>"
    )
    cases = [
        (1, "u", long_html, "\n\n".join(["Long", *paragraphs])),
        (2, None, None, ""),
        (3, "u", "", ""),
    ]
    cases += [(None, "u", nested_html, "Deep\n\nFar down in the page.")] * 2
    pages = with_clashing_columns(
        create_documents_df(spark, [case[:3] for case in cases], SCHEMA)
    )

    assert_rows_equal(
        extract_articles(pages, model),
        [(id_, url, text, len(text)) for id_, url, _, text in cases],
    )
    assert_rows_equal(
        extract_articles(pages.where("page_id = 2"), model), [(2, None, "", 0)]
    )
    assert collect_rows(extract_articles(pages.limit(0), model)) == []


def test_training_raises_without_labelled_pages(spark):
    with pytest.raises(ValueError, match="No labelled page"):
        train_extractor(create_documents_df(spark, [], "html string, text string"))
