from collections import Counter

import pytest

from pathcredit.llm import site_templates
from pathcredit.llm.markup import Page
from pathcredit.llm.site_templates import extract_main_text
from tests.helpers import create_df
from tests.llm.texts import collect_row_counts, generate_text, with_conflicting_columns

# A synthetic site whose markup does not distinguish the template from the article.
SLOGAN = "The best site of all"
OFFER = "Buy our calendar today"
QUOTE = "So it goes."


def build_site_page(body):
    return (
        f"<div><div><p>{SLOGAN}</div><div><h1>{body[:9]}</h1><p>{body}</p>"
        f"<div><p>{OFFER}</p></div><p>{QUOTE}</div><p>Made in a shed"
    )


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_template_removal_is_scoped_to_host(
    spark, every_repeat_is_hot, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(site_templates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    bodies = [
        f"story {i:03} {generate_text(i, 50_000 if i == 0 else 30)}" for i in range(6)
    ]

    def build_article_text(body):
        return f"{body[:9]}\n\n{body}\n\n{QUOTE}"

    full_text = (
        f"{SLOGAN}\n\nstory 001\n\n{bodies[1]}\n\n{OFFER}\n\n{QUOTE}\n\nMade in a shed"
    )
    cases = [
        *(
            (i, f"//u@A.example:8{i}/", build_site_page(body), build_article_text(body))
            for i, body in enumerate(bodies)
        ),
        *[(7, "http://copies.example/", build_site_page(bodies[1]), full_text)] * 5,
        (None, None, build_site_page(bodies[1]), full_text),
        (8, "http://a.example/none", None, ""),
        (9, "not a url", "", ""),
    ]
    result_df = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert collect_row_counts(result_df, "*") == Counter(
        (i, url, text) for i, url, _, text in cases
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f", "a bc d e\n\nf"),
        ("&lt;i&gt; &amp;amp; &#233; 1 < 2", "<i> &amp; é 1 < 2"),
        (
            '<title>t</title><script>"</p>"</SCRIPT><!-- <p>x --><p title="a>b">y<style>z',
            "y",
        ),
        (
            "<nav>n</nav><div class='x ad'>a</div><p>out<article><p>in</article><footer>f",
            "in",
        ),
        ("<article><header><h1>T</h1></header>b<div id=comments><article>c", "T\n\nb"),
        (
            "<form><div class=sidebar-left><main>text<aside>no</aside></main></div></form>",
            "text",
        ),
        (
            "<body class=nav><div class=has-sidebar>a<span class=ad>b<span>c</span>d</span>e",
            "ae",
        ),
        (
            "<div><ul><li><a href=/>Home</a><li><a>More</a></ul></div><div><p>Body text",
            "Body text",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div><p hidden>d</p><button>e",
            "a\n\nb\n\nc",
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
        (
            "<div id=main><h1>T</h1><div class=post-body><p>Text</div></div><p>no",
            "T\n\nText",
        ),
        ("<article>Post<article>A much longer reply</article></article>", "Post"),
        ("<nav>only a menu</nav>", ""),
        ("<p>a<svg/>b<span class='ad'/>c", "abc"),
        (
            "<div class=hasSidebar>a<p class=commentList>b<p id=ad2>c<p class=sideBar>d</div>",
            "a",
        ),
        ("<article>a</p>b</br>c</ x>d</>e", "a\n\nb cde"),
        ("<article><p>a<button><div>x</div>y</button><p>b", "a\n\nb"),
        (
            "<main><h2 id=related-work>T</h2><pre>x <span class=comment># y</span>",
            "T\n\nx # y",
        ),
    ],
    ids=range(18),
)
def test_extracts_main_text_without_site_template(html, text):
    assert Page(html).main_text(()) == text


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).count() == 0
