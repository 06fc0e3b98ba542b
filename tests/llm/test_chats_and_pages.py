"""Chat formatting and page extraction. All turns and pages are made up for the tests."""

import hashlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import chat_format, main_text

PARTS = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "a", "\n", "é"]), max_size=9).map("".join)
PAGE = """<html><body class="has-sidebar"><div id="cookie-notice">We use cookies</div><header><h1>Site</h1></header><aside>Side words</aside>
<div class="layout with-sidebar"><h2>Title &amp; more</h2><p>First
 <a href="x">linked</a> text.</p><div class="ad-slot">Buy this now, it is a long advert</div><ul><li>One item</li><li>Two</li></ul>
<form><label>mail</label></form><section id="comments"><p>A reader says a long thing</p></section></div><footer>foot</footer></body></html>"""


@settings(max_examples=500, deadline=None)
@given(PARTS, PARTS)
def test_template_is_reversible(text, role):
    out, _ = chat_format.assemble([chat_format.OPEN, chat_format.escape_role(pa.array([role])), b"\n", chat_format.escape(pa.array([text])), chat_format.CLOSE], 1)
    ((role_back, text_back),) = chat_format._TURN.findall(out.tobytes().decode())
    assert (chat_format.unescape_role(role_back), chat_format.unescape(text_back)) == (role, text)


def test_conversations_round_trip(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (1, 2, None, None), (2, 0, "assistant", "é" * 50), (2, None, "user", ""), (2, 0, "assistant", "é" * 50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.read_conversations(chat_format.format_conversations(turns)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1][1:5] == (3, digest("user\nhi\nassistant\n</s>[INST] ok\n\n\n"), 13, digest("</s>[INST] ok"))
    assert found[2][1:5] == (3, digest("user\n\n" + 2 * ("assistant\n" + "é" * 50 + "\n")), 100, digest("é" * 100))
    assert chat_format.read_conversations(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_main_text_leaves_out_what_surrounds_it():
    for page in (PAGE, PAGE.replace('<div class="layout with-sidebar">', "<main>").replace("</section></div>", "</section></main>")):
        assert main_text.extract_text(page, {}) == "Title & more\nFirst linked text.\nOne item\nTwo"
    assert main_text.extract_text("a < b &lt; c", {}) == "a < b < c"


def test_text_after_elements_without_end_tag_stays():
    for start in ("<head><title>no</title><meta charset=utf-8><body>", '<head><script>"<p>no"</script></head>', '<svg class="a>b" />', "<svg><path d='x'/>",
                  "<svg><text>no</text></svg>"):
        assert main_text.extract_text(f"<html>{start}<p>All of it</p><svg><text>no</text></svg><p>to the end", {}) == "All of it\nto the end"


def test_names_that_say_what_the_text_is_about_stay():
    page = """<div>Menu</div><article class="post category-social-media"><p>First</p><section id="related-work"><h2 id="search">Search</h2><p>Second</p>
</section><section id="share"><p>Third</p></section><div class="social-share">Post this</div><article class="comment">A reader says</article></article>"""
    for weights in ({}, {".social": 3.0, ".search": 3.0, ".related": 3.0}):
        assert main_text.extract_text(page, weights) == "First\nSearch\nSecond\nThird"


def test_pages_with_nothing_give_empty_texts(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (2, None, ""), (3, "v", "<p>x  y<script>no")], "page_id long, url string, html string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract_pages(pages, main_text.learn_weights(pages)).collect())
    assert found == [(1, "", 0), (2, "", 0), (2, "", 0), (3, "x y", 3)]
