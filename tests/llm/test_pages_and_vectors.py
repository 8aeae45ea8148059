"""Page text, archive fixity, chat windows and exact vector search."""

from __future__ import annotations

import random
from time import process_time

from pyspark.sql import functions as F

from sluice.llm.chat_windows import chat_windows, escape, read_turns, unescape
from sluice.llm.exact_topk import nearest_vectors
from sluice.llm.fixity import audit_replicas
from sluice.llm.main_text import extract_main_text, main_text
from sluice.llm.token_ids import tokenizer_file


def test_main_text_leaves_page_furniture_out(spark):
    page = """<html><head><title>no</title></head><body><nav><a href=/>Home</a></nav><div class="with-sidebar">
      <div class="content"><h1>Title</h1><p>One,  two &amp; <b>th</b>ree<p>four<br>five</div></div>
      <div class="sidebar"><p>x, y, z, z, z</p></div><div id="comments"><p>me, too, too</p></div>
      <form><p>a, b, c</p></form><script>var p = "</p>";</script><footer>&copy;</footer></body></html>"""
    inside = page.replace("with-sidebar", "page")
    assert main_text(page) == main_text(inside)
    assert main_text(inside) == "Title One, two & three four five"
    assert main_text(page.replace('class="content"', "").replace("<h1>", "<article><h1>")) == main_text(inside)
    rows = spark.createDataFrame([(1, "u", inside), (2, None, None), (3, "v", "")], "page_id int, url string, html string")
    assert [(r.text, r.n_chars) for r in extract_main_text(rows).collect()] == [(main_text(inside), 32), ("", 0), ("", 0)]


def test_pages_without_an_article_element_keep_their_whole_text():
    long = [f"Paragraph {i}, which is long enough, as they are in articles, to count for more than a line." for i in range(8)]
    first, last = "".join(f"<p>{text}</p>" for text in long[:7]), f"<p>{long[7]}</p>"
    links = "<div><p><a href=/a>One other page</a> <a href=/b>And one more</a></p></div>"
    comments = '<div class="comments">' + "<div class=comment><p>I think, as I said, that it is so.</p></div>" * 30 + "</div>"
    for name in ("page", "with-sidebar", "has-comments", "social-page", "layout sidebar"):
        page = f'<body><div class="{name}"><div>{first}</div><div>{last}</div>{links}</div>{{}}</body>'
        assert main_text(page.format("")) == " ".join(long), name
    page = f"<body><div><div>{first}</div><div>{last}</div>{links}{comments}</div></body>"
    assert main_text(page) == " ".join(long)
    assert main_text('<body><div class="cookie-notice"><p>We use cookies, as all do.</p></div></body>') == ""


def test_names_inside_an_article_leave_its_own_text_in():
    page = """<body><article><h1 class="post-header">Title</h1><h2 class="section-header">Part</h2>
      <p class="alert">Mind this.</p><p>And, of course, that.</p><div class="share-buttons"><p>Share it</p></div>
      <div class="ad"><p>Buy, buy</p></div></article></body>"""
    assert main_text(page) == "Title Part Mind this. And, of course, that."


def test_a_form_around_the_page_leaves_the_article_in():
    for article in ("article", "div"):
        page = f"""<body><form action=/><input name=q><select><option>Red</select><{article}><h1>Title</h1>
          <p>One, two and three.</p></{article}><label>Search</label><button>Go</button></form></body>"""
        assert main_text(page) == "Title One, two and three."


def test_quotes_count_only_around_attribute_values():
    page = "<body><article><p title=it's>One</p><p title='a > b' data-x=\"c > d\">two</p><p data-id=ad>it's</p></article>"
    assert main_text(page) == "One two it's"


def test_broken_pages_take_time_in_proportion_to_their_length():
    # Deliberately broken pages of about a million characters.
    for page in ("<a " * 350_000, "<p>x" + "<a href='x " * 90_000, "<x>t" * 250_000, "<article>t" * 100_000,
                 "<x>" * 150_000 + "<li></li>" * 60_000, "<!--" * 250_000, "<p " + "class=" * 160_000):
        began = process_time()
        main_text(page)
        assert process_time() - began < 30, page[:20]


def test_pages_come_back_one_by_one(spark):
    # Made-up pages: repeated rows, a clashing column and an empty table.
    rows = spark.createDataFrame([(1, "u", "<p>a, b</p>", "x"), (1, "u", "<p>a, b</p>", "x")],
                                 "page_id int, url string, html string, text string")
    assert [r.text for r in extract_main_text(rows).collect()] == ["a, b", "a, b"]
    assert extract_main_text(rows.limit(0)).collect() == []


def test_audit_finds_exactly_the_damaged_records(spark):
    rows = [(a, i * 100, f"record {a} {i}") for a in range(3) for i in range(200)]
    # Made-up damage: one record altered, one lost, one added.
    other = [(a, o, "damaged" if (a, o) == (1, 700) else r) for a, o, r in rows if (a, o) != (2, 19900)] + [(0, 99999, "new")]
    schema = "archive int, offset long, record string"
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    got = audit_replicas(first, second, range_bytes=1000, fan_out=4).collect()
    assert sorted((r.archive, r.offset, r.status) for r in got) == [
        (0, 99999, "extra"), (1, 700, "altered"), (2, 19900, "missing")]
    assert audit_replicas(first, first, range_bytes=1000, fan_out=4).count() == 0


def test_audit_finds_records_that_only_moved(spark):
    # Made-up damage: all records of one archive lie three bytes further on.
    rows = [(a, i * 100, f"record {a} {i}") for a in range(2) for i in range(50)]
    moved = [(a, o + 3 * a, r) for a, o, r in rows]
    schema = "archive int, offset long, record string"
    got = audit_replicas(spark.createDataFrame(rows, schema), spark.createDataFrame(moved, schema), range_bytes=1000, fan_out=4)
    assert sorted((r.archive, r.offset, r.status) for r in got.collect()) == sorted(
        (1, i * 100 + 3 * extra, "extra" if extra else "missing") for i in range(50) for extra in (0, 1))


def test_windows_hold_every_turn_and_train_on_each_answer_once(spark):
    rng = random.Random(4)
    turns = [(1, 0, "system", "Be brief.")] + [
        (1, i, "assistant" if i % 2 == 0 else "user", " ".join(rng.choices(["one", "two", "<|im_end|>", "<\\|"], k=40)))
        for i in range(1, 30)] + [(2, 0, None, None), (2, 1, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = chat_windows(frame, tokenizer_file("byte_bpe_50k.json"), budget=600, history=250).orderBy("conv_id", "window").collect()
    assert len(rows) > 3 and all(r.n_tokens <= 600 for r in rows)
    assert all(r.text.startswith("<|im_start|>system\nBe brief.") for r in rows if r.conv_id == 1)
    new = [(r.conv_id, *turn) for r in rows for turn in list(read_turns(r.text))[r.n_repeated:]]
    assert new == [(c, role or "", text or "") for c, _, role, text in turns]
    trained = [unescape(r.text[s.start:s.stop]) for r in rows for s in r.loss]
    assert trained == [text for _, _, role, text in turns if role == "assistant"]
    assert unescape(escape("<|<\\|<\\\\|")) == "<|<\\|<\\\\|"


def test_nearest_vectors_equal_all_products(spark):
    rng = random.Random(6)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8)]
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows if i < 400}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert nearest_vectors(frame.where("vec_id > 399"), F.lit(True)).count() == 0
