import hashlib
import random
import time

from orderstar.llm import main_text, url_filter, warc

PAGES = "page_id long, url string, html string, digest string"
# Pages made up for the tests.
ARTICLE = ("<html><head><title>T</title><script>x='</p>'</script></head><body><nav><ul><li>Home</li></ul></nav>"
           "<div class='cookie-notice'>We use cookies</div><article><h1>A  title</h1><p>Salt &amp; <b>pepper</b>"
           "<div class=ad>Buy now</div><p>Last.</article><section id=comments>First!</section><footer>End</footer>")


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], PAGES)


def test_main_text_leaves_other_matter_out(spark):
    rows = [(1, "u", ARTICLE), (2, None, None), (3, "u", ""), (4, "u", "<p>just text"), (5, "u", "<a href='" * 2000)]
    found = {r.page_id: r.text for r in main_text.extract_pages(pages(spark, rows)).collect()}
    assert found[1] == "A title\nSalt & pepper\nLast."
    assert found[2] == found[3] == "" and found[4] == "just text"
    assert main_text.extract_pages(pages(spark, rows).limit(0)).count() == 0


def test_wrappers_do_not_discard_an_article():
    weights = main_text.learn_weights([ARTICLE])
    for wrapper in ("div class='content-sidebar-wrap'", "div class='has-sidebar'", "section id=social-science", "div class=sidebar",
                    "form id=page"):
        for element in ("article", "main"):
            page = f"<body><{wrapper}><{element}><div class='post-header'><h1>Head</h1></div><p>Body text.</{element}></div>"
            assert main_text.extract(page, weights) == "Head\nBody text."
    comments = "<article><p>Body text.</p><div id=comments><article><p>First!</article></div></article>"
    assert main_text.extract(comments, weights) == "Body text."


def test_text_without_an_article_is_kept_whatever_stands_around_articles_elsewhere():
    # Made-up pages: their articles hold more words than what is around them.
    article = f"<article><p>{'word ' * 300}</p></article>"
    for around in ("\n", "<p>All rights reserved.</p>", "<div class=text>\n</div>"):
        weights = main_text.learn_weights([f"<body>{around}{article}<footer>End</footer></body>"] * 9)
        for page in ("<p>Plain text.</p>", "<table><tr><td>Plain text.</table>", "<div>Plain text.</div>", "<div class=text>Plain text.</div>"):
            assert main_text.extract(f"<body>\n{page}\n</body>", weights) == "Plain text."


def test_names_of_several_words():
    weights = main_text.learn_weights([ARTICLE] * 9)
    for name in ("comment-list", "user-comments", "reader-comments", "ad-slot", "main-nav", "sidebar widget", "site-header", "cookie-notice"):
        page = f"<body><div class='{name}'>Other matter.</div><article><p>Body text.</p><div id='{name}'>Other matter.</div></article>"
        kept = name == "site-header"  # a header inside an article is part of it
        assert main_text.extract(page, weights) == "Body text." + "\nOther matter." * kept
        assert main_text.extract(f"<div><p>Plain text here.</p><div class='{name}'>Other.</div></div>", weights) == "Plain text here."
    for name in ("content-sidebar-wrap", "has-sidebar", "social-science", "post-content", "anything"):
        assert main_text.extract(f"<body><div class='{name}'><p>Plain text.</p></div>", weights) == "Plain text."


def test_unclosed_paragraphs_and_items_end_at_the_next():
    page = "<article><p class=ad>Buy.<p>Plain text.<ul><li class=ad>Buy.<li>An item.</ul><p class=ad>Buy.<div>The end.</div></article>"
    assert main_text.extract(page, {}) == "Plain text.\nAn item.\nThe end."


def test_labelled_pages_move_weights():
    page = "<article><p>word word</p></article><div class=zone>{}</div>".format("other words " * 40)
    weights = main_text.learn_weights([page] * 9)
    assert weights["zone"] < 0 and main_text.extract("<p>Plain text.</p><div class=zone>More.</div>", weights) == "Plain text."
    assert "zone" not in main_text.learn_weights([])


def test_best_region_equals_all_regions():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.randint(-5, 5) for _ in range(rng.randrange(30))]
        first, last = main_text.best_region(scores)
        most = max([0, *(sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))])
        assert sum(scores[first:last]) == most


def test_broken_pages_take_linear_time():
    started = time.process_time()
    for page in ("<div>" * 200_000, "a <b " * 200_000, "<p class='x" * 90_000, "</div><i>" * 100_000, "<div>" * 50_000 + "</p>" * 50_000,
                 "<!--" * 200_000, "<script>" * 100_000, "<a '\"" * 100_000 + ">"):
        main_text.extract(page, {})
    assert time.process_time() - started < 60
    assert main_text.extract("<p>3 < 4", {}) == "3 < 4" and main_text.extract("<p>x</p><script>if (a > b) y", {}) == "x"


def test_archives_round_trip(spark, tmp_path):
    long = "line\r\n\r\nmore é " * 20
    rows = [(1, "http://a.example/x?y#z", long), (2, None, long), (3, "http://b.example", long + "\r\n"), (4, "u v", None),
            (5, "http://a.example", "short"), (6, "http://a.example", "short"), (7, "u", "\r\n\r\n")]
    path = str(tmp_path / "archive")
    warc.write_archives(pages(spark, rows), path)
    found = {int(r.metadata.fields["page-id"]): r for r in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        response, payload = found[page_id].response, (html or "").encode()
        assert (response.payload_bytes, response.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert response.record_type == ("revisit" if page_id == 2 else "response")
        assert page_id == 2 or bytes(response.payload) == payload
        assert found[page_id].request is not None
    assert found[2].response.refers_to == found[1].response.record_id
    assert found[2].metadata.fields["revisits-page-id"] == "1"


def test_every_row_is_a_capture_of_its_own(spark, tmp_path):
    long = "made up for the test " * 10
    rows = [(None, "u", "a"), (None, None, long), (1, "u", "b"), (1, "u", "c"), (2, "u", long), (2, "u", long)]
    path = str(tmp_path / "archive")
    warc.write_archives(pages(spark, rows), path)
    found = warc.assemble_captures(warc.read_records(spark, path)).collect()
    named = [(r.metadata.fields.get("page-id"), r.response.payload_digest) for r in found]
    expected = [(str(i) if i else None, hashlib.sha256(html.encode()).hexdigest()) for i, _, html in rows]
    assert sorted(named, key=str) == sorted(expected, key=str)
    assert sorted(r.response.record_type for r in found) == ["response"] * 4 + ["revisit"] * 2
    assert {r.response.refers_to for r in found} - {None} <= {r.response.record_id for r in found if r.response.payload}


def test_url_rules(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "org/x": "block"}
    cases = {"http://A.net/en/1": ("a.net/en/", "allow"), "http://b.a.net/de": ("net/", "block"), "http://net": (None, "allow"),
             "http://xnet/": (None, "allow"), "http://q.org/xy?z": ("org/x", "block"), "net/": (None, "allow"), None: (None, "allow"),
             "http://w.org?/x": (None, "allow"), "http://" + "a." * 5000 + "net/": ("net/", "block")}
    rows = [(i, u, "") for i, u in enumerate(cases)]
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages(spark, rows), rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_cascade_is_exact_over_its_universe():
    listed, others = {f"k{i}" for i in range(300)}, {f"o{i}" for i in range(20_000)}
    first = url_filter.Bloom(listed, 0.1, 0)
    cascade = url_filter.Cascade(listed, first, {k for k in others if k in first})
    assert len(cascade.levels) > 2
    assert all(k in cascade for k in listed) and not any(k in cascade for k in others)
