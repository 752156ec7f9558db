"""Main texts of pages that the test builds from known paragraphs, so the paragraphs must come back."""

import html
import random

from talentscan.llm import queries
from talentscan.llm.page_text import main_texts


def _paragraphs(rng):
    """Made-up paragraphs; some hold characters that markup must escape."""
    words = ["tree", "river", "a < b", "R&D", "café", "stone", "&amp;", "quick walk", "東京"]
    return [" ".join(rng.choice(words) + str(rng.randrange(99)) for _ in range(rng.randint(2, 30))) for _ in range(rng.randint(1, 6))]


def _written(paragraphs, closed=True):
    return "".join(f"<p>{html.escape(p).replace(' ', '  ', 1)}{'</p>' if closed else ''}" for p in paragraphs)


def _unnamed(rng, i, paragraphs):
    """A page whose menu and notice bear no telling names; only their recurrence gives them away."""
    menu = "".join(f"<div><a href='/{i}/{k}'>Topic {k}</a></div>" for k in range(5))
    return f"<html><title>T{i}</title><body><div><div>{menu}</div>We value your privacy</div><div>{_written(paragraphs, i % 2)}</div><div>All rights reserved"


def _named(rng, i, paragraphs):
    """A page that names its parts; adverts and comments differ from page to page."""
    return (
        f"<!DOCTYPE html><head><title>T{i}</title><script>var t='<p>no</p>';</script><style>p{{}}</style></head><body class='no-sidebar'>"
        f"<header>Site {i}</header><nav><ul><li>Home {i}<li>News {i}</ul></nav><div class='content has-sidebar'><div class='ad'>Buy {i}</div>"
        f"<article>{_written(paragraphs)}<!-- hidden {i} --><div class='share-buttons'>Share {i}</div><form>Mail {i}</form>"
        f"<section id='comments'><p>First! {i}</p></section></article></div><aside>Related {i}</aside><footer>&copy; {i}</footer></body></html>"
    )


def test_paragraphs_come_back_whole(spark, tmp_path):
    rng = random.Random(5)
    rows, expected = [], {}
    for i in range(60):
        paragraphs = _paragraphs(rng)
        page = (_unnamed if i % 3 else _named)(rng, i, paragraphs)
        rows.append((i, f"http://{'plain' if i % 3 else 'named'}.org/{i}", page, "mine", "x"))
        expected[i] = "\n\n".join(" ".join(p.split()) for p in paragraphs)
    odd = [(100, "http://plain.org/x", None), (101, None, "<p>no address"), (102, "plain", ""), (103, "http://plain.org/y", "just text &lt;b&gt;")]
    rows += [(*row, "mine", "x") for row in odd]
    expected |= {100: "", 101: "no address", 102: "", 103: "just text <b>"}
    rows += rows[:3]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = queries.page_texts(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.text, row.n_chars) == (expected[row.page_id], len(expected[row.page_id]))


def test_copies_of_an_article_are_no_template(spark):
    story = "".join(f"<div>Part {k} of a story that the site tells again and again.</div>" for k in range(3))
    pages = [(i, f"http://copies.org/{i}", f"<title>The story</title><div>{story}</div>") for i in range(50)]
    pages += [(100 + i, f"http://copies.org/{i}", f"<title>Other {i}</title><div>Other {i}</div>") for i in range(20)]
    found = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"), ["page_id"]).collect()
    assert len(found) == 70 and all(row.text.startswith("Part 0" if row.page_id < 100 else "Other") for row in found)


def test_deep_and_empty_tables(spark):
    kind = "page_id long, url string, html string"
    deep = spark.createDataFrame([(1, "http://a.b/", "<div>x" * 5000)], kind)
    assert main_texts(deep, ["page_id"]).first().text == "\n\n".join("x" * 5000)
    assert main_texts(spark.createDataFrame([], kind), ["page_id"]).collect() == []
