"""Filter audit and ranked search against SQL, and main texts against pages built from known blocks.  All texts are made up."""

from __future__ import annotations

import time
from collections import Counter
from importlib import resources

import duckdb
import numpy as np
import pytest

from ratingkit.llm import lexical_search
from ratingkit.llm.filter_audit import ORDERS, audit_filters, removals
from ratingkit.llm.lexical_search import search_documents
from ratingkit.llm.main_text import extract_main_text, main_text

WORDS = "the of and river stone cloud light Paper walks under small green House window sings été 42 x_y a-b".split()


def texts(n: int) -> list[tuple]:
    """Prose of many lengths with copies, capitals and signs, and odd rows; further columns bear names of results."""
    rng = np.random.default_rng(4)
    rows: list[tuple] = []
    for k in range(n):
        text = " ".join(f"{w}{rng.integers(60)}" if rng.random() < k % 9 / 8 else w for w in rng.choice(WORDS, rng.integers(1, 220)))
        text = rows[rng.integers(k)][1] if k % 6 == 5 else text.upper() if k % 7 == 6 else text + " $5" * (k % 5 == 4)
        rows.append((k, text, [None, "en", "de"][k % 3], 0, "x"))
    odd = [(n + k, text, None, 0, "x") for k, text in enumerate([None, "", " \n", "...", "Ä" * 5000, None])]
    return rows + odd + [(None, rows[3][1], "en", 0, "x"), rows[0], (n, "again", "de", 0, "x")]


def compare(df, name: str, **tables) -> None:
    con = duckdb.connect()
    for table, frame in tables.items():
        con.register(table, frame.toArrow())
    cursor = con.execute(resources.files("ratingkit.llm").joinpath("sql", f"{name}.sql").read_text())
    assert [column[0] for column in cursor.description] == df.columns
    assert Counter(map(tuple, df.collect())) == Counter(cursor.fetchall())


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(300), "doc_id long, text string, lang string, removed int, score string")


def test_removals_cover_every_order_once():
    for mask in range(1, 32):
        steps = [[step for step, begin, end in removals(mask) if begin <= rank < end] for rank in range(len(ORDERS))]
        failed = {x for k, x in enumerate("ABCDE") if mask >> k & 1}
        assert steps == [[1 + min(order.index(x) for x in failed)] for order in ORDERS]


def test_audit_equals_sql(spark, documents):
    labels = [(k, k % 2, int(k % 11 == 0)) for k in range(0, 300, 3)] + [(3, 1, None), (None, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality long, toxic long")
    compare(audit_filters(documents, labels), "audit_filters", documents=documents, labels=labels)
    assert audit_filters(documents.limit(0), labels).count() == 0
    assert audit_filters(documents, labels.limit(0)).where("good_lost + toxic_lost > 0").count() == 0


@pytest.mark.parametrize("limits", [{}, {"GROUP_TERMS": 150, "FIRST_VECTORS": 20, "BUCKET": 7, "PAIRS": 64}])
def test_search_equals_sql(spark, documents, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rows = texts(40)
    items = [(k, " ".join(row[1].split()[:12]), "x") for k, row in enumerate(rows[:30])] + [(50, None, "x"), (51, "?!", "x"), (None, "river stone", "x"), (3, "cloud7 cloud7", "x"), (52, "nowhere", "x")]
    items = spark.createDataFrame(items, "item_id long, text string, rank string")
    # Equal scores of documents with equal ids are the same rows, so repeats need no order.
    compare(search_documents(documents, items), "search_documents", documents=documents, benchmark=items)
    assert search_documents(documents.limit(0), items).count() == search_documents(documents, items.limit(0)).count() == 0


PROSE = "Small waves carry the paper boats past quiet gardens, and nobody counts them any more. "
PAGES = {
    "Title " + PROSE * 3 + "Part " + PROSE * 2: f"<nav>Menu</nav><article><header><h1>Title</h1></header><p>{PROSE * 3}<h2>Part</h2><p>{PROSE * 2}</article><footer>Imprint</footer>",
    "Boats " + PROSE * 5: f"<div class='top menu'><a href=a>Home</a></div><h1>Boats</h1><div><p>{PROSE * 4}</p><p>{PROSE}</p></div><div id=comments><article><p>{PROSE * 9}</article></div>",
    PROSE + PROSE: f"<main><p>{PROSE}</p><div class=\"ad banner\">Buy <b>now</b></div><form>Name<input></form><script>if (a<b) '</p>'</script><!-- <p>no</p> --><p>{PROSE}</main><aside>{PROSE}</aside>",
    "a b & &amp; c < é": "<p>a&nbsp;<b>b</b>\n&amp; &amp;amp;<br>c &lt; &eacute;",
    "": "<nav><a href=x>only a menu</a></nav>",
}


def test_main_texts(spark):
    rows = [(k, f"http://site.example/{k}", html, "x") for k, html in enumerate([*PAGES.values(), None, ""])]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    got = sorted(extract_main_text(pages).collect())
    want = [" ".join(text.split()) for text in [*PAGES, "", ""]]
    assert [row.text for row in got] == [want[0], *want] and all(row.n_chars == len(row.text) for row in got)
    assert extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<!--", "<a ", "<", '<a b="', "<a b='\"x", "<script>", "<div>", "<p>", "<td><table>", "</x>", "&"])
def test_broken_markup_takes_linear_time(part):
    begin = time.perf_counter()
    main_text(part * (300_000 // len(part)))
    assert time.perf_counter() - begin < 20
