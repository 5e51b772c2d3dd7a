"""Trained models by their accuracy on made-up rows that they have not seen, and vector links."""

import time
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.labels import held_out
from tidemark.llm.main_text import main_text, trained_labeller
from tidemark.llm.page_blocks import made_up_page, page_blocks
from tidemark.llm.quality import ByteConvNet, fit_quality, quality_score
from tidemark.llm.simhash import star_links
from tidemark.llm.toxicity import fit_toxicity, toxicity_scores, two_kinds
from tidemark.llm.vector_links import near_vectors


# Stand-ins for toxic words, invented for these tests.
INSULTS = ("grobnik", "flumpen", "snarvel", "quibbit")


def made_up_texts(spark, count=600):
    """Every third text is shouted junk and every fourth holds an insult; some rows are odd."""
    random, rows = np.random.default_rng(1), []
    for number in range(count):
        words = ["".join(chr(97 + c) for c in random.integers(0, 26, n)) for n in random.integers(2, 9, 60)]
        toxic, junk = number % 4 == 0, number % 3 == 0
        if toxic:
            words[random.integers(0, 60)] = INSULTS[number % len(INSULTS)]
        text = " ".join(words)
        rows.append((number, text.upper().replace(" ", "!! ") if junk else text, int(not junk), int(toxic)))
    rows += [(count, None, None, None), (count + 1, "", None, None), (None, "x", 1, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


def test_classifiers_are_right_on_held_out_texts(spark):
    documents, labels = made_up_texts(spark)
    net, chain = fit_quality(documents, labels), fit_toxicity(documents, labels)
    scored = documents.select("doc_id", quality_score(net).alias("good"), toxicity_scores(chain)["toxic"].alias("bad"))
    assert scored.where("good between 0 and 1 and bad between 0 and 1").count() == documents.count()
    rows = scored.join(labels, "doc_id").where(held_out() & F.col("toxic").isNotNull()).collect()
    assert np.mean([(row.good >= 0.5) == row.quality for row in rows]) > 0.95
    assert np.mean([(row.bad >= 0.5) == row.toxic for row in rows]) > 0.95


def test_classifiers_without_labels(spark):
    documents, labels = made_up_texts(spark, 5)
    nothing = labels.limit(0)
    assert fit_quality(documents, nothing).score(["any", None]).tolist() == [0.5, 0.5]
    assert fit_toxicity(documents, nothing).score(["any", None]).tolist() == [[0, 0, 0]] * 2
    assert documents.limit(0).select(quality_score(ByteConvNet())).count() == 0


def test_two_kinds_split_rows_by_their_features():
    x = np.zeros((40, 6), np.float32)
    x[::2, :3], x[1::2, 3:] = 1, 1
    kinds = two_kinds(x)
    assert set(kinds[::2]) != set(kinds[1::2]) and len(set(kinds[::2])) == 1


def test_block_labels_of_unseen_pages():
    random = np.random.default_rng(77)
    pages = [made_up_page(random) for _ in range(200)]
    found = trained_labeller().extract([html for html, _ in pages])
    wanted = ["\n".join(text for (_, text), main in zip(page_blocks(html), marks) if main) for html, marks in pages]
    assert np.mean([one == other for one, other in zip(found, wanted)]) > 0.9


def test_main_text_of_odd_pages(spark):
    body = "<p>First &amp; <b>bold</b>\n text<br>here<p>Second"
    page = f"<nav><li><a>Menu</a></nav><script>'</p>'</script><article><h1>Title</h1>{body}</article><footer>&copy; x</footer>"
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",), ("<!-- open",)], "html string").coalesce(1)
    found = [row[0] for row in rows.select(main_text()).collect()]
    assert found[0] == "Title\nFirst & bold text here\nSecond"
    assert found[1:3] == ["", ""]


def test_head_without_end_tag():
    head = "<html><head><meta charset=utf-8><title>Tab</title><noscript><p>Off</p></noscript><style>p {}</style>\n"
    text = "<article><h1>Title</h1><p>First</article>"
    assert [text for _, text in page_blocks(f"{head}<body>{text}")] == ["Title", "First"]
    assert page_blocks(f"{head}<body>{text}") == page_blocks(f"{head}</head><body>{text}</body></html>")
    assert page_blocks(head + text) == page_blocks(f"{head}</head>{text}")
    assert [text for _, text in page_blocks(head + "Bare <b>text</b>")] == ["Bare text"]
    assert trained_labeller().extract([f"{head}<body>{text}"]) == ["Title\nFirst"]


def test_many_unclosed_tags_are_read_in_linear_time():
    start = time.process_time()
    for tag in ("<div>", "<b>", "<p><b>", "<li><span>", "<dt></x>", "</i><i>"):
        blocks = page_blocks(f"{tag}word " * 100_000)
        assert sum(text.count("word") for _, text in blocks) == 100_000
    assert time.process_time() - start < 60


def test_vector_links_equal_brute_force(spark):
    random, rows = np.random.default_rng(2), []
    centres = random.normal(size=(30, 32))
    for number in range(600):
        vector = centres[number % 30] + random.normal(0, 0.12, 32)
        rows.append((number, [float(np.float32(x)) for x in vector], number % 2))
    rows += [(600 + n, rows[0][1], 0) for n in range(5)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    rows += [(700 + n, vector, 0) for n, vector in enumerate(odd)] + [(800, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: row for row in near_vectors(table, block=64).collect()}
    assert len(found) == len(rows)
    alone = [key for key, *_ in rows if key >= 700]
    assert all((found[key].n_links, found[key].component_id) == (0, key) for key in alone)
    by_label = defaultdict(list)
    for key, vector, label in rows:
        if key < 700:
            by_label[label].append((key, vector))
    links = wanted = 0
    for members in by_label.values():
        unit = np.array([vector for _, vector in members])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        linked = unit @ unit.T >= 0.93
        np.fill_diagonal(linked, False)
        first = star_links(linked)
        wanted += linked.sum()
        links += sum(found[key].n_links for key, _ in members)
        assert all(found[key].component_id == members[at][0] for (key, _), at in zip(members, first))
    assert 0.99 * wanted <= links <= wanted
    assert near_vectors(table.limit(0)).count() == 0
