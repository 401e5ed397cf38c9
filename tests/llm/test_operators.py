"""The operators on small rows, against plain computations and round trips.

All texts, conversations and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import near_text, near_vectors
from quire.llm.chat import read_back, training_windows
from quire.llm.decontamination import align, contaminated
from quire.llm.near_text import near_duplicates, without_near_duplicates
from quire.llm.near_vectors import near_duplicate_vectors
from quire.llm.packing import best_fit_runs, pack_documents
from quire.llm.pairs import _meetings, confirm_pairs
from quire.llm.quality import score_quality, train_quality
from quire.llm.repeated_text import remove_repeats
from quire.llm.toxicity import score_toxicity, train_toxicity
from quire.llm.url_filter import filter_urls, html_aliases
from quire.llm.warc import derivatives, plain_text
from quire.llm.words import bin_sketch

DOCS = "doc_id long, text string, removed string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(words))


def odd_rows() -> list[tuple]:
    return [(None, None, None), (1, None, None), (2, "", ""), (3, " \t\n", "x"), (4, "one", None), (4, "one", None), (5, prose(99, 5000), None)]


def test_near_duplicates_link_at_three_quarters(spark):
    text = prose(1, 100)
    edited = text.rsplit(" ", 3)[0] + " x y z"
    other = " ".join(text.split()[:50]) + " " + prose(2, 50)
    rows = [(10, text, None), (11, text.upper(), None), (12, edited, None), (13, other, None), *odd_rows()]
    found = {(r["doc_id"], r["component_id"]) for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {(10, 10), (11, 10), (12, 10), (13, 13), (None, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)}
    assert without_near_duplicates(spark.createDataFrame(rows, DOCS)).count() == 8
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_edits_are_found_among_texts_that_share_a_passage(spark, monkeypatch):
    monkeypatch.setattr(near_text, "OTHERS", 8)
    passage, texts = prose(51, 100), []
    for k in range(150):
        own = prose(1000 + k, 100)
        texts += [f"{passage} {own}", f"{passage} {own.rsplit(' ', 5 + k % 30)[0]} {prose(2000 + k, 5 + k % 30)}"]
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    lowest = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                lowest[b] = min(lowest[b], lowest[a])
    found = near_duplicates(spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], DOCS)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(lowest))


def test_sketches_keep_similar_sets_and_part_most_others():
    rng = np.random.default_rng(5)
    for union in (4, 40, 400, 4000, 40000):
        lost, passed = 0, 0
        for _ in range(200):
            pool = rng.integers(0, 2**64, union, dtype=np.uint64)
            for common, kind in ((-(-3 * union // 4), "similar"), (union // 2, "other")):
                one, two = np.sort(pool[: common + (union - common) // 2]), np.sort(np.r_[pool[:common], pool[common + (union - common) // 2 :]])
                sketches = [bin_sketch(x, near_text.BINS) for x in (one, two)]
                alike = near_text._alike(len(one), sketches[0], np.array([len(two)]), sketches[1][None], 0.75)[0]
                lost += kind == "similar" and not alike
                passed += kind == "other" and alike
        # some others may pass: what passes is confirmed on the full sets
        assert lost == 0 and passed <= 4, union


def test_many_pairs_between_two_sets_share_their_payloads(spark):
    ids = [k.to_bytes(2, "big") for k in range(700)]
    pairs = [(ids[a], ids[b]) for a in range(300) for b in range(300, 700) if (a + b) % 3]
    payloads = spark.createDataFrame(list(zip(ids, range(700))), "id binary, payload long")
    table = spark.createDataFrame(pairs, "a binary, b binary")
    found = confirm_pairs(table, payloads, lambda held, left, right: (np.array(held)[left] + np.array(held)[right]) % 7 == 0).collect()
    expected = sorted((a, b) for a, b in pairs if (int.from_bytes(a, "big") + int.from_bytes(b, "big")) % 7 == 0)
    assert sorted((min(r["a"], r["b"]), max(r["a"], r["b"])) for r in found) == expected
    places = _meetings(table).select("place", F.explode(F.array("a", "b")).alias("id")).distinct().count()
    assert places < 4 * len(ids)


def test_later_copies_of_long_passages_go(spark):
    shared = prose(3, 60)
    rows = [(1, f"first.\n{shared}.\nend.", "a"), (2, f"second.\n{shared.upper()}!\nend.", "b"), (3, f"{prose(4, 20)}.\nend.", None), (9, None, None), (8, "", None)]
    found = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1]["text"] == rows[0][1] and found[3]["text"] == rows[2][1] and found[9]["text"] is None
    (span,) = found[2]["removed"]
    assert shared.upper() in rows[1][1][span["start"] : span["end"]] and shared.upper() not in found[2]["text"]


def test_repeated_passages_may_begin_and_end_in_mid_sentence(spark):
    shared, short, edge = prose(31, 55), prose(32, 49), prose(33, 52).split()
    edge[3] += "."
    edge[-4] += "."
    edge = " ".join(edge)
    texts = [
        f"{prose(34, 9)} {shared} {prose(35, 9)} {short} {prose(36, 9)} {edge} {prose(37, 9)}",
        f"{prose(38, 9)} {shared} {prose(39, 9)}", f"{prose(40, 9)} {short} {prose(41, 9)}", f"{prose(42, 9)} {edge} {prose(43, 9)}",
        "again and " * 100, f"{prose(44, 9)} {shared} {prose(35, 9)}",
    ]
    found = {r["doc_id"]: r for r in remove_repeats(spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], DOCS)).collect()}
    cut = {k: [texts[k][start:end] for start, end in r["removed"]] for k, r in found.items()}
    assert cut == {0: [], 1: [shared], 2: [], 3: [edge], 4: [("again and " * 75).strip()], 5: [f"{shared} {prose(35, 9)}"]}
    assert found[1]["text"] == f"{prose(38, 9)}  {prose(39, 9)}"


def test_packing_is_gapless_and_cuts_only_long_documents(spark):
    rows = [(k, prose(k, k * 7 % 90), None) for k in range(60)] + odd_rows()
    found = pack_documents(spark.createDataFrame(rows, DOCS), capacity=256).toPandas()
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= 256
    assert (found[found.piece > 0].length == 256).all()
    assert pack_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_token_ids_are_those_of_the_tokenizer_file():
    tokenizers = pytest.importorskip("tokenizers")
    from quire.llm.packing import _encoder

    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = _encoder(file.read())
    known = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    for text in ["", " ", "It's\n\n  42 €", "<|endoftext|>", "naïve 　x", "é\U0001f600", "a" * 3000, " " * 3000 + "b"]:
        assert encoder.encode_ordinary(text) == known.encode(text, add_special_tokens=False).ids


def test_best_fit_uses_the_fewest_sequences_here():
    runs = best_fit_runs({6: 2, 4: 2, 3: 2, 1: 1}, 10)
    assert max(first + -(-count // each) for _, _, count, first, _, each in runs) == 3


def test_alignment_scores_match_the_full_table():
    pick = random.Random(5)
    for _ in range(100):
        a, b = ([pick.randrange(4) for _ in range(pick.randrange(1, 9))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(1, len(a) + 1):
            for j in range(1, len(b) + 1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a[i - 1] == b[j - 1] else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert align(np.array(a), np.array(b))[0] == table.max()


def test_edited_copies_of_items_are_found(spark):
    item = prose(6, 30)
    edited = " ".join("changed" if k % 6 == 5 else word for k, word in enumerate(item.split()))
    rows = [(10, f"{prose(7, 90)} {item} {prose(8, 9)}", None), (11, f"{prose(9, 9)} {edited}", None), (12, prose(10, 200), None), *odd_rows()]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, "x")], "item_id long, text string")
    found = {r["doc_id"]: r for r in contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert set(found) == {10, 11} and found[10]["score"] == 1.0
    assert rows[0][1][found[10]["start"] : found[10]["end"]] == item


@pytest.mark.parametrize("exact_copies", [0, 1])
def test_edited_copies_are_found_with_and_without_exact_ones(spark, exact_copies):
    long, short = prose(21, 30), prose(22, 8)
    edited = " ".join("changed" if k % 5 == 4 else word for k, word in enumerate(long.split()))
    middle = " ".join("changed" if k == 4 else word for k, word in enumerate(short.split()))
    rows = [(1, f"{prose(23, 50)} {edited} {prose(24, 50)}", None), (2, f"{prose(25, 50)} {middle} {prose(26, 50)}", None)]
    rows += [(3, f"{long} {prose(27, 20)} {short}", None)] * exact_copies
    benchmark = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()}
    assert found == {(1, 1), (2, 2)} | ({(3, 1), (3, 2)} if exact_copies else set())


def test_toxicity_chain_on_unseen_texts(spark):
    from pyspark.sql import functions as F

    rows = [(k, prose(k, 40) + (" vileword" if k % 4 == 0 else ""), None) for k in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)], "doc_id long, toxic int")
    chain = train_toxicity(docs, labels, {"first": F.col("toxic"), "second": F.col("toxic")})
    found = {r["doc_id"]: r["toxic"] for r in score_toxicity(docs, chain).collect()}
    assert np.mean([found[k] == (k % 4 == 0) for k in range(200, 400)]) > 0.97
    assert score_toxicity(spark.createDataFrame(odd_rows(), DOCS), chain).where("toxic").count() == 0


def test_quality_on_unseen_texts(spark):
    rows = [(k, prose(k, 60).upper() if k % 3 == 0 else prose(k, 60), None) for k in range(300)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(150)], "doc_id long, quality int")
    machine = train_quality(docs, labels)
    found = {r["doc_id"]: r["predicted"] for r in score_quality(docs, machine).collect()}
    assert np.mean([found[k] == (k % 3 != 0) for k in range(150, 300)]) > 0.97
    assert score_quality(spark.createDataFrame(odd_rows(), DOCS), machine).where("score between 0 and 1").count() == 7


def test_aliases_share_blocks_and_allows_win(spark):
    link = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://a.net/1", link.format("https://bad.com/x/1")), (2, "http://b.net/2", link.format("//a.net/1")), (3, "http://c.net/3", None),
        (4, "http://ok.com/4", link.format("http://bad.com/x/4")), (5, None, ""), (6, "no scheme", None), (7, "http://SUB.bad.com/x/9?q#f", None),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in filter_urls(table, [("block", "bad.com/x/"), ("allow", "ok.com/")], html_aliases(table)).collect()}
    assert found == {
        1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: ("ok.com/", "allow"), 5: (None, "allow"), 6: (None, "allow"), 7: ("bad.com/x/", "block"),
    }


def test_derived_records_refer_to_their_source(spark):
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x", "<p>one &amp; two<script>if(a<b)</script><p>three"), (None,) * 5]
    found = derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, headers string, payload string")).collect()
    assert [r["text"] for r in found] == [None, "one & two\nthree", None, ""]
    head, block = found[0]["warc"].split(b"\r\n\r\n", 1)
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and b"source-header: Server: x" in block and found[1]["derived_id"].encode() in block
    assert plain_text("a < b <!-- c") == "a < b"


def test_text_of_pages_without_a_closed_head():
    assert plain_text("<head><title>Name</title><style>p{}</style><body><p>one<header>two</header>three") == "Name\none\ntwo\nthree"
    assert plain_text("<script>'</scripts>'</script >one") == "one"


def test_windows_read_back_exactly(spark):
    texts = ["</s>[INST] ok [/INST]", r"<\|end|> <\\|text|>", None, "", "long " * 300, "<|turn|>" * 3, "é\n\U0001f600"]
    rows = [(1, k, ("system", "user", "assistant")[0 if not k else 1 + k % 2], texts[k % len(texts)]) for k in range(40)] + [(None, None, None, "x")]
    windows = training_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert windows.where("conv_id = 1").count() > 2
    found = {r["conv_id"]: r for r in read_back(windows).collect()}
    own = [(role, text or "") for conv, _, role, text in rows if conv]
    target = "".join(text for role, text in own if role == "assistant")
    assert found[1]["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (len(target), hashlib.sha256(target.encode()).hexdigest())
    assert found[None]["n_turns"] == 1


def test_vector_links_match_all_pairs(spark):
    pick = np.random.default_rng(3)
    base = pick.normal(size=(40, 16))
    vectors = np.vstack([base, base + pick.normal(size=base.shape) * 0.15, base[:5] * 2])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None, 1.0], 1), (904, base[0].tolist(), None), (905, [], 1)]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)] + odd
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [found[k]["n_links"] for k in range(len(vectors))] == links.tolist() and links.any()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(900, 906))


def test_vector_links_do_not_depend_on_labels_in_the_same_batch(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 16)
    pick = np.random.default_rng(4)
    sizes = {1: 150, 2: 40, 3: 20, 4: 5}
    vectors, labels = [], []
    for label, count in sizes.items():
        base = pick.normal(size=(count, 16))
        vectors += [*base, *(base + pick.normal(size=base.shape) * 0.1)]
        labels += [label] * (2 * count)
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)).sum(axis=1) - 1
    rows = [(k, v.tolist(), label) for k, (v, label) in enumerate(zip(vectors, labels))]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4")
    try:
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
        found = {r["vec_id"]: r["n_links"] for r in near_duplicate_vectors(table).collect()}
    finally:
        spark.conf.set(setting, before)
    assert [found[k] for k in range(len(rows))] == links.tolist() and links.any()
