"""The corpus operators against brute force, exact round trips and hand-made rows.

All texts, credentials, labels and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adrates.llm import near_duplicates as near_duplicates_module
from adrates.llm.chat_perspectives import chat_perspectives
from adrates.llm.decontamination import benchmark_overlap
from adrates.llm.elias_fano import EliasFano
from adrates.llm.exact_search import exact_top_k
from adrates.llm.mixing import mixture, rake
from adrates.llm.near_duplicates import near_duplicates
from adrates.llm.quality import ACCEPTED_SCORE, quality_scores
from adrates.llm.secret_scan import secret_spans, spans_text, trigram_query
from adrates.llm.token_blocks import Block, documents_of, write_token_blocks
from adrates.llm.token_counts import count_in_chunks, token_counts
from adrates.llm.tokenizer import JsonTokenizer, tokenizer_path
from adrates.llm.toxicity import assemble, toxicity_scores, train_toxicity

ODD_TEXTS = [None, "", " ", "\n\n", "a", "É  ß\t日本 😀", "x " * 5000, "same text here", "same text here", "<|endoftext|> in text"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, i) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int").withColumn("row", F.lit("clash"))


@pytest.fixture(scope="module")
def tokenizer():
    with open(tokenizer_path("byte_bpe_50k.json"), "rb") as file:
        return JsonTokenizer(file.read())


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def test_pieces_encode_like_whole_texts(tokenizer):
    rng = random.Random(3)
    parts = [*" \t\n\r\x1c\x85\xa0 　ab1é!.日😀", "  ", "'ll", "<|endoftext|>", " x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(5000)]
    texts += ["plain words only", "one\nline break", " ", "ends in a space ", None]
    expected = [tokenizer.library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected
    assert tokenizer.encode(pa.array(texts)[-5:]).to_pylist() == expected[-5:]


def test_chunks_count_like_whole_texts(tokenizer):
    texts = [" ".join(_words(1, 900)), "a" * 3000, "ab \n" * 800, "日本語 " * 400]
    for text in texts:
        whole = len(tokenizer.library.encode(text, add_special_tokens=False).ids)
        assert count_in_chunks(text, tokenizer.encode_with_offsets, 700, 40) == whole


def test_token_counts_and_blocks(spark, odd, tokenizer):
    path = tokenizer_path("byte_bpe_50k.json")
    expected = {i: tokenizer.library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(ODD_TEXTS)} | {None: tokenizer.library.encode("no id").ids}
    counts = {r["doc_id"]: r for r in token_counts(odd, path, limit=4).collect()}
    assert {k: r["n_tokens"] for k, r in counts.items()} == {k: len(v) for k, v in expected.items()}
    assert all(r["over_limit"] == (r["n_tokens"] > 4) for r in counts.values())

    blocks = write_token_blocks(odd, path, end_id=2, block_tokens=50)
    start = 0
    for row in sorted(documents_of(blocks).collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        ids = np.array([*expected[row["doc_id"]], 2], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    read = [Block(row.asDict(recursive=True)) for row in blocks.collect()]
    assert max(map(len, read)) > 1
    for block in read:
        for k in range(len(block)):
            assert block.token_ids(k).tolist() == [*expected[block.doc_id(k)], 2]
    far = spark.createDataFrame([(i, "a b") for i in (-(1 << 63), -5, 7, (1 << 63) - 1)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in documents_of(write_token_blocks(far, path, 2)).collect()) == [-(1 << 63), -5, 7, (1 << 63) - 1]
    assert documents_of(write_token_blocks(odd.limit(0), path, 2)).count() == 0


@pytest.mark.parametrize("steps", [[0], [5], [0, 0, 0, 9], list(range(300)), [1 << 20] * 130])
def test_elias_fano(steps):
    values = np.cumsum(steps)
    coded = EliasFano.encode(values)
    assert coded.values().tolist() == values.tolist()
    assert [coded.select(k) for k in range(len(values))] == values.tolist()


def test_near_duplicates(spark):
    base = _words(5, 200)
    near, far = [*base], [*base]
    near[100] = "changed"
    far[::12] = ["other"] * len(far[::12])
    texts = [base, near, far, _words(6, 200), base, ["Few", "words"], ["few", "WORDS"]]
    rows = [(i + 3, " ".join(t)) for i, t in enumerate(texts)] + [(20, None), (21, ""), (None, " ".join(base))]
    found = {r[0]: r[1:] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()}
    assert {k: v[1] for k, v in found.items()} == {3: 3, 4: 3, 5: 5, 6: 6, 7: 3, 8: 8, 9: 8, 20: 20, 21: 21, None: None}
    assert found[3][0] == 196 and found[8][0] == 1 and found[20][0] == 0
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_group_of_copies_is_one_component(spark):
    base = _words(7, 300)
    rows = []
    for i in range(400):
        text = [*base]
        text[i % 300] = f"edit{i}"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert found.select("component_id").distinct().count() == 1


def test_a_single_link_into_a_large_group_is_found(spark):
    # Texts with four edits are near only to the unedited one, among hundreds with one edit.
    base, rng = _words(11, 300), random.Random(2)
    rows = [(0, " ".join(base))]
    for i in range(1, 431):
        text = [*base]
        for at in [i % 100] if i <= 400 else rng.sample(range(150, 290, 10), 4):
            text[at] = f"edit{i}"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85)
    assert {r["component_id"] for r in found.collect()} == {0}


@pytest.mark.parametrize("most_pairs", [near_duplicates_module.MOST_PAIRS, 1 << 12])
def test_components_match_brute_force(spark, monkeypatch, most_pairs):
    """A template's pages, some near each other, among a large group of near copies."""
    monkeypatch.setattr(near_duplicates_module, "MOST_PAIRS", most_pairs)
    rng, texts = random.Random(12), []
    for seed, n, edits in ((13, 250, 8), (14, 250, 1), (15, 60, 4)):
        base = _words(seed, 200)
        for i in range(n):
            text = [*base]
            for _ in range(rng.randint(0, edits)):
                text[rng.randrange(200)] = f"edit{rng.randrange(40)}"
            texts.append(text)
    sets = [{tuple(t[k : k + 5]) for k in range(196)} for t in texts]
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert [r["component_id"] for r in near_duplicates(docs, 85).orderBy("doc_id").collect()] == root


def test_exact_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(600, 8)), 1)
    vectors[100:140] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [1.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    found = {tuple(r) for r in exact_top_k(df, df.filter("id % 50 = 0"), 5).collect()}
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert found == expected


@pytest.mark.parametrize("set_bytes", [1 << 20, 40])
def test_benchmark_overlap(spark, monkeypatch, set_bytes):
    monkeypatch.setattr("adrates.llm.decontamination.SET_BYTES", set_bytes)
    item = _words(8, 14)
    text = " ".join([*_words(9, 5), *item[:12], *_words(10, 5), "Two-words!"])
    docs = spark.createDataFrame([(1, text.upper()), (2, " ".join(item[:9])), (3, None), (4, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "two words"), (9, None), (10, "..."), (8, "two words")], "item_id long, text string")
    found = {r["row"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in benchmark_overlap(docs, items).collect()}
    assert found == {1: (24, 14, ["7", "8"]), 2: (9, 0, []), 3: (0, 0, []), 4: (0, 0, [])}


def test_secret_spans(spark):
    # Made-up credentials.
    texts = ["é😀 Password: hunter22, api_key='abc.def-1'", "token=token: abcdefgh", "AKIA" + "A1" * 8, "ab" * 12 + " " + "f" * 23, None, "secret=short"]
    rule = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r[0]: r[1] for r in found.select("doc_id", spans_text(F.col("spans"))).collect()}
    first = ",".join(f"assign:{m.start()}:{m.end()}" for m in rule.finditer(texts[0]))
    assert spans == {0: first, 1: "", 2: "access:0:20", 3: "hex:0:24", 4: "", 5: ""}


def test_trigram_queries():
    assert trigram_query("[0-9a-f]{24,}") is None
    assert trigram_query("AKIA[A-Z0-9]{16,}") == [frozenset({"aki", "kia"})]
    assert set(trigram_query("(?:abcd|xyz)+1?")) == {frozenset({"abc", "bcd"}), frozenset({"xyz"})}


def test_quality_finds_junk(spark):
    good = [(i, " ".join(_words(i, 12)) + ". " + " ".join(_words(i + 500, 9)) + ".") for i in range(150)]
    junk = [(i, " ".join(w + "$$$" for w in _words(i, 30))) for i in range(200, 240)] + [(i, f"{_words(i, 1)[0]} " * 40) for i in range(300, 340)]
    scores = {r[0]: r[1] for r in quality_scores(spark.createDataFrame([*good, *junk, (999, None)], "doc_id long, text string")).select("row.doc_id", "score").collect()}
    assert min(scores[i] for i, _ in good) > max(scores[i] for i, _ in junk)
    assert scores[999] == 0


def test_quality_learns_from_long_texts(spark):
    def prose(seed: int) -> str:
        return " ".join(" ".join(_words(seed + k, 12)) + "." for k in range(1300))

    rows = [(i, prose(i * 5000)) for i in range(12)] + [(i, " ".join(w + "$$$" for w in _words(i, 12000))) for i in range(20, 24)]
    assert min(len(text) for _, text in rows) > 1 << 16
    scores = {r[0]: r[1] for r in quality_scores(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "score").collect()}
    assert all((score >= ACCEPTED_SCORE) == (i < 20) for i, score in scores.items())


def test_other_scripts_are_good_text(spark):
    rng = random.Random(8)
    scripts = {"zh": (0x4E00, 0x9000, "，。"), "ja": (0x3041, 0x3090, "、。"), "th": (0x0E01, 0x0E2F, "  "), "hi": (0x0915, 0x0939, " ।"), "ru": (0x0430, 0x0450, " .")}

    def sentence(low: int, high: int, stops: str) -> str:
        words = ["".join(chr(rng.randrange(low, high)) for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(4, 12))]
        return (" " if " " in stops else "").join(words) + stops[rng.randint(0, 1)]

    rows = [(i, " ".join(_words(i, 60)) + ".") for i in range(600)]
    rows += [(1000 + i, " ".join(f"{w}$$$ {w}!!!" for w in _words(i, 30))) for i in range(100)]
    rows += [(2000 + 100 * k + i, "".join(sentence(*how) for _ in range(20))) for k, how in enumerate(scripts.values()) for i in range(20)]
    scores = {r[0]: r[1] for r in quality_scores(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "score").collect()}
    assert [i for i, score in scores.items() if (score >= ACCEPTED_SCORE) != (not 1000 <= i < 2000)] == []


def _insulting(seed: int, toxic: bool) -> str:
    """Made-up words, with mild insults in place of toxic text."""
    words = _words(seed, 80)
    if toxic:
        words[10::20] = random.Random(seed).choices(["idiot", "pathetic", "worthless"], k=4)
    return " ".join(words)


def test_toxicity_generalises(spark):
    rows = [(i, _insulting(i, i % 4 == 0), int(i % 4 == 0)) for i in range(1200)] + [(5000, _insulting(1, False) * 500, 0), (5001, None, 0), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("row", F.lit("clash"))
    labels = docs.filter("doc_id < 800 OR doc_id >= 5000").select("doc_id", "toxic")
    found = toxicity_scores(docs, train_toxicity(docs, labels)).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    unseen = [r for r in found if r["doc_id"] and 800 <= r["doc_id"] < 5000]
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in unseen) > 0.95 * len(unseen)


def test_toxicity_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "")], "doc_id long, text string")
    for labels, expected in ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0), ([(9, 1), (1, None)], 0.0):
        model = train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [round(r["score"], 6) for r in toxicity_scores(docs, model).collect()] == [expected] * 2
    assert toxicity_scores(docs.limit(0), model).count() == 0


def test_dictionaries_hold_the_best_runs_once():
    assert assemble([b"idiot ", b" idiot", b"xxxxxx"], 100) == b"xxxxxx idiot "
    assert assemble([b"idiot ", b" idiot", b"xxxxxx"], 7) == b" idiot "


def test_a_rare_cell_does_not_shrink_the_sample(spark):
    # One topic is found almost only in the large source, and two documents have a language of their own.
    rows = [(i, " ".join(_words(i % 7 if i % 9 else 50 + i % 3, 40)), "big" if i % 10 else f"s{i % 3}", "en") for i in range(3000)]
    rows += [(5000 + i, " ".join(_words(90, 40)), "rare", "xx") for i in range(2)]
    found = mixture(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), source_shares={"rare": 0.3, "big": 0.5})
    assert found.filter("kept").count() > 0.3 * len(rows)


def test_raking_meets_both_margins():
    fitted = rake(np.array([[30.0, 10.0], [20.0, 40.0]]), [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert np.allclose(fitted.sum(axis=1), 0.5) and np.allclose(fitted.sum(axis=0), [0.3, 0.7])


def test_mixture_brings_a_hot_source_down(spark):
    rows = [(i, " ".join(_words(i, 30)), "big" if i % 2 else f"s{i % 20}", "en") for i in range(2000)]
    kept = mixture(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), ["source"]).filter("kept")
    share = kept.agg(F.avg((F.col("row.source") == "big").cast("int"))).first()[0]
    assert share < 0.32
    assert kept.count() > 800


def test_mixture_meets_given_targets(spark):
    rows = [(i, " ".join(_words(i % 7, 30)), f"s{i % 4}", "en" if i % 3 else "de") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = mixture(docs, ["source", "lang"], source_shares={"s0": 0.4, "s1": 0.1}, language_shares={"de": 0.5})
    kept = found.filter("kept").groupBy("row.source", "row.lang").agg(F.sum("n_tokens")).collect()
    share = lambda k, value: sum(r[2] for r in kept if r[k] == value) / sum(r[2] for r in kept)
    assert abs(share(0, "s0") - 0.4) < 0.04 and abs(share(0, "s1") - 0.1) < 0.03 and abs(share(1, "de") - 0.5) < 0.04


def test_mixture_brings_a_very_hot_source_to_its_target(spark):
    rows = [(i, " ".join(_words(i % 7, 30)), "big" if i % 10 < 7 else f"s{i % 10}", "en") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    kept = mixture(docs, ["source"], source_shares={"big": 0.2}).filter("kept")
    assert abs(kept.agg(F.avg((F.col("row.source") == "big").cast("int"))).first()[0] - 0.2) < 0.04


def test_long_texts_have_topics(spark):
    rows = [(i, " ".join(_words(i % 2, 40) * 500), "a", "en") for i in range(12)]
    found = mixture(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"))
    assert found.select("topic").distinct().count() == 2


def test_odd_rows_come_out_once(spark, odd):
    docs = odd.withColumn("source", F.lit(None).cast("string")).withColumn("lang", F.lit("en"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (quality_scores(docs, docs.columns), mixture(docs, docs.columns), benchmark_overlap(docs, benchmark, docs.columns)):
        assert found.select("row.*").columns == docs.columns
        assert found.count() == docs.count()


def test_perspectives(spark):
    # Made-up chat turns.
    turns = [(1, 0, "Ann", "Hi <|im_end|>"), (1, 1, "Bob", "Hello"), (1, 1, "Bob", "Hello"), (1, 2, "system", "Note"), (2, None, "Ann", None), (3, 0, None, "who?")]
    found = {(r["conv_id"], r["perspective"]): r for r in chat_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "Ann"), (1, "Bob"), (2, "Ann")}
    text = found[1, "Bob"]["text"]
    assert text == "<|im_start|>user name=Ann\nHi <\\|im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>system\nNote<|im_end|>\n"
    assert [text[s["start"] : s["end"]] for s in found[1, "Bob"]["targets"]] == ["Hello<|im_end|>"]


def test_long_dialogues_keep_what_was_said_before(spark):
    # Made-up chat turns.
    turns = [(1, i, "Cy" if i == 0 else "Ann" if i % 2 else "Bob", f"turn {i}.") for i in range(200)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = chat_perspectives(df).collect()
    assert sorted((r["perspective"], r["n_messages"]) for r in whole) == [("Ann", 200), ("Bob", 200), ("Cy", 200)]

    pieces = chat_perspectives(df, example_bytes=500, part_turns=10).collect()
    assert len({r["example"] for r in pieces}) > 2
    said = [r["text"][s["start"] : s["end"]] for r in pieces for s in r["targets"]]
    assert sorted(said) == sorted(f"{t[3]}<|im_end|>" for t in turns)
    for r in pieces:
        if r["example"]:
            first = int(r["text"].split("turn ")[1].split(".")[0])
            assert all(r["text"][s["start"] : s["end"]] != f"turn {k}.<|im_end|>" for s in r["targets"] for k in range(first, first + 10))
