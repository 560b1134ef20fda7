"""Page text, language model, token files, shards, pieces and chat format on small rows."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from geosight.config import new_run_dir
from geosight.llm import chat_format, jobs, language_model, main_text, pieces, shards, token_files

TEXTS = [None, "", " ", "The cat", "The cat sat.\nThe  cat sat.", "naïve 🙂 ▁ x", "word " * 3000, "x" * 5000, "The cat",
         "<|endoftext|> </s> #"]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, shard string")


# Made-up page with the usual furniture.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header>
<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav><div class="cookie-notice">We use cookies &amp; more</div>
<main><article><h1>A &lt;title&gt;</h1><p>First   para&shy;graph<br>goes on.<p>Short.<script>var x = "<p>no</p>"</script>
<ul><li>item <b>one</b></li></ul></article><section class="comments"><p>I disagree with all of this.</p></section></main>
<aside>Read this too</aside><form><p>Your mail</p></form><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    want = "A <title>\n\nFirst para­graph goes on.\n\nShort.\n\nitem one"
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>"), (5, "u", "<p>a <b")]
    found = {r.page_id: r for r in main_text.page_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == want and found[1].n_chars == len(want)
    assert found[2].text == found[3].text == found[4].text == ""


# Made-up layouts around one article: left-out or missing end tags, wrappers of the whole page, and named furniture.
ARTICLE = "<h1>Rivers in spring</h1><p>The rivers rise early this year, and the lower meadows stand under water.</p>"
READERS = "<p>I saw this too, down by the old mill, and my neighbours saw it on the same day as I did last week.</p>"
LAYOUTS = [
    f"<html><head><title>Site</title><meta charset=utf-8><body>{ARTICLE}",
    f"<head><title>Site</title>{ARTICLE}",
    f"<title>Site</title><div>{ARTICLE}</div>",
    *(f'<body><div class="{name}"><nav><a href=/>Home</a></nav>{ARTICLE}</div>'
      for name in ("has-sidebar", "no-sidebar", "social-science", "comments-open", "sidebar-wrapper", "page with_sidebar")),
    f"<body><form action=/><header><p>Site</p></header><div>{ARTICLE}</div><footer>Imprint</footer></form>",
    f"<body><div><button>Menu<div>{ARTICLE}</div></div>",
    f"<body><button>Menu{ARTICLE}",
    f'<body><div class="widget"><main>{ARTICLE}</main></div>',
    *(f'<body><div>{ARTICLE}</div><div class="{name}">{READERS * 3}</div>'
      for name in ("commentlist", "userComments", "comment-list", "comments", "post_comments")),
    f'<body>{ARTICLE}<div id="comments"><article class="comment">{READERS}</article></div>',
    f'<body><div class="header"><p>The daily news of all the towns along the river and its valley</p></div>{ARTICLE}',
    f"<body>{ARTICLE}<form><p>Leave your address here and we will write to you</p><input></form>",
]


@pytest.mark.parametrize("page", LAYOUTS)
def test_layouts_keep_the_article_alone(page):
    want = "Rivers in spring\n\nThe rivers rise early this year, and the lower meadows stand under water."
    assert main_text.main_text(page, main_text.trained_tree()) == want


def test_main_text_of_long_pages_and_no_pages(spark):
    long = "<article>" + "<p>one more line of text</p>" * 50_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", long), (1, "u", long)], "page_id long, url string, html string")
    assert [r.n_chars for r in main_text.page_texts(pages).collect()] == [50_000 * 23 - 2] * 2
    assert main_text.page_texts(pages.limit(0)).count() == 0


def test_tree_fits_its_table():
    tree = main_text.trained_tree()
    for line in main_text.LABELLED_BLOCKS.strip().splitlines():
        *row, good = map(float, line.split())
        for i in (2, 4, 6):
            row[i] /= 100
        assert main_text.is_main(tree, row) == bool(good)


def test_language_model_base_and_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = language_model.score_documents(docs, F.col("doc_id") % 5 == 1).collect()
    texts = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i % 5 != 1 for w in words)
    norm = math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for r in found:
        words = texts[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(math.log10(counts[w] + 0.5) - norm for w in words))
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_of_odd_rows(documents):
    for rule in (F.lit(None).cast("boolean"), F.lit(True), F.col("doc_id") < 5):
        found = language_model.score_documents(documents, rule).collect()
        assert len(found) == len(TEXTS) and all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in found)
    assert language_model.score_documents(documents.limit(0), F.lit(False)).count() == 0


def test_count_filter():
    keys, counts = np.arange(5000), np.arange(5000) % 900 + 1
    found = language_model.CountFilter(1 << 21)
    found.add(keys, counts)
    stored = found.counts(keys)
    # A false hit raises a count by a step or two.
    assert (stored <= counts).mean() > 0.9 and (stored > 0.88 * counts).all()
    assert (found.counts(np.arange(10**6, 10**6 + 50_000)) == 0).all()


@pytest.mark.parametrize("part_pairs,max_words", [(10**7, 1 << 22), (500, 1 << 22), (500, 300)])
def test_next_word_probabilities_add_up(spark, monkeypatch, part_pairs, max_words):
    """Made-up texts; with one and many filter parts, and with most words in shared classes."""
    monkeypatch.setattr(language_model, "MAX_WORDS", max_words)
    monkeypatch.setattr(language_model, "PASS_PARTS", 3)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(800)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(800)], k=60)) for _ in range(60)]
    held = texts[:5] + ["w1 w2 never w3", "", "w0 " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(held)], "doc_id long, text string")
    training = docs.where("doc_id < 1000").withColumn("held_out", F.lit(False))
    model, _ = language_model.count_words(training)
    pairs = language_model.count_pairs(language_model.numbered(training, model), model)
    filters, parts = language_model.filter_parts(pairs, 1 << 18, part_pairs)
    assert (parts > 1) == (part_pairs == 500)
    built = {r.part: language_model.CountFilter(np.frombuffer(r.bits, np.uint64)) for r in filters.collect()}
    places = np.arange(len(model.chance))
    for before in [*np.flatnonzero(model.followed)[:40], *np.argsort(-model.followed)[:5]]:
        pairs = before << 32 | places
        part = language_model.part_of(pairs, parts)
        counts = np.zeros(len(pairs), np.int64)
        for k, found in built.items():
            counts[part == k] = found.counts(pairs[part == k])
        assert model.probabilities(pairs, counts).sum() == pytest.approx(1, abs=0.05)

    # The exact model: counts in place of the filter's levels, without shared classes.
    if max_words > 1000:
        single, double = Counter(), Counter()
        for text in texts:
            tokens = ["", *text.split(), ""]
            single.update(tokens[1:])
            double.update(zip(tokens, tokens[1:], strict=False))
        followers = Counter(v for v, _ in double)
        norm = sum(single.values()) + 0.5 * (len(single) + 1)
        report = language_model.score_documents(docs, F.col("doc_id") >= 1000, 1 << 18, part_pairs)
        for r in report.where("doc_id >= 1000").collect():
            tokens, exact = ["", *held[r.doc_id - 1000].split(), ""], 0.0
            for v, w in zip(tokens, tokens[1:], strict=False):
                rest = 0.75 * followers[v] / single[v] if single[v] else 1.0
                exact += math.log10(max(double[v, w] - 0.75, 0) / max(single[v], 1) + rest * (single[w] + 0.5) / norm)
            # Levels of counts are an eighth apart.
            assert r.score == pytest.approx(exact, abs=math.log10(9 / 8) * r.n_tokens + 0.01)


def test_token_files_round_trip(spark, documents):
    path = jobs.tokenizer_file("word_bpe_49k.json")
    for length in (7, 2048):
        files = token_files.write_token_files(documents, path, new_run_dir(spark, "tokens"), length)
        plain = Tokenizer.from_file(path)
        found, start = {r.doc_id: r for r in token_files.token_file_report(files).collect()}, 0
        for i, text in enumerate(TEXTS):
            ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
            assert (found[i].start, found[i].n_tokens) == (start, len(ids))
            assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)
    own = token_files.encoder(path).encode([(t or "").encode() for t in TEXTS])
    assert [np.frombuffer(o, "<u2").tolist() for o in own] == [plain.encode(t or "", add_special_tokens=False).ids
                                                               for t in TEXTS]
    empty = token_files.write_token_files(documents.limit(0), path, new_run_dir(spark, "tokens"))
    assert token_files.token_file_report(empty).count() == 0


def test_words_are_remembered_without_closing_marks():
    path, rng = jobs.tokenizer_file("word_bpe_49k.json"), random.Random(5)
    words, plain = token_files.WordEncoder(path), Tokenizer.from_file(path)
    names = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(500)]
    # Made-up texts: words with closing marks, then any mix of marks, spaces, accents and names of special tokens.
    parts = ["a", "B", "7", ".", ",", "'", "s", " ", " ", "\n", "é", "\u0301", "<|endoftext|>", "|", ">", "\0", "\u00a0", "中"]
    for texts in ([f"{n}, {n}. {n}" for n in names], ["".join(rng.choices(parts, k=40)) for _ in range(2000)]):
        found = words.encode([t.encode() for t in texts])
        assert [np.frombuffer(f, "<u2").tolist() for f in found] == [
            e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
        if texts[0].startswith(names[0]):
            assert len(words.known) == len({*names, ",", "."})


def test_shards_are_even_and_gapless(spark, documents):
    rows = spark.range(0, 5000, 1, 7).select("id", (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("slot"))
    found = shards.balanced_shards(rows, "size", 16).toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(sums) == 16 and sums.max() - sums.min() <= 2 * 97
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert sorted(found["id"]) == list(range(5000))
    assert shards.shard_report(documents).count() == len(TEXTS)
    assert shards.shard_report(documents.limit(0)).count() == 0


def test_pieces_decode_to_the_text(documents):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    found = pieces.with_pieces(documents, path).collect()
    assert all(r.lossless for r in found) and found == pieces.with_pieces(documents, path).collect()
    codec, library = pieces.PieceCodec(path, 0.0), SentencePieceProcessor(model_file=path)
    for text in TEXTS:
        if text and "▁" not in text:
            assert codec.encode(text).tolist() == library.encode(text)
    varied = pieces.PieceCodec(path, 0.3)
    assert varied.segment(" something") == varied.segment_long(" something")
    assert len({tuple(pieces.PieceCodec(path, 0.3, seed).segment(" something")) for seed in range(8)}) > 1


def test_every_occurrence_draws_its_own_skipped_merges():
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    codec, plain = pieces.PieceCodec(path), pieces.PieceCodec(path, 0.0)
    word, seen = " something", Counter()
    for key in range(2000):
        ids = codec.segment(word, key)
        assert ids == codec.segment_long(word, key)
        seen[tuple(ids)] += 1
    assert len(seen) > 5 and seen.most_common(1)[0][0] == tuple(plain.segment(word))
    one, other = (codec.encode(end + word * 500).tolist() for end in "ab")
    assert one[-400:] != other[-400:]
    short = [codec.encode(f"{i}{word}").tolist()[1:] for i in range(10, 500)]
    assert len({tuple(ids[-3:]) for ids in short}) > 5
    texts = ["", "naïve 🙂 ▁ x", "x" * 500 + word * 40, "a\n\n  b "]
    ids, lengths = codec.encode_all(texts)
    assert ids.tolist() == [i for t in texts for i in codec.encode(t).tolist()]
    assert lengths.tolist() == [len(codec.encode(t)) for t in texts]


def test_memory_of_a_slice_of_pieces():
    rng = random.Random(5)
    # Made-up words, most of them rare, as in real text.
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 14))) for _ in range(20_000)]
    texts = [" ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(400)) for _ in range(300)]
    codec = pieces.PieceCodec(jobs.tokenizer_file("piece_bpe_32k.model"))
    tracemalloc.start()
    try:
        codec.encode_all(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 30 * sum(map(len, texts))


# Made-up turns that contain control strings of chat templates.
CONTROL = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", r"<\|end|> <\\| |\> [\INST]", "<|||>", ""]


def test_chat_round_trip_and_loss_mask(spark):
    rows = [(c, t, ("user", "assistant", "system")[t % 3], CONTROL[(c + t) % 5]) for c in range(5) for t in range(6)]
    rows += [(9, None, None, None), (9, 0, "assistant", None), (None, 0, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    turns = chat_format.canonical_turns(chat_format.gathered(table), "conv_id")
    out = chat_format.formatted(turns).select("turns", chat_format.read_back(F.col("formatted")).alias("back"),
                                              chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    for r in out.collect():
        assert r.turns == r.back
        assert r.loss == "".join(t.text for t in r.turns if t.role == "assistant")
    assert chat_format.chat_report(table).count() == 7
    assert chat_format.chat_report(table.limit(0)).count() == 0


def test_layouts_become_the_same_turns(spark):
    sql = ["named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')",
           "named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')"]
    tables = [spark.sql(f"SELECT 1 AS id, array({sql[0]}) AS messages, 'm' AS source"),
              spark.sql(f"SELECT 1 AS id, array({sql[1]}) AS conversations"),
              spark.sql("SELECT 1 AS id, 'q' AS prompt, 'a' AS completion"),
              spark.sql("SELECT 1 AS id, 'q' AS instruction, string(null) AS input, 'a' AS output")]
    for table in tables:
        assert chat_format.canonical_turns(table, "id").first().turns == [("user", "q"), ("assistant", "a")]
    with pytest.raises(ValueError, match="title"):
        chat_format.canonical_turns(spark.sql("SELECT 1 AS id, 't' AS title"), "id")
