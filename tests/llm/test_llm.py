"""Training-data operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from airlens.llm import bpe, chat, language, lines, packing, pii, simhash, vectors, web_text
from airlens.llm.chat_digest import conversation_digests
from airlens.llm.components import components

WORD = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, source string, component_id string, bucket int"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, NULLs, blanks and a very long text, with column names the operators use too."""
    draw = random.Random(1)
    base = [f"{sentence(draw, 40)}\n{sentence(draw, 30)}\n{sentence(draw, 3)}" for _ in range(30)]
    texts = [*base, *base[:5], *[t + " more" for t in base[5:9]], None, "", " \n ", "a" * 30_000, "<|endoftext|> Σ É ½ <|"]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base[0], None, None, None)], DOCS)


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_encoding_equals_the_tokenizers_library(path):
    draw = random.Random(2)
    texts = ["", "ΑΣ İ ²½ it's I'LL x__y", "<|endoftext|>ab<|endof", "日本語" * 90, "abcab" * 3000, "é́ a\x1cb  c\n\n d"]
    texts += [sentence(draw, 200), "".join(draw.choices("theinrgsaouv ", k=9000))]
    library, encoder, decoder = tokenizers.Tokenizer.from_file(path), bpe.encoder(path), bpe.Decoder(path)
    for text in texts:
        ids = np.frombuffer(b"".join(encoder.stream(text)), "<u4").tolist()
        decoder.reset()
        decoded = decoder.text(ids[:3]) + decoder.text(ids[3:], final=True)
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("path", [WORD, BYTE])
def test_encoding_in_pieces_equals_the_tokenizers_library(monkeypatch, path):
    monkeypatch.setattr(bpe, "_PIECE", 5)
    draw, library, encode = random.Random(8), tokenizers.Tokenizer.from_file(path), bpe.Encoder(path)
    for _ in range(3000):
        text = "".join(draw.choices("ab!'s1\x1c\x1d\x1e\x1f \t\n\x0b\x85\xa0é", k=30))
        assert np.frombuffer(b"".join(encode.stream(text)), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("mixture", [None, {"s0": 1, "s1": 1}])
def test_packing_places_every_token_once(docs, mixture):
    library = tokenizers.Tokenizer.from_file(BYTE)
    pieces = packing.pack(docs, BYTE, sequence=64, sequences_per_window=4, mixture=mixture).toPandas()
    by_sequence = pieces.sort_values("offset").groupby("sequence_id")
    assert all((g.offset == g.length.cumsum() - g.length).all() for _, g in by_sequence)
    sizes = by_sequence.length.sum()
    assert (sizes[:-7] == 64).all() and all(n & (n - 1) == 0 for n in sizes)
    assert all(zlib.crc32(p.ids) == p.ids_crc32 for p in pieces.itertuples())
    for row in docs.where("doc_id > 0").collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids and (own.doc_tokens == len(ids)).all()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_components_around_busy_nodes(spark, monkeypatch):
    monkeypatch.setattr("airlens.llm.components._FEW_LINKS", 3)
    monkeypatch.setattr("airlens.llm.components._PARTS", 4)
    links = [(500, i) for i in range(10, 60)] + [(5, i) for i in range(100, 150)] + [(149, 500), (700, 701)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {n: 700 if n >= 700 else 5 for link in links for n in link}


def test_covering_masks_miss_no_pair_within_the_radius():
    draw = random.Random(3)
    for _ in range(3000):
        difference = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(m & difference == 0 for m in simhash.covering_masks())


def test_one_of_each_group_of_near_duplicates_stays(docs):
    rows = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        new = {i: min(root[j] for j in prints if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 4) for i in prints}
        changed, root = new != root, new
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    assert {r.doc_id: r.component_id for r in found.where("doc_id is not null").collect()} == root
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({*root.values()})


def test_one_of_each_group_of_similar_lines_stays(docs):
    rows = sorted((r.doc_id, r.text or "") for r in docs.where("doc_id is not null").dropDuplicates(["doc_id"]).collect())
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in text.split("\n"):
            own = lines.shingles(line.strip())
            if not own or not any(len(own & s) >= 0.8 * len(own | s) for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        if "".join(kept).strip() or not text.strip():
            expected[doc_id] = "\n".join(kept)
    found = lines.drop_repeated_lines(docs.where("doc_id is not null"))
    assert {r.doc_id: r.text or "" for r in found.collect()} == expected


def test_columns_named_like_those_of_the_operators_stay(docs):
    named = docs.where("doc_id < 12").selectExpr(
        "doc_id", "text", "bucket AS doc", "bucket AS _doc", "bucket AS numbers", "bucket AS row", "bucket AS `a.b`", "bucket AS `fingerprint`"
    )
    for operator in (lines.drop_repeated_lines, simhash.keep_one_of_each):
        found = operator(named)
        assert found.columns == named.columns
        assert {tuple(r[2:]) for r in found.collect()} == {(1,) * 6}


def test_frequent_lines_are_signed_once_in_a_task():
    texts = pa.record_batch({"doc": [1, 2], "doc_id": [1, 2], "text": ["one line\nother line", " one line \n\none line"]})
    (found,) = lines._signed_lines(iter([texts]))
    assert found["number"].to_pylist() == [0, 1, 0, 2]
    assert [len(bands) for bands in found["bands"].to_pylist()] == [lines.BANDS, lines.BANDS, 0, 0]
    assert [sketch is None for sketch in found["sketch"].to_pylist()] == [False, False, True, True]


def test_languages_are_told_apart(spark):
    # Made up: two languages that share letters but not syllables.
    draw = random.Random(4)
    syllables = {"xa": ["ta", "ro", "min", "sel"], "xb": ["at", "or", "nim", "les"]}
    rows = []
    for i in range(300):
        lang = draw.choice(sorted(syllables))
        rows.append((i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(12)), lang))
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 ½!", None)], "doc_id bigint, text string, lang string")
    found = language.identify(docs, language.learn(docs)).where(language.held_out() | (F.col("doc_id") >= 900)).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 900 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language.identify(docs, ()).collect()} == {"und"}


def test_every_labelled_language_gets_a_sample(spark):
    # Made up: texts far longer than a sample, one text repeated very often, and one language with a single text.
    draw = random.Random(5)
    rows = [(f"x{i % 20}", sentence(draw, 400)) for i in range(100)]
    rows += [("often", "again and again")] * 500 + [("often", sentence(draw, 9)) for _ in range(40)] + [("once", "only this")] * 9
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)], "doc_id bigint, text string, lang string")
    samples = dict(language.learn(docs, 100))
    assert samples.keys() == {lang for lang, _ in rows} and samples["once"].strip() == "only this"
    assert all(len(text) >= 100 for lang, text in samples.items() if lang != "once")
    assert samples["often"].count("again and again") <= 1


def test_documents_stay_where_no_language_was_learned(spark):
    rows = [(1, "some words", None), (2, "12 ½!", None), (3, None, None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(map(tuple, found.collect())) == [(1, "some words", "und"), (4, "é", "und")]


def test_words_are_parsed_whole():
    """Vowel signs belong to their word, and a word of any length is one word."""
    assert language._letters("हिन्दी में, 2 Café") == ["हिन्दी", "में", "café"]
    known = "abcdefgh" * 20
    identifier = language.Identifier((("x", known), ("y", "hgfedcba" * 20)))
    assert language._letters(known) == [known]
    assert identifier.identify(known)[0] == "x"
    assert identifier._counts(known) & ((1 << language._BITS) - 1) == 1


def test_phrases_are_longest_matches():
    text = "abracadabra banana bandana"
    automaton = language.SuffixAutomaton(text)
    draw = random.Random(6)
    for _ in range(300):
        word = "".join(draw.choices("abrcdnx ", k=12))
        count = at = 0
        while at < len(word):
            size = 1
            while at + size < len(word) and word[at : at + size + 1] in text:
                size += 1
            at, count = at + size, count + 1
        assert automaton.phrases(word) == count


def test_strict_personal_data_equals_plain_patterns(spark):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    draw = random.Random(7)
    # Made up: random text dense in the characters of addresses and numbers.
    texts = ["".join(draw.choices("ab129.@-+ ()é😀_\n", k=200)) for _ in range(300)] + [None, "", "1" * 20_000, "a." * 20_000]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        for kind, pattern in plain.items():
            spans = []
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0, "phone": 9 <= len(digits) <= 15}
                if fits[kind]:
                    spans.append((m.start(), m.end()))
            assert [(s.start, s.end) for s in row.base if pii.KINDS[s.kind] == kind] == spans


def test_many_numbers_in_one_text(spark):
    numbers = [4_111_111_111_111_111 + 7 * i for i in range(50_000)]

    def luhn(number: int) -> bool:
        digits = [int(d) for d in reversed(str(number))]
        return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0

    docs = spark.createDataFrame([(1, ", ".join(map(str, numbers)))], "doc_id long, text string")
    (row,) = pii.personal_data(docs).collect()
    card = pii.KINDS.index("card")
    assert [tuple(s) for s in row.base] == [(18 * i, card, 18 * i + 16) for i, n in enumerate(numbers) if luhn(n)]


def test_redaction_keeps_all_else(spark):
    # Made up: an address, a card number for tests, a phone number and a token.
    text = "é write a.b@example.com, card 4111 1111 1111 1111 or +1 (555) 010-9999 now"
    docs = spark.createDataFrame([(1, text, 7, "d"), (2, None, None, None), (3, "page 12", 7, "d")], "doc_id int, text string, n_chars int, doc string")
    found = {r.doc_id: r for r in pii.redact(docs).collect()}
    assert found[1].text == "é write [email], card [card] or [phone] now" and found[1].n_chars == len(found[1].text)
    assert tuple(found[2]) == (2, None, None, None) and found[3].text == "page 12"


def embeddings(spark):
    draw = np.random.default_rng(8)
    base = draw.standard_normal((60, 16))
    near = base[:20].repeat(3, 0) + draw.standard_normal((60, 16)) * 0.05
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.r_[base, near, base[:5]])]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, base[0].tolist(), None)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), rows


def test_embedding_links_equal_brute_force(spark):
    table, rows = embeddings(spark)
    good = [(i, np.array(v), label) for i, v, label in rows if i < 900]
    unit = {i: v / np.linalg.norm(v) for i, v, _ in good}
    labels = {i: label for i, _, label in good}
    linked = {i: [j for j in unit if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98] for i in unit}
    found = {r.vec_id: r for r in vectors.near_duplicates(table).collect()}
    assert len(found) == len(rows) and sum(map(len, linked.values())) > 20
    assert {i: found[i].n_links for i in unit} == {i: len(x) for i, x in linked.items()}
    assert all(found[i].component_id == found[j].component_id <= i for i in linked for j in linked[i])
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(900, 905))


def test_chains_of_embeddings_are_one_component(spark):
    # Each chain's ends are too far apart to be linked, and its middle comes last.
    draw = np.random.default_rng(9)
    rows = []
    for chain in range(40):
        plane = np.linalg.qr(draw.standard_normal((32, 2)))[0].T
        rows += [(3 * chain + i, (np.cos(a) * plane[0] + np.sin(a) * plane[1]).tolist(), 0) for i, a in enumerate((0, 0.24, 0.12))]
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1 + (i % 3 == 2), i - i % 3) for i in range(120)}


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET_TILE", 60)
    one = spark.range(600).select(F.lit(1).cast("bigint").alias("bucket"), F.col("id").alias("first_id"))
    sizes = [r["count"] for r in vectors.tile_pairs(one).groupBy("bucket").count().collect()]
    assert len(sizes) == 55 and max(sizes) < 200
    cloud = 1 + np.random.default_rng(10).standard_normal((600, 16)) * 0.01
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(cloud)], "vec_id bigint, embedding array<double>, label int")
    assert {(r.n_links, r.component_id) for r in vectors.near_duplicates(table).collect()} == {(599, 0)}


def test_nearest_equal_brute_force(spark):
    table, rows = embeddings(spark)
    good = {i: np.array(v) for i, v, _ in rows if i not in range(900, 904)}
    found = vectors.nearest(table, F.col("vec_id") % 20 == 0, 7).toPandas()
    for query in [i for i in good if i % 20 == 0]:
        scores = sorted((-float(np.sum(good[query] * v)), i) for i, v in good.items() if i != query)
        own = found[found.query_id == query].sort_values("rank")
        assert np.allclose(own.score, [-s for s, _ in scores[:7]]) and len(own) == 7


def test_chat_round_trip(spark):
    # Made up: turns that quote control strings, with a NULL text and a repeated row.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "a <\\| b"), (1, 1, "assistant", "a <\\| b"),
             (1, 2, "od\\d\nrole", None), (2, 0, "assistant", "é😀")]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    back = []
    for r in chat.format_turns(table, BYTE).sort("conv_id", "number").collect():
        assert r.formatted.count("<|im_end|>") == 1
        back.append((r.conv_id, *chat.read_turn(np.frombuffer(r.ids, "<u4"), r.loss_start, r.loss_end, BYTE)))
    assert back == [(c, role, text or "", (text or "") if role == "assistant" else "") for c, _, role, text in turns]
    assert {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(table, BYTE).collect()} == {1: (4, 14), 2: (1, 2)}


def test_article_text_of_a_page():
    # Made up: a page with everything that surrounds an article.
    page = """<html><head><title>No</title></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy this now.</div>
    <article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text.<p>Second.<br>Still.</p><div class="comments"><p>Nice!</p></div></article>
    <script>var x = "</p>";</script><form><label>Name</label></form><footer>&copy; us</footer></body></html>"""
    assert web_text.main_text(page) == "Title & more\nFirst bold text.\nSecond. Still."
    assert [web_text.main_text(p) for p in (None, "", "<p", "<!-- x", "<script>x")] == [""] * 5


@pytest.mark.parametrize("around", ['div class="content-sidebar-wrap"', 'div class="page has-sidebar"', "form"])
def test_an_article_counts_wherever_it_stands(around):
    # Made up: a page whose layout is named after what stands beside the article.
    page = f"""<{around}><p>Menu</p><article><h1>Title</h1><p>Some text.</p><div class="comments"><article>Nice!</article></div>
    </article></{around.split()[0]}><div hidden><article><p>Not shown.</p></article></div>"""
    assert web_text.main_text(page) == "Title\nSome text."


@pytest.mark.parametrize("beside", [
    "div class=comments", "section id=comments", "div hidden", 'div style="display: none"', "footer", "form", "nav", 'div class="cookie-notice"',
])
def test_what_is_not_the_article_stays_out_at_any_length(beside):
    # Made up: blocks much longer than the article, beside it and within it.
    other = f"<{beside}>{'<p>' + 'word ' * 250 + '</p>'}</{beside.split()[0]}>"
    assert web_text.main_text(f"{other}<article><h1>Title</h1>{other}<p>Some text.</p></article>{other}") == "Title\nSome text."
    assert web_text.main_text(other) == ""


def test_an_article_keeps_its_own_lists_of_links():
    links = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(6))
    page = f"<nav>{links}</nav><article><h1><a href=/>A title</a></h1><p>By us.</p><h2>References</h2><ul>{links}</ul></article>"
    assert web_text.main_text(page) == "\n".join(["A title", "By us.", "References", *(f"Source {i}" for i in range(6))])


def test_words_and_links_decide_where_no_element_tells():
    prose = "<p>" + "word " * 80 + "</p>"
    links = "".join(f"<li><a href=/{i}>More on {i}</a></li>" for i in range(5))
    assert web_text.main_text(f'<div class="has-sidebar"><ul>{links}</ul>{prose * 2}<ul>{links}</ul></div>').split() == ["word"] * 160


def test_elements_without_end_tag_leave_the_rest_of_the_page():
    article = "<article><p>Some text.</p></article>"
    for before in ("<head><title>T</title><body>", "<head><meta charset=utf-8><div>", "<svg/>", "<svg class='a' />", "<select>", "<svg-icon>"):
        assert web_text.main_text(f"<html>{before}{article}<p><svg></svg>") == "Some text."
        assert web_text.main_text(before + article) == "Some text."
    assert web_text.main_text(f"{article}<script>x = '{article}'") == "Some text."
    assert web_text.main_text("<svg>" * 200_000 + article) == "Some text."


def test_attribute_values_of_any_length_are_no_text():
    # Made up: markup within attributes, and quotes that are never closed.
    value = '<div class=sidebar hidden>Not text.</div> > ' * 500
    assert web_text.main_text(f"""<article data-page="{value}"><p title='{value}'>Some text.</p></article>""") == "Some text."
    assert web_text.main_text('<article><p title="x>Some text.</p><p>It is 5 long.</p></article>') == "Some text.\nIt is 5 long."
    for tangle in ('<a ="" ="', "<a b='", '<a "', "<a =", "<a"):
        assert web_text.main_text("<article><p>Some text.</p></article>" + tangle * 100_000).startswith("Some text.")


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    for result in (
        packing.pack(none, BYTE), simhash.keep_one_of_each(none), lines.drop_repeated_lines(none), pii.redact(none),
        bpe.encode_decode(none, WORD), vectors.near_duplicates(empty), vectors.nearest(empty, F.lit(True)),
    ):
        assert result.count() == 0
