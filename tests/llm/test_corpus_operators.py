"""Corpus operators against brute-force versions and exact round trips, over small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aislehouse.llm import sentencepiece_codec, token_files
from aislehouse.llm.exact_duplicates import CuckooFilter, exact_duplicates
from aislehouse.llm.html_text import main_text
from aislehouse.llm.languages import fit_languages, identify_language
from aislehouse.llm.line_dedup import drop_shared_lines
from aislehouse.llm.mixing import mix, mix_plan
from aislehouse.llm.near_duplicates import near_duplicates
from aislehouse.llm.neighbours import nearest
from aislehouse.llm.parts import column, joined
from aislehouse.llm.toxicity import fit_toxicity, score_toxicity

WORDS = [a + b for a in ("ba", "do", "ki", "lu", "me", "ra") for b in ("n", "st", "ll", "x", "ve", "m")]
SCHEMA = "doc_id long, text string, source string, size string, n_lines string, score string"


def _text(random, n):
    return " ".join(random.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Plain texts with near and exact copies, shared lines, nulls, empty and long texts, and clashing columns."""
    random = np.random.default_rng(3)
    texts = [_text(random, 60) for _ in range(40)]
    texts += [t + " extra" for t in texts[:10]] + [texts[0], texts[0].replace(" ", "\t"), texts[0].upper()]
    texts += [f"{t}\n  Shared LINE \n" for t in texts[10:22]] + [None, "", " \n\n", "one", "One", _text(random, 30_000)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 4}", "x", "y", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(docs, rows, percent):
    sets = {row[0]: _shingles(row[1]) for row in rows}
    least = {i: i for i in sets}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, percent=percent).collect()}
    assert found == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def test_near_duplicates_on_a_common_template_all_meet(spark):
    # Any two texts share 81 % of their shingles, each with the one 200 further on 93 %.
    template = [f"word{i}" for i in range(54)]
    tails = [[f"own{i % 200}x{k}" for k in range(4)] + [f"end{i}x{k}" for k in range(2)] for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(template + t)) for i, t in enumerate(tails)], "doc_id long, text string")
    found = near_duplicates(docs, percent=85, region_sets=8).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 200 for i in range(400)}


@pytest.mark.parametrize("sent_bytes", [1 << 20, 0])
def test_shared_lines_go_from_every_document(docs, rows, sent_bytes):
    found = {r.doc_id: r for r in drop_shared_lines(docs, sent_bytes=sent_bytes).collect()}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [line for line in lines if line.strip().lower() != "shared line"]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


def test_first_shared_line_can_stay(docs):
    kept = drop_shared_lines(docs, keep_first=True).where("text LIKE '%Shared LINE%'").collect()
    assert [r.doc_id for r in kept] == [53]


def test_exact_duplicates_match_grouping(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups["".join((text or "").split())].append((-len(text or ""), i))
    expected = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_duplicates(docs).collect()} == expected


def test_cuckoo_filter_forgets_what_is_deleted():
    keys = [hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(500)]
    filled = CuckooFilter(256)
    assert all(filled.insert(k) for k in keys) and all(filled.has(k) for k in keys)
    for key in keys[:250]:
        filled.delete(key)
    assert all(filled.has(k) for k in keys[250:])
    assert sum(filled.has(k) for k in keys[:250]) < 25


def test_mix_meets_its_targets(docs, rows):
    plan = mix_plan(docs).collect()
    sizes = {i: len((t or "").split()) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in plan} == sizes
    assert sum({r.source_size: r.target for r in plan}.values()) == pytest.approx(sum(sizes.values()))
    assert all(0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size for r in plan)
    taken = collections.Counter(r.doc_id for r in mix(docs).select("doc_id").collect())
    assert taken == {r.doc_id: r.copies for r in plan if r.copies}


def test_nearest_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 8))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 8), (2100, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 50 = 0")
    found = collections.defaultdict(list)
    for r in nearest(table, asked.union(asked.limit(3)), ease=1.0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 900, 50):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -2
        assert found.pop(q) == np.lexsort((np.arange(900), -cosine))[:5].tolist()
    assert not found


def test_main_text_of_a_page():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div id=content><h1>A title</h1><p>First &amp; <b>bold</b> part
    of a longer text, which goes on for a while.<p>Short.<div class="ad">Buy now</div><p>Last words of this article,
    again somewhat longer.</div><div class=comments><p>Nice one!</p></div><script>var a="<p>x</p>"</script>
    <footer>&copy; us</footer></body></html>"""
    assert main_text(page) == (
        "A title First & bold part of a longer text, which goes on for a while. Short. "
        "Last words of this article, again somewhat longer."
    )
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b>", ""])
def test_main_text_without_an_end_of_the_head(start):
    page = f"<!doctype html><html><head><meta charset=utf-8><title>t</title><style>p{{}}</style>{start}All of the text."
    assert main_text(page) == "All of the text."


@pytest.mark.parametrize("outer", ["article", "main", "div"])
@pytest.mark.parametrize("inner", ["div", "section", "blockquote", "ul"])
def test_main_text_around_a_nested_body(outer, inner):
    lead, end = "A lead that says what the text is about.", "An end that says it once more, in short."
    body = [f"Sentence {i} of the long body, which goes on and on about its matter." for i in range(12)]
    tag = "li" if inner == "ul" else "p"
    nested = "".join(f"<{tag}>{line}</{tag}>" for line in body)
    page = f"""<html><body><nav><a href=x>Home</a></nav><{outer}><h1>A title</h1><p>{lead}</p>
    <{inner}>{nested}</{inner}><p>{end}</p></{outer}><footer>us</footer></body></html>"""
    assert main_text(page) == " ".join(["A title", lead, *body, end])


@pytest.mark.parametrize("outer", ["article", "main"])
def test_main_text_keeps_sections_named_after_their_titles(outer):
    first, second = ("A sentence of some length on the matter of this part. " * n for n in (4, 3))
    page = f"""<html><body><{outer}><h1 id="search">On search</h1><p>{first}</p><div class="share"><a href=x>Post</a>
    <a href=y>Mail</a></div><h2 id="related-work">Related work</h2><p>{second}</p><section id="search-algorithms">
    <h2>Search algorithms</h2><p>{first}</p><p>{second}</p></section><ul class="related"><li><a href=z>More</a></li>
    </ul></{outer}><div class="comments"><p>{second}</p></div></body></html>"""
    parts = ["On search", first, "Related work", second, "Search algorithms", first, second]
    assert main_text(page) == " ".join(part.strip() for part in parts)


def test_pieces_match_a_reference_and_decode(docs, rows):
    codec = sentencepiece_codec.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = ["", " ", "  a  b ", "tab\there\n", "日本語 ▁ 😀", "x" * 300]
    encoded, first = codec.table()(pa.array(odd))
    assert sentencepiece_codec.decode(pa.array(codec.pieces), joined(column(encoded, "ids"), first)) == odd
    both = sentencepiece_codec.decode_texts(sentencepiece_codec.encode_texts(docs, codec, check=True), codec)
    assert both.where("NOT restored").count() == 0
    assert {r.doc_id: r.text for r in both.collect()} == {i: t or "" for i, t, *_ in rows}
    scores = {piece: codec.scores[i] for i in codec.keys for piece in [codec.pieces[i]]}
    word = b" readability"
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max(best[a] + scores.get(word[a:end], -np.inf) for a in range(end))
    ids = column(codec.table()(pa.array(["readability"]))[0], "ids").flatten().to_numpy()
    assert codec.scores[ids].sum() == pytest.approx(best[-1])


def test_decoding_makes_no_object_for_each_piece():
    # Pieces made up for the test, one of them half a character.
    pieces, kind = pa.array([b" a", b"\xc3", b"", b" ", b"bcd"]), pa.list_(pa.int32())
    odd = pa.array([[3, 3], [0, 1], None, [], [2], [3, 0, 4]], kind)
    assert sentencepiece_codec.decode(pieces, odd.slice(1)) == ["a\ufffd", "", "", "", " abcd"]
    ids = pa.array([[4] * 200_000], kind)
    tracemalloc.start()
    try:
        text = sentencepiece_codec.decode(pieces, ids)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert text == ["bcd" * 200_000]
    assert most < 20 * 200_000


def test_token_files_hold_every_document(docs, rows):
    from tokenizers import Tokenizer

    name = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(name), 0
    found = {r.doc_id: r for r in token_files.read_token_files(token_files.write_token_files(docs, name)).collect()}
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("wrapper", ['form action="/page"', 'div class="social-layout"', 'div id="search-page"'])
def test_main_text_inside_a_wrapper_of_the_whole_page(wrapper):
    # A page made up for the test, with readers' comments longer than its article.
    first, second = "One long sentence of the article, and more. " * 6, "Another long sentence of it. " * 8
    comment = "What a reader has to say about all this. " * 30
    page = f"""<html><body><{wrapper}><nav><a href=x>Home</a></nav><article><h1>Title</h1><p>{first}</p><p>{second}</p>
    <section class="comments"><p>{comment}</p></section></article><form><p>Write to us</p><input name=a></form>
    <div id="comment-12"><p>{comment}</p></div></{wrapper.split()[0]}></body></html>"""
    assert main_text(page) == " ".join(["Title", first.strip(), second.strip()])


def test_toxicity_and_language_hold_out(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    texts, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    known = texts.where("doc_id % 3 != 0")
    scored = score_toxicity(texts, fit_toxicity(known.join(labels, "doc_id"))).where("doc_id % 3 = 0")
    right = scored.join(labels, "doc_id").selectExpr("avg(int((toxicity >= 0.7) = (toxic = 1)))").first()[0]
    assert right > 0.93
    found = identify_language(texts, fit_languages(known), reject=False).where("doc_id % 3 = 0")
    assert found.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.97


def test_a_rare_language_is_learned(spark):
    # Made up for the test: four documents in 100,000 are in a language of their own.
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 25000 = 7 THEN 'zu' WHEN id % 2 = 0 THEN 'en' ELSE 'de' END AS lang",
        "CASE WHEN id % 25000 = 7 THEN 'abantu bonke bazalwa bekhululekile' WHEN id % 2 = 0 THEN "
        "'all people are born free and equal' ELSE 'alle menschen sind frei und gleich geboren' END AS text",
    )
    found = identify_language(docs.where("doc_id % 25000 < 9"), fit_languages(docs), reject=False)
    assert found.where("lang_pred != lang").count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (near_duplicates(none), drop_shared_lines(none), exact_duplicates(none), mix_plan(none), mix(none)):
        assert result.count() == 0


def test_no_labelled_text_means_no_known_language(spark):
    docs = spark.createDataFrame([(1, "Some words.", None), (2, None, "en")], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = identify_language(rows, fit_languages(rows)).select("lang_pred", "score").collect()
        assert [tuple(row) for row in found] == [("und", 0.0)] * rows.count()
