"""Operators on texts, checked on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantline.llm import mixing, pages, pieces, quality, secrets, simhash, token_files, toxicity

DOCS = "doc_id long, text string, lang string, source string, size string, fp string"
ODD_TEXTS = [None, "", " ", "\n\n", "one", "▁ mark  and  spaces ", "ünï 😀 \x00 中文", "x" * 3000, "word " * 4000, "a\tb\n \nc"]


@pytest.fixture(scope="module")
def words():
    chosen = random.Random(1)
    return ["".join(chosen.choices("abcdefghilmnoprstu", k=chosen.randint(2, 9))) for _ in range(3000)]


@pytest.fixture(scope="module")
def docs(spark, words):
    """240 plain texts in two sources (one NULL), odd texts, and a row that is there twice."""
    chosen = random.Random(2)
    rows = [
        (i, " ".join(chosen.choices(words, k=chosen.randint(60, 300))), "en", "a" if i % 3 else None, "clash", None)
        for i in range(240)
    ]
    rows += [(1000 + i, text, None, "b", None, "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    component = {k: k for k in fingerprints}
    changed = True
    while changed:
        changed = False
        for a, x in fingerprints.items():
            for b, y in fingerprints.items():
                if (x ^ y).bit_count() <= radius and component[a] < component[b]:
                    component[b], changed = component[a], True
    return component


@pytest.mark.parametrize("largest_bucket", [2048, 3])
def test_simhash_groups_match_all_pairs(spark, docs, words, largest_bucket):
    chosen = random.Random(3)
    base = chosen.choices(words, k=400)
    near = []
    for i in range(60):
        text = list(base)
        text[chosen.randrange(400)] = "changed"
        near.append((2000 + i, " ".join(text), "en", "a", None, None))
    table = docs.union(spark.createDataFrame(near, DOCS)).where("doc_id >= 150")
    prints = {r.doc_id: simhash.fingerprint(r.text) for r in table.collect()}
    expected = _components(prints, 4)
    got = simhash.simhash_groups(table, largest_bucket=largest_bucket).collect()
    assert len(got) == table.count()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {k: (prints[k], expected[k]) for k in prints}


def test_some_mask_drops_any_few_bits():
    chosen = random.Random(4)
    for radius in (1, 2, 3, 4):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            differing = sum(1 << b for b in chosen.sample(range(64), radius))
            assert any(not mask & differing for mask in masks)


def test_mix_comes_near_targets(docs):
    got = mixing.mix_sources(docs.dropDuplicates(["doc_id"])).collect()
    sizes = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert {r.doc_id: r.size for r in got} == sizes
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    taken = Counter()
    for r in got:
        taken[r.target] += r.taken
    assert sum(taken) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(total - target) < 60 for target, total in taken.items())
    assert sorted(got) == sorted(mixing.mix_sources(docs.dropDuplicates(["doc_id"]).repartition(7)).collect())


def test_quality_counts_and_outliers(spark, docs, words):
    chosen = random.Random(5)
    junk = [(3000 + i, "$$$ ".join(chosen.choices(words, k=90)), "en", "a", None, None) for i in range(20)]
    junk += [(3100, "again and again " * 40, "en", "a", None, None)]
    table = docs.union(spark.createDataFrame(junk, DOCS))
    got = {r.doc_id: r for r in quality.quality_verdicts(table).collect()}
    assert all(got[i].kept for i in range(240))
    assert not any(got[r[0]].kept for r in junk)
    assert got[3100].base_failed and got[3100].n_repeat_words == 120
    assert quality.text_counts("a b c\nx\na b c\n\n#x ") == (8, 9, 1, 1, 6)
    assert got[1000].n_words == 0 and got[1000].base_failed
    assert quality.quality_verdicts(table).count() == table.count()


def test_pieces_are_lossless_and_fixed_by_key(docs):
    table = docs.withColumn("pieces", pieces.encode_pieces(F.col("doc_id"), F.col("text")))
    rows = table.withColumn("back", pieces.decode_pieces(F.col("pieces"))).collect()
    assert all(r.back == r.text for r in rows)
    again = docs.repartition(5).select("doc_id", pieces.encode_pieces(F.col("doc_id"), F.col("text")).alias("pieces"))
    assert {r.doc_id: r.pieces for r in again.collect()} == {r.doc_id: r.pieces for r in rows}
    model = SentencePieceProcessor(model_file=pieces.default_model())
    assert all(model.decode(r.pieces) == r.text for r in rows if r.text and r.doc_id < 240)


def test_checked_pieces_are_the_encoded_ones(docs):
    both = docs.select(
        "text", pieces.encode_pieces(F.col("doc_id"), F.col("text")).alias("pieces"), pieces.checked_pieces(F.col("doc_id"), F.col("text")).alias("found")
    )
    for row in both.collect():
        assert row.found.pieces == row.pieces and row.found.lossless


def test_pieces_are_drawn_by_weight():
    table = pieces.PieceTable.load(pieces.default_model(), 0.5)
    model = SentencePieceProcessor(model_file=pieces.default_model())
    n = 20_000
    ids, counts = pieces.encode_batch(table, ["tokens"] * n, np.arange(n).astype(np.uint64) * np.uint64(977))
    drawn = Counter(tuple(x.tolist()) for x in np.split(ids, np.cumsum(counts)[:-1]))
    weights, word = Counter(), "▁tokens"

    def cut(at: int, found: tuple[int, ...], weight: float) -> None:
        if at == len(word):
            weights[found] = weight
        for end in range(at + 1, len(word) + 1):
            piece = model.piece_to_id(word[at:end])
            if piece:
                cut(end, (*found, piece), weight * (1 - model.get_score(piece)) ** -0.5)

    cut(0, (), 1.0)
    assert set(drawn) <= set(weights)
    assert all(abs(drawn[k] / n - w / weights.total()) < 0.015 for k, w in weights.items())


def test_secrets_are_told_from_numbers(spark, docs):
    # all keys and numbers here are made up for the test
    chosen = random.Random(6)
    key = lambda: "".join(chosen.choices("0123456789abcdef", k=40))
    rows = [(i, f'plain words token = "{key()}" and card {chosen.randrange(10**15, 10**16)} more') for i in range(80)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(5000 + i, t) for i, t in rows], "doc_id long, text string"))
    found = secrets.scan_secrets(table)
    texts = {r.doc_id: r.text for r in table.collect()}
    got = found.collect()
    assert len(got) == 160 and all(texts[r.doc_id][r.start : r.start + len(r.value)] == r.value for r in got)
    assert all(r.is_secret == (len(r.value) == 40) for r in got)
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(table, found).collect()}
    assert all("[SECRET]" in clean[5000 + i] and "card" in clean[5000 + i] for i, _ in rows)
    assert all(clean[k] == t for k, t in texts.items() if k < 5000)


def test_few_secrets_among_many_numbers_are_learned_from(spark):
    # all keys and numbers here are made up for the test
    chosen = random.Random(10)
    key = lambda: "".join(chosen.choices("0123456789abcdef", k=40))
    rows = [(i, f"card {chosen.randrange(10**15, 10**16)} more") for i in range(600)]
    rows += [(1000 + i, f'token = "{key()}"') for i in range(6)] + [(2000, "seen 123456789012345678ab once")]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), most_labelled=12).collect()
    assert {r.doc_id for r in found if r.is_secret} == set(range(1000, 1006))


def test_copies_of_a_secret_are_no_dictionary(spark):
    # the value is made up for the test
    value = "qWertZuiop7LkjhgfdSay3Xcvbnm4QazWsxEdcRfvTgb"
    rows = [(i, f'copy {i % 3} token = "{value}"') for i in range(12)] + [(100 + i, f"card {10**15 + i}") for i in range(12)]
    found = secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.is_secret} == set(range(12))


def test_values_under_a_secret_name_stand_alone(spark):
    # all passwords and keys here are made up for the test
    key = "9f3b6c01d2e84a75b6c7d8e9f0a1b2c3d4e5f607"
    texts = ['password = "Winter2024!"', f"API_TOKEN={key}", "pwd: a1,b", "password = getpass()", 'secret="Tr0ub4dor & 3"', f"S3_UPLOAD_API_TOKEN={key}"]
    rows = [(i, t + " a1b") for i, t in enumerate(texts)] + [(100 + i, f"card {10**15 + i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.scan_secrets(docs)
    assert {(r.doc_id, r.value) for r in found.collect() if r.is_secret} == {
        (0, "Winter2024!"), (1, key), (2, "a1"), (4, "Tr0ub4dor & 3"), (5, key)
    }
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, found).collect()}
    assert clean[2] == "pwd: [SECRET],b a1b" and clean[1] == "API_TOKEN=[SECRET] a1b"


def test_token_files_round_trip(spark, docs, scratch_dir):
    token_files.write_token_files(docs, scratch_dir)
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    expected, start = [], 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        expected.append((r.doc_id, start, ids))
        start += len(ids)
    got = token_files.read_token_files(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected


def test_word_by_word_ids_equal_those_of_whole_texts():
    # made-up texts with mixed blanks, contractions, joined emoji and the vocabulary's own end mark
    texts = ["", " ", "  a  b\n c d \u3000e don't 'll  ", "x <|endoftext|>  y", " \n a\x1c b\x85c\u200b d 12!!  ", "a" * 999 + " " * 50 + "b", "e\u0301 \U0001f469\u200d\U0001f469   z \u0120q"]
    with open(token_files.default_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    for text in texts * 2:
        assert np.frombuffer(encoder.encode(text, 2), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_blocks_decode_from_any_checkpoint():
    chosen = np.random.default_rng(7)
    ids = np.minimum(chosen.zipf(1.3, 700_000), 5000).astype("<u4")
    known, counts = np.unique(ids, return_counts=True)
    frequency, start, known, counts = token_files._tables(list(zip(known, token_files.scaled_frequencies(known, counts))))
    lanes, words, checkpoints = token_files.encode_block(ids, frequency, start)
    assert len(checkpoints) == 3 and len(words) < 2 * len(ids)
    at, states = checkpoints[1]
    rest = token_files.decode_part(
        np.frombuffer(words, "<u4").astype(np.uint64)[at:], states, 1000, lanes, np.repeat(known, counts), frequency, start
    )
    first = lanes * token_files.CHECKPOINT
    assert np.array_equal(rest, ids[first : first + 1000])


def test_toxic_texts_are_found_when_held_out(spark, docs, words):
    chosen = random.Random(8)
    rude = ["nastyone", "nastytwo", "nastythree"]  # stand-ins for insults

    def text(toxic: bool) -> str:
        found = chosen.choices(words, k=150)
        return " ".join(found[:70] + (chosen.choices(rude, k=3) if toxic else []) + found[70:])

    rows = [(6000 + i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = docs.select("doc_id", "text").union(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:250]], "doc_id long, label int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table, labels).collect()}
    assert all(got[i].predicted == label for i, _, label in rows[250:])
    assert all(0 <= r.score <= 1 for r in got.values()) and got[1000].predicted == 0
    segment = got[6252].segments[0]
    assert (segment.first, segment.last) == (70, 72)


def _all_segments(scores: list[float], start: int = 0) -> list[tuple[int, int]]:
    """The best cut (the shortest of equal ones), then those of what is left and right of it."""
    cuts = [(sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    best, size, first = max(cuts, default=(0, 0, 0))
    if best <= 0:
        return []
    a, b = -first, -first - size
    return [*_all_segments(scores[:a], start), (start + a, start + b - 1), *_all_segments(scores[b:], start + b)]


def test_segments_match_all_cuts():
    chosen = random.Random(9)
    for _ in range(300):
        scores = [chosen.choice([-1, 1]) * chosen.random() for _ in range(14)]
        found = toxicity.top_segments(scores, list(range(14)))
        assert [(a, b) for _, a, b in found] == _all_segments(scores)
        assert all(s == pytest.approx(sum(scores[a : b + 1])) for s, a, b in found)


def test_segments_of_a_very_long_text():
    falling = [1.0, -2.0] * 200_000  # every segment stands alone and starts from a lower sum than all before
    assert len(toxicity.top_segments(falling, range(len(falling)))) == 200_000


def test_words_share_the_score_of_their_beginning():
    scores = {"grumble": 1.0, "grumb*": 2.0, "grumbli*": 3.0}
    assert [toxicity.score_of(w, scores) for w in ("grumble", "grumbled", "grumbling", "grumb", "rumble")] == [1.0, 2.0, 3.0, None, None]


def test_page_text_without_menus(spark):
    side = '<nav><a href="/">Home page link</a></nav><div class="ad">Buy this thing now</div>'
    end = '<section class="comments"><p>A reader says something here.</p></section><footer>Rights reserved</footer>'
    html = [f"<html><title>T</title>{side}<article><h1>Title {i} &amp; co</h1><p>Some   long\n text, here. " * 1
            + f"<p>More <b>text</b> for page {i}, with words.</article>{end}" for i in range(40)]
    rows = [(i, f"u{i}", page) for i, page in enumerate([*html, None, "", "<p", "<div>"])]
    got = {r.page_id: r for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(40):
        assert got[i].text == f"Title {i} & co\nSome long text, here.\nMore text for page {i}, with words."
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (40, 41, 42, 43)] == [""] * 4


def test_text_after_custom_and_self_closing_elements_stays():
    html = '<p>one <svg-icon></svg-icon>two <svg class="a>b"/>three <title-bar>four</title-bar> <math />five <svg><path/>x</svg>six'
    assert pages.parse_page(html).texts == ["one two three four five six"]


def test_elements_within_a_line_and_around_blocks():
    html = "<p>one <x-icon></x-icon>two <picture><img></picture>three <ruby>kan<rt>ji</rt></ruby></p>"
    assert pages.parse_page(html).texts == ["one two three kanji"]
    assert pages.parse_page("<x-page><x-top>top</x-top><p>text</x-page>rest").texts == ["top", "text", "rest"]


@pytest.mark.parametrize("end", ['<div class="x', "<p", "</artic", "<!DOCTYPE ht", '<a href="http://x.example/'])
def test_markup_cut_by_the_end_of_a_page_goes(end):
    assert pages.parse_page(f"<p>a < b text{end}").texts == ["a < b text"]


def test_empty_tables_give_no_rows(spark, empty, scratch_dir):
    assert simhash.simhash_groups(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert quality.quality_verdicts(empty).count() == 0
    assert secrets.scan_secrets(empty).count() == 0
    assert toxicity.score_toxicity(empty, empty.select("doc_id", F.lit(1).alias("label"))).count() == 0
    assert pages.extract_pages(empty, "doc_id", "text", "source").count() == 0
    token_files.write_token_files(empty, scratch_dir)
    assert token_files.read_token_files(spark, scratch_dir).count() == 0
