"""The text operators on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from termrank.llm import exact, html, language, mixing, near, pieces, private, quality, tokens, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row string"
PROSE = " ".join(f"word{i % 97} of{i % 13} tale{i}" for i in range(60))
LONG = "\n".join(f"line {i} {PROSE}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "a", PROSE, PROSE, PROSE.replace(" ", "  "), PROSE.replace("tale7 ", "story "), LONG, LONG + " x",
    "the end the end the end the end\nsame\nsame\n\n#tag $5 100% <b>", "Grüße aus Köln, 中文 und 😀\x85\x1cx", "one two three four",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 0, "k", "r") for i, t in enumerate(TEXTS)]
    rows += [(4, PROSE, "en", "s1", 0, "k", "r"), (None, PROSE, "en", "s1", 0, "k", "r"), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def write(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_quality_measures_equal_plain_counts(docs, none):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in quality.measures(docs).collect():
        text = row.text or ""
        w = word.findall(text)
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(i, i + 3)}
        lines = [x for x in text.split("\n") if word.search(x)]
        expected = (len(w), sum(map(len, w)), sum(c in quality.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
    assert quality.measures(none).count() == 0


def test_quality_score_tells_trusted_from_other_text(spark, scratch):
    draw = np.random.default_rng(2).integers
    good = [(i, " ".join(f"calm{draw(50)} river{draw(50)}" for _ in range(60))) for i in range(30)]
    junk = [(100 + i, " ".join(f"x{draw(50)}%%% y{draw(50)}$$$" for _ in range(60))) for i in range(10)]
    d = spark.createDataFrame(good + junk, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)] + [(None, 1, 0)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r.kept for r in quality.document_quality(spark, write(spark, scratch, documents=d, labels=labels)).collect()}
    assert all(found[i] for i in range(30)) and not any(found[100 + i] for i in range(10))
    assert quality.keep_good_documents(spark, d, scratch).count() == 30


def test_quality_score_equals_a_plain_count(spark, docs):
    unique = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text or "" for r in unique.collect()}

    def plain(text):
        runs = re.findall(r"\w+|\W+", text) or [""]
        # A split leaves an empty piece where the text ends in a word, and none where it starts with one.
        runs += [""] if re.search(r"\w\Z", text) else []
        ends = [m.span() for m in re.finditer(r"[^ \t-\r]+", text)]
        return runs + [text[a:d] for (a, _), (_, d) in zip(ends, ends[1:])]

    texts = {i: t for i, t in texts.items() if t.isascii()}
    grams = {i: plain(t) for i, t in texts.items()}
    rows = spark.createDataFrame([(g,) for g in {g for v in grams.values() for g in v}], "g string")
    slot = {r.g: r.b for r in rows.select("g", quality.bucket(F.col("g")).alias("b")).collect()}
    target, raw = collections.Counter(), collections.Counter()
    for i, v in grams.items():
        raw.update(slot[g] for g in v)
        target.update(slot[g] for g in v if i in (4, 8))
    total = lambda c: sum(c.values()) + quality.BUCKETS
    weight = lambda b: np.log((target[b] + 1) / total(target)) - np.log((raw[b] + 1) / total(raw))
    some = unique.where(F.col("doc_id").isin(list(texts)))
    ratios = quality.log_ratios(some, spark.createDataFrame([(4,), (8,), (4,), (None,)], "doc_id bigint"))
    for row in quality.with_score(some, ratios).collect():
        assert row.score == pytest.approx(np.mean([weight(slot[g]) for g in grams[row.doc_id]]), abs=1e-5), row.doc_id


def test_shuffled_words_score_lower_than_prose(spark):
    # Made-up sentences whose words follow each other in a fixed way; the raw corpus also holds them out of order.
    rng = np.random.default_rng(9)
    phrases = [[f"{w}{k}" for w in ("the", "calm", "river", "runs", "past", "old", "mills")] for k in range(40)]
    prose = lambda: [w for k in rng.integers(0, 40, 20) for w in phrases[k]]
    texts = [prose() for _ in range(200)]
    texts += [list(rng.permutation(prose())) for _ in range(200)]
    fresh = [prose() for _ in range(20)]
    texts += fresh + [list(rng.permutation(t)) for t in fresh]
    d = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    ratios = quality.log_ratios(d, spark.range(200).toDF("doc_id"))
    score = {r.doc_id: r.score for r in quality.with_score(d.where("doc_id >= 400"), ratios).collect()}
    assert min(score[400 + i] - score[420 + i] for i in range(20)) > 0.2


def test_exact_copies_are_those_of_equal_text(spark, docs, none):
    groups = collections.defaultdict(list)
    for row in docs.collect():
        groups[hashlib.sha256(re.sub(r"[ \t-\r]+", " ", row.text or "").encode()).hexdigest()].append(row.doc_id)
    found = exact.grouped(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == min(i for i in ids if i is not None)
    assert sum(r.kept for r in found) == len(groups)
    left = exact.drop_exact_copies(spark, docs, "")
    assert left.count() == len(groups) and left.columns == docs.columns
    assert exact.grouped(none).count() == 0


def test_texts_of_many_blocks_get_one_name(spark, monkeypatch):
    monkeypatch.setattr(exact, "BLOCK", 3)
    texts = ["abcabcabc", "abcabcabd", "abcabcabc", "abc", "abcabc", "cabcab", "", "x" * 50, "x" * 49]
    rows = exact.named(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    names = {r.doc_id: (r.level, r.name) for r in rows}
    for i, a in enumerate(texts):
        for j, b in enumerate(texts):
            assert (names[i] == names[j]) == (a == b)


def test_mix_targets_share_all_words_within_limits(spark, docs, none):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 300), ("d", 0)], "source string, size bigint")
    found = {r.source: r for r in mixing.source_targets(sizes).collect()}
    # Weights 5, 2, 1, 5, 2: a stops at 30, d at 0; 1780 words are left for weights 2, 1 and 2.
    assert {k: round(r.target, 6) for k, r in found.items()} == {"a": 30, "b": 712, "c": 356, None: 712, "d": 0}
    mixed = mixing.with_repeats(docs).collect()
    assert len(mixed) == docs.count() and all(0 <= r.repeats <= 3 for r in mixed)
    assert sum(r.repeats for r in mixed) == mixing.mix_sources(spark, docs, "").count()
    assert mixing.with_repeats(none).count() == 0


def test_cross_parser_counts_longest_phrases():
    samples = (("x", "abracadabra" * 3), ("y", "the quick brown fox"))
    parser = language.CrossParser(samples)
    texts = ["abrax cadquick", "", "zzz", "fox the" * 400]

    def phrases(text, sample):
        count, at = 0, 0
        for start in range(0, len(text), language.PIECE):
            part, at = text[start : start + language.PIECE], 0
            while at < len(part):
                size = 1
                while at + size < len(part) and part[at : at + size + 1] in sample:
                    size += 1
                at, count = at + size, count + 1
        return count

    got = parser.phrases(texts)
    for text, row in zip(texts, got):
        for (_, sample), n in zip(samples, row):
            # Characters outside the sample are phrases of their own.
            assert abs(n - phrases(text, sample)) <= 1 + sum(c not in sample for c in text)


def test_language_is_learned_from_labelled_rows_only(spark, scratch, none):
    words = {"en": "the house and water with thing", "de": "das haus und wasser mit ding"}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang].split(), 30)), lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(900, None, "en"), (901, "123 !", "en"), (None, "das haus", None)]
    d = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language.document_languages(spark, write(spark, scratch, documents=d)).collect()}
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[None].lang_pred == "de"
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:80])
    assert language.with_language(none, {}).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
class TestTokenizers:
    ODD = ["a  b", " a \n b", "don't\n\nstop.", "x<|endoftext|>y <|endoftext|>", "a\0 b  c\xa0 d", "_. _.a\t\tb", "!\x1c .\x85,x", "1.5,a;b ", "\n", "tab\t x"]

    def test_counts_equal_the_tokenizer(self, docs, none, scratch):
        import tokenizers

        path = tokens.tokenizer_file()
        model = tokenizers.Tokenizer.from_file(path)
        count = lambda t: len(model.encode(t or "", add_special_tokens=False).ids)
        assert tokens.counter(path)(self.ODD) == [count(t) for t in self.ODD]
        for _ in range(2):
            found = tokens.with_token_counts(docs, path, f"{scratch}/cache").collect()
            assert len(found) == docs.count() and all(r.n_tokens == count(r.text) for r in found)
        stored = docs.sparkSession.read.parquet(f"{scratch}/cache")
        assert stored.count() == len({r.text or "" for r in found})
        assert tokens.with_token_counts(none, path).count() == 0

    def test_piece_ids_equal_the_library_and_decode_to_the_text(self, docs, none):
        import sentencepiece

        path = pieces.piece_file()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        found = pieces.with_decoded(pieces.with_pieces(docs, path), path).collect()
        assert all(r.ids == model.encode(r.text or "") and r.decoded == (r.text or "") for r in found)
        checked = pieces.with_checked_pieces(docs, path).collect()
        assert all(r.restored and r.ids == model.encode(r.text or "") for r in checked)
        ids, counts = pieces.pieces(path).encode(self.ODD)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == model.encode([t for t in self.ODD])
        assert pieces.with_pieces(none, path).count() == 0


def test_edit_distance_equals_the_full_table():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    rng = np.random.default_rng(3)
    for _ in range(500):
        a, b = (rng.integers(0, 4, rng.integers(0, 15)).astype(np.uint32) for _ in range(2))
        most = int(rng.integers(0, 9))
        assert near.distance(a, b, most) == min(full(a, b), most + 1)


def test_near_copies_share_a_class(spark, docs, none):
    found = {r.doc_id: r.class_id for r in near.near_classes(docs.where("doc_id is not null")).collect()}
    assert found[4] == found[5] == found[6] == found[7] == 4
    assert found[8] == found[9] == 8 and found[0] == found[1] == found[2] == 0
    assert found[12] == 12 and found[10] == 10
    left = near.drop_near_copies(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {0, 3, 4, 8, 10, 11, 12, None}
    assert near.near_classes(none).count() == 0


def edited(rng, words, share):
    """``words`` with this share of them, evenly spread, replaced by new ones."""
    new = list(words)
    for at in rng.choice(len(new), int(share * len(new)), replace=False):
        new[at] = f"new{rng.integers(1 << 40)}"
    return new


def pairs_found(spark, texts):
    """How many of the texts at 2k and 2k + 1 share a class."""
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r.class_id for r in near.near_classes(rows).collect()}
    return sum(found[i] == found[i + 1] for i in range(0, len(texts), 2))


def test_copies_that_share_a_passage_with_unlike_texts_are_found(spark):
    rng = np.random.default_rng(4)
    draw = lambda n: [f"w{x}" for x in rng.integers(1 << 40, size=n)]
    passage, texts = draw(210), []
    for _ in range(40):
        own = draw(90)
        texts += passage + own, passage + edited(rng, own, 0.25)
    texts += [passage + draw(90) for _ in range(200)]
    assert pairs_found(spark, texts) >= 38


def test_copies_with_a_fifth_of_the_words_edited_are_found(spark):
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(100):
        own = [f"w{x}" for x in rng.integers(1 << 40, size=200)]
        texts += own, edited(rng, own, 0.2)
    assert pairs_found(spark, texts) >= 90


def test_texts_of_a_group_are_linked_though_its_first_text_is_unlike(spark):
    first = np.arange(200, dtype=np.uint32)
    second = np.append(np.arange(1000, 1030, dtype=np.uint32), first[30:])
    third = np.append(second[:170], np.arange(2000, 2030, dtype=np.uint32))
    rows = [(i, w.nbytes, bytearray(w.tobytes()), [5]) for i, w in enumerate((first, second, third))]
    links = near.near_links(spark.createDataFrame(rows, "node bigint, bytes bigint, words binary, keys array<bigint>"))
    assert {(r.a, r.b) for r in links.collect()} == {(0, 1), (1, 2)}


def test_personal_data_follows_the_patterns():
    # All addresses and numbers here are invented.
    text = "a@b.c_d@e.fg 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111 +1 (743) 555-3824, x@y 0001.2.3.004"
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for t in (text, text[::-1], "@" + text * 3, "é" + text, "a.b" * 50 + "@", ""):
        assert [(s, e) for s, k, e in private.entities(t) if k == 0] == [m.span() for m in email.finditer(t)]
    kinds = collections.Counter(k for _, k, _ in private.entities(text))
    assert kinds == {0: 2, 1: 2, 2: 1, 3: 1}


def test_words_that_disclose_an_entity_are_taken_out(spark, docs, none):
    # Invented names and numbers; "Zelda" appears only beside one of them.
    notes = ("note call Zelda today {} about thing", "please ask Zelda for help, ring {}", "{} is where Zelda picks up", "met Zelda; wrote down {} at noon")
    rows = [(i, note.format("+1 (743) 555-3824")) for i, note in enumerate(notes)]
    rows += [(10 + i, f"call someone today about thing {i}") for i in range(200)] + [(None, None)]
    found = {r.doc_id: r.text for r in private.sanitised(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert "Zelda" not in found[0] and "555" not in found[0] and "call" in found[0]
    assert found[12] == rows[6][1] and found[None] is None
    assert private.find_private(docs, ["doc_id"]).count() == docs.count()
    assert private.sanitised(none).count() == 0


def test_telling_words_are_found_in_whole_texts(spark):
    # Invented names and numbers. "Zelda" opens letters that end with a number.
    filler = lambda k: " ".join(f"w{(k * 31 + j * 7) % 400}x" for j in range(60))
    letters = [f"Dear Zelda, {filler(k)} ring +1 (743) 555-3824" for k in range(3)]
    rows = [*letters, f"{filler(9)} Zelda was here", *(filler(20 + k) for k in range(300))]
    d = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in private.sanitised(d).collect()}
    assert not any("Zelda" in text for text in found.values()) and "was here" in found[3]


def test_copies_of_a_text_count_once_for_telling_words(spark):
    # Invented names and numbers; one letter has many copies.
    filler = lambda k: " ".join(f"w{(k * 31 + j * 7) % 400}x" for j in range(60))
    letters = [f"Dear Zelda, {filler(k)} ring +1 (743) 555-3824" for k in range(3)]
    rows = [*letters, *[letters[0]] * 100, *(filler(20 + k) for k in range(300))]
    d = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    assert not any("Zelda" in r.text for r in private.sanitised(d).collect())
    # A longer text and its edited copy are one piece of evidence, so its own words stay.
    story = " ".join(f"tale{chr(97 + j % 26)}{chr(97 + j // 26)}" for j in range(90))
    rows = [f"{story} ring +1 (743) 555-3824 {end}" for end in ("now", "later")] + [filler(k) for k in range(100)]
    d = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    assert story in {r.doc_id: r.text for r in private.sanitised(d).collect()}[0]


def test_near_copies_are_one_piece_of_evidence_at_any_length(spark):
    # Invented names and numbers. Each note and its edited copy alone tell of "Zelda".
    filler = lambda k, n: " ".join(f"w{(k * 31 + j * 7) % 400}x" for j in range(n))
    for n in (12, 40, 53, 90):
        rows = [f"{filler(3, n)} Zelda ring +1 (743) 555-3824 {end}" for end in ("now", "later")] + [filler(20 + k, 60) for k in range(100)]
        d = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
        assert all("Zelda" in r.text for r in private.sanitised(d).where("doc_id < 2").collect()), n


def test_telling_pairs_equal_those_of_all_texts(spark):
    rng = np.random.default_rng(12)
    texts = {i: {f"t{x}" for x in rng.integers(0, 60, rng.integers(1, 30))} for i in range(60)}
    held = {g: set(map(int, rng.choice(60, rng.integers(2, 6), replace=False))) for g in range(25)}
    counts = collections.Counter(t for v in texts.values() for t in v)
    expected = set()
    for g, ids in held.items():
        for t in counts:
            both, n, e = sum(t in texts[i] for i in ids), 5000, len(ids)
            if both >= 2 and np.log2(both * n / (e * counts[t])) / np.log2(n / e) >= private.REPLACE_AT:
                expected.add((e, t, both))
    groups = spark.createDataFrame([(i, g, len(v)) for g, v in held.items() for i in v], "once bigint, group bigint, n_entity bigint")
    words = spark.createDataFrame([(i, t, counts[t]) for i, v in texts.items() for t in v if counts[t] > 1], "once bigint, term string, n_least bigint")
    assert expected and {tuple(r) for r in private._telling_pairs(groups, words, 5000).collect()} == expected


def test_disguised_words_are_restored_and_scored(spark, scratch):
    # Invented insults in invented text.
    rng = np.random.default_rng(5)
    plain = "the stupid idiot river house water green tree with calm wind over small stones".split()[3:]
    rows = [(i, " ".join(rng.choice(plain, 20)) + ("" if i % 4 else " stupid" if i % 8 else " idiot")) for i in range(240)]
    rows += [(1000, "calm 1d10t wind"), (1001, "you i d i o t there"), (1002, None), (1003, "calm wind"), (None, "")]
    d = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(240)] + [(None, None, None)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, write(spark, scratch, documents=d, labels=labels)).collect()}
    assert all(found[i].predicted == (i % 4 == 0) for i in range(240))
    assert found[1000].predicted == found[1001].predicted == 1
    assert found[1002].predicted == found[1003].predicted == found[None].predicted == 0


def test_every_disguise_is_decoded():
    # Invented insults; the model is counted from a few plain sentences.
    text = "you idiot are you an idiot the river and the green house you are an idiot with the calm wind " * 50
    counts = next(toxicity._trigrams(iter([toxicity.pd.DataFrame({"text": [text]})])))
    table = np.full(toxicity._SIZE**3, 0.01)
    table[counts["trigram"]] += counts["n"]
    table = table.reshape((toxicity._SIZE,) * 3)
    model = np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32)
    for word in ("idi07", "iddiioott", "id" + "i" * 60 + "ot", "y o u i d i o t", "i.d.i.o.t", "i-d-i-o-t", "1 d 1 0 t", "1d10t!"):
        assert "idiot" in toxicity.beginnings(toxicity.restored(f"calm {word} wind", model, {})), word
    assert toxicity.restored("calm wind", model, {}) == "calm wind"


def test_main_text_of_pages(spark, scratch):
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
        '<div class="ad">Buy now</div><article><h1>Big &amp; small</h1><p>First  <b>bold</b>\n text<br>next<p>Ok.</p>'
        '<div id="comments"><p>I disagree</p></div></article><footer>&copy; me</footer></body></html>'
    )
    bare = "<body><div><a>x</a><a>y</a></div><div><p>" + PROSE + "</p><p>Short.</p></div><script>var t='</p>'</script></body>"
    rows = [(1, "u", page), (2, "u", None), (3, None, bare), (None, "u", "<p>open"), (5, "u", "plain &lt; text"), (6, "u", "<nav>menu</nav>")]
    d = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in html.page_texts(spark, write(spark, scratch, pages=d)).collect()}
    assert found[1].text == "Big & small\nFirst bold text next\nOk."
    assert found[2].text == found[6].text == "" and found[3].text == PROSE + "\nShort."
    assert found[None].text == "open" and found[5].text == "plain < text" and found[5].n_chars == 12


def test_articles_keep_all_their_parts_whatever_wraps_them():
    parts = [f"{k} {PROSE}" for k in range(8)]
    body = f"<div><p>{parts[0]}</p></div><div>" + "".join(f"<p>{x}</p>" for x in parts[1:]) + "</div>"
    whole = "\n".join(parts)
    menu = "<nav><a>Home</a></nav>"
    assert html.main_text(f"<body>{menu}{body}</body>") == whole
    for start, end in (('<div class="has-sidebar">', "</div>"), ("<form>", "</form>"), ('<form><div id="page-header">', "</div></form>")):
        page = f'<body>{start}{menu}{body}<div class="ad">Buy</div>{end}</body>'
        assert html.main_text(page) == whole
        assert html.main_text(page.replace(body, f"<article>{body}</article>")) == whole
    assert html.main_text(f'<article><p>Short.</p></article><div id="comments">{body}</div>') == "Short."


def test_components_equal_plain_merging(spark):
    rng = np.random.default_rng(6)
    links = {tuple(sorted(map(int, rng.integers(0, 300, 2)))) for _ in range(160)} | {(i, i + 1) for i in range(400, 440)} | {(500, i) for i in range(501, 540)}
    links = {(a, b) for a, b in links if a < b}
    root = {n: n for pair in links for n in pair}
    for _ in range(len(root)):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in near.components(spark.createDataFrame(sorted(links), "a bigint, b bigint")).collect()}
    assert found == {n: r for n, r in root.items() if n != r}
