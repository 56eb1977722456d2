"""Each operator against brute force, exact round trips or planted cases, on small rows built here."""

import math
import os
import random
import re
import sys
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revcast.llm import (extraction, language, licenses, packing, privacy, quality, segmentation, simhash, url_filter,
                         vector_search)
from revcast.llm.queries import read_tokenizer
from revcast.llm.storage import read_table
from revcast.session import checkpoint_root
from revcast.sources.files import folder_names

DOCS = "doc_id long, text string, lang string, source string, n_words long, fp long"
#: Made up for the tests: odd texts, two equal ones, and columns whose names the operators use themselves.
ODD = [(1, None, "en", "a", 0, 0), (2, "", None, None, 0, 0), (3, " \n\t ", "en", "a", 0, 0), (None, "one", None, "b", 0, 0),
       (5, "Zażółć ☃ 中文 \U0001f600!\x1cx", "pl", "b", 0, 0), (6, "word " * 30_000, "en", "a", 0, 0),
       (7, "same text here", "en", None, 0, 0), (7, "same text here", "en", None, 0, 0)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def brute_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_measures_and_host_verdicts(spark, odd, none):
    rng = random.Random(1)
    texts = ["\n".join(" ".join(rng.choices("a b c# d|".split(), k=rng.randint(0, 9))) for _ in range(rng.randint(1, 9)))
             for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "h") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for row in quality.judge(docs).collect():
        words, lines = row.doc.text.split(), [x for x in row.doc.text.split("\n") if x.strip()]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in row.doc.text)
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == brute_repeats(words)
    good = " ".join(f"w{i}" for i in range(40))
    hosts = [(i, good if i % 10 else "bad", "good") for i in range(100)] + [(i, "bad", "poor") for i in range(200, 299)]
    hosts += [(299, good, "poor"), (300, good, "new"), (301, "bad", "new")]
    kept = {r.doc.doc_id for r in quality.judge(spark.createDataFrame(hosts, docs.schema)).where("kept").collect()}
    assert kept == {i for i in range(100) if i % 10} | {300}
    assert quality.judge(odd).count() == len(ODD) and quality.judge(none).count() == 0


def test_language_of_held_out_texts(spark, odd, none, data_dir):
    docs = read_table(spark, os.path.join(data_dir, "sf0.01"), "documents")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language.identify(docs.where(held), docs.where(~held))
    assert found.agg(F.avg((F.col("doc.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    rows = language.identify(odd, odd).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and len(rows) == len(ODD)
    assert {r.lang_pred for r in language.identify(odd, none).collect()} == {"und"}


def test_cross_parsing_counts_longest_phrases():
    parser = language.train([("x", "abcab cabba"), ("y", "zzzz")])
    known, text, phrases, at = "abcab cabba", "abbacab zab", 0, 0
    while at < len(text):
        size = max((n for n in range(1, len(text) - at + 1) if text[at:at + n] in known), default=1)
        at, phrases = at + size, phrases + 1
    assert language._phrases(parser, [text])[1][0][0] == phrases


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, odd, none):
    rng = random.Random(2)
    for text in [None, "", "A b", "É a B c d", *(" ".join(rng.choices("ab cd EF gh".split(), k=k)) for k in range(9))]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for v in values for _ in range(6)]
    values = np.array(sorted(set(values)), np.uint64)
    labels = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if int(a ^ b).bit_count() <= 4 and labels[i] != labels[j]:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if x == high else x for x in labels]
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    for shard_size in (4096, 3):
        stars = {r.a: r.b for r in simhash.components(simhash.links(prints, shard_size=shard_size)).collect()}
        root = [stars.get(int(v), int(v)) for v in values.view(np.int64)]
        assert len(set(zip(root, labels))) == len(set(root)) == len(set(labels))
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD) and {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(none).count() == 0


def test_surrogates(spark, odd, none):
    # Invented personal data in two spellings.
    text = ("Mail Ann.lee7@mail.example.com, call +1 (499) 555-6503 or +1 499-555-6503, 10.20.30.40; Mrs. Anna Schmidt, "
            "card 4111 1111 1111 1111, key 1eb9c654e721b4f812088970e66a6345cee33dd6.")
    docs = spark.createDataFrame([(1, text), (2, "ann.lee7@mail.example.com"), (3, "plain text")], "doc_id long, text string")
    one, two, three = (r for r in privacy.replace_entities(docs, "k").orderBy("doc.doc_id").collect())
    assert len(one.entities) == 7 and not any(e in one.new_text for e in one.entities)
    digits = lambda s: re.sub(r"\D", "", s)
    assert digits(one.surrogates[1]) == digits(one.surrogates[2])
    assert two.new_text == one.surrogates[0].lower() and three.new_text == "plain text"
    shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s)))
    for k in (0, 1, 2, 5, 6):
        assert shape(one.entities[k])[:3] == shape(one.surrogates[k])[:3] and len(one.entities[k]) == len(one.surrogates[k])
    assert all(int(x) < 256 for x in one.surrogates[3].split("."))
    given = one.surrogates[4].split()
    assert given[0] == "Mrs." and given[1] in privacy.GIVEN_NAMES[1]
    card = [int(c) for c in digits(one.surrogates[5])]
    assert sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(card)) % 10 == 0
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("+1 (%03d) 555-0001 or u%d@x.example.com",
                                                                                F.col("id") % 1000, "id").alias("text"))
    assert privacy.shared_surrogates(privacy.replace_entities(many, "k")).count() == 0
    assert [r.new_text for r in privacy.replace_entities(odd, "k").collect()] == [r[1] for r in ODD]
    assert privacy.replace_entities(none, "k").count() == 0


def test_packing_keeps_every_token(spark, odd, none):
    definition = read_tokenizer("word_bpe_49k.json").decode()
    exact = Tokenizer.from_str(definition)
    texts = [r[1] for r in ODD] + ["Don't stop, ÉCOLE... it's 42|7 <b>x</b> straße, naïve! Ünï.", "a\x1fb c\xa0d"]
    marks = [t.content for t in exact.get_added_tokens_decoder().values()]
    texts += [f"hello {m} x" for m in marks] + [f"a{m}b{m}" for m in marks] + [" ".join(marks)]
    for text in texts:
        ids = exact.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(packing.WordTokenizer(definition, 2).encode(text), "<u2").tolist() == ids
    docs = odd.unionByName(spark.range(10, 60).selectExpr("id AS doc_id", "repeat(concat('tale ', id, ' '), int(id)) AS text"),
                           allowMissingColumns=True)
    rows = packing.pack(docs, definition, 2, window=256).collect()
    sequences = {}
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.ids_crc32 == zlib.crc32(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)]).tolist()]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256 and ends[-1].bit_count() == 1
    for doc in (6, 20, 59):
        text = docs.where(F.col("doc_id") == doc).first().text
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in sorted(rows, key=lambda r: r.start) if r.doc_id == doc])
        assert ids.tolist() == exact.encode(text, add_special_tokens=False).ids + [2]
    assert packing.pack(none, definition, 2).count() == 0


def test_packing_leaves_one_stored_copy_of_the_tokens(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "concat('tale ', id) AS text")
    root = checkpoint_root(spark)
    before = set(folder_names(spark, root))
    packed = packing.pack(docs, read_tokenizer("word_bpe_49k.json").decode(), 2)
    assert {name.rpartition("-")[0] for name in set(folder_names(spark, root)) - before} == {"packing-terms"}
    assert packed.select("doc_id").distinct().count() == 20


def test_packing_finds_related_documents():
    docs = [np.array(x, np.uint16) for x in ([1, 2, 3], [9, 9, 8], [2, 3, 4], [7, 8, 9])]
    index = packing.Index(docs, np.ones(1 << 16))
    assert index.neighbours(0, np.array([False, True, True, True])).tolist() == [2]
    assert [[d for d, _, _ in s] for s in packing.pack_shard(np.array([3, 3, 3, 3]), index, 4)][0] == [0, 2]


def test_threshold_search(spark, none):
    rng = np.random.default_rng(3)
    values = rng.integers(-6, 7, (400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(None, [1] * 8), (900, None), (901, [None] * 8), (902, [])]
    vectors = spark.createDataFrame(rows, "id long, values array<long>")
    got = {}
    for r in vector_search.top_k(vectors, vectors.where("id % 20 = 0"), 7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for q in range(0, 400, 20):
        scores = values @ values[q]
        assert got[q] == [(int(i), int(scores[i])) for i in sorted(set(range(400)) - {q}, key=lambda i: (-scores[i], i))[:7]]
    assert vector_search.top_k(vectors.where("false"), vectors, 7).count() == 0


def test_sampled_segmentations(spark, odd, none):
    model = read_tokenizer("piece_bpe_32k.model")
    pieces = segmentation.Pieces(model)
    seeds = segmentation._mixed(np.arange(20_000, dtype=np.uint64))
    samples = segmentation.sample(["to be"] * len(seeds), seeds, pieces, 2)
    chances, pairs = {}, {}
    for first, second in samples:
        one, two = first[0].tobytes(), second[0].tobytes()
        assert one != two
        chances[one] = math.exp(first[1])
        pairs[one, two] = pairs.get((one, two), 0) + 1 / len(seeds)
    for (one, two), share in pairs.items():  # drawn one by one without replacement
        if two in chances:
            assert abs(share - chances[one] * chances[two] / (1 - chances[one])) < 0.015
    rows = segmentation.sampled_segmentations(odd, model, k=3).collect()
    assert all(r.decoded for r in rows) and {r.doc.doc_id for r in rows} == {r[0] for r in ODD}
    assert segmentation.sampled_segmentations(none, model).count() == 0


def test_inclusion_chances_of_samples():
    """Weighted by its chance to be sampled, what is found adds up to all segmentations on average."""
    pieces = segmentation.Pieces(read_tokenizer("piece_bpe_32k.model"))
    seeds = segmentation._mixed(np.arange(20_000, dtype=np.uint64))
    for text in ("to be", "hello"):
        for k in (2, 4):
            samples = segmentation.sample([text] * len(seeds), seeds, pieces, k)
            assert all(len({ids.tobytes() for ids, *_ in rows}) == k for rows in samples)
            mass = np.mean([sum(math.exp(log_p - inclusion) for _, log_p, _, inclusion in rows) for rows in samples])
            assert abs(mass - 1) < 0.02


def test_segmentations_span_long_runs():
    pieces = segmentation.Pieces(read_tokenizer("piece_bpe_32k.model"))
    word = "international" * 30
    assert pieces.units(word) == [segmentation.SPACE + word]  # no place that every segmentation cuts
    mixed = "國際é\U0001f600" * 5_000 + word
    assert "".join(pieces.units(mixed)) == segmentation.SPACE + mixed and len(pieces.units(mixed)) > 5_000
    ends = set()
    for seed in range(40):
        for ids, *_ in segmentation.sample([word, mixed], np.array([seed, seed + 99], np.uint64), pieces, 2)[0]:
            assert pieces.decode(ids) == word
            ends.add(40 in np.cumsum([len(pieces.spelled[i]) for i in ids]))
    assert ends == {True, False}  # pieces may lie across any place
    assert all(pieces.decode(ids) == mixed for ids, *_ in segmentation.sample([mixed], np.array([7], np.uint64), pieces, 2)[0])


def test_characters_without_a_piece_take_no_call_each():
    pieces = segmentation.Pieces(read_tokenizer("piece_bpe_32k.model"))
    text, calls = "\x7f\u07ff\uffff\U0001f600" * 1_000, []
    ids = np.array([pieces.n + ord(c) for c in text], np.int32)
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        spelled = pieces.spell(ids)
    finally:
        sys.setprofile(None)
    assert bytes(b for i in spelled for b in pieces.spelled[i]) == text.encode() and pieces.decode(spelled) == text
    assert len(calls) < 100


def test_units_of_odd_spacing():
    pieces = segmentation.Pieces(read_tokenizer("piece_bpe_32k.model"))
    for text in ("a  b \n\n c\n d ", " ", "\n", "\n a", "a\tb\0c", "a\u2581b"):
        marked = segmentation.SPACE + text.replace(" ", segmentation.SPACE)
        assert pieces.units(text) == segmentation._UNITS.findall(marked)
        # A half character, which no valid text holds, stays in its word.
        assert pieces.units(text + "\ud800") == segmentation._UNITS.findall(marked + "\ud800")


def test_words_leave_a_full_memory(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    definition = read_tokenizer("word_bpe_49k.json").decode()
    words, whole = packing.WordTokenizer(definition, 2), Tokenizer.from_str(definition)
    for n in range(200):
        text = f"The the, THE. tree{'abcdefghij'[n % 10]} Été{n}! île, don't <|endoftext|> {'xyz' * (n % 7)} \x1c {n}\n\n"
        assert np.frombuffer(words.encode(text), "<u2").tolist() == whole.encode(text, add_special_tokens=False).ids + [2]
        assert len(words.known) < 50


def test_forms_of_a_word_are_tokenised_once():
    definition = read_tokenizer("word_bpe_49k.json").decode()
    words, whole, asked = packing.WordTokenizer(definition, 2), Tokenizer.from_str(definition), []
    model = words.model
    words.model = SimpleNamespace(tokenize=lambda word: asked.append(word) or model.tokenize(word))
    texts = ["Zebras, zebras. ZEBRAS?!", None, "", " zebras### (zebras) zebras\x85zebras's\n"]
    found = [words.encode(text) for text in texts]
    assert words.encode_all(pa.array(["left out", *texts])[1:]).to_pylist() == found
    assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == [
        whole.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    assert asked == ["zebras"]


def test_url_rules_and_trees(spark):
    pages = [(i, f"http://{'cheap-pills-99' if i % 2 else 'news'}.example.org/{'x1-' * (i % 2) * 9}a{i}") for i in range(200)]
    pages += [(900, None), (901, "no scheme"), (902, "HTTP://WWW.Bad.Example.ORG/p?q=://"), (903, "http://x.bad.example.org")]
    frame = spark.createDataFrame(pages, "page_id long, url string")
    rules = {"cheap-pills-99.example.org/x1-x1-": "block", "bad.example.org/": "block", "www.bad.example.org/p": "allow"}
    rows = {r.page.page_id: r for r in url_filter.judge(frame, rules).collect()}
    assert len(rows) == len(pages)
    assert all(rows[i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert (rows[902].host, rows[902].path, rows[902].rule) == ("www.bad.example.org", "/p", "www.bad.example.org/p")
    assert (rows[900].host, rows[901].path, rows[903].rule) == ("", "", None)
    assert url_filter.judge(frame.where("false"), rules).count() == 0


def test_url_trees_learn_from_every_url(spark, monkeypatch):
    learned, fit = [], url_filter.trees.fit
    monkeypatch.setattr(url_filter.trees, "fit", lambda examples: learned.append(examples.count()) or fit(examples))
    pages = spark.range(20_500).selectExpr("id AS page_id", "concat('http://s', id % 40, '.example.org/a', id) AS url")
    judged = url_filter.judge(pages, {"s7.example.org/": "block"})
    assert learned == [20_500] and judged.where("verdict = 'block' AND rule IS NOT NULL").count() == 513


PAGE = ("<html><head><title>t</title><script>var x='<p>no</p>'</script></head><body><div class=menu><a href=/>Home</a></div>"
        "{open}<h1>Head {n}</h1><p>Some   text &amp; mo<b>re</b><br>of it, number {n}.<p>And a second paragraph, long enough.</p>"
        "<div class='ad'>Buy now</div><div class=comments><p>First!</p></div>{close}<footer>&copy; us</footer></body></html>")


def test_main_text(spark):
    marked = [(i, PAGE.format(open="<article>", close="</article>", n=i)) for i in range(60)]
    pages = spark.createDataFrame([*marked, (100, None), (101, ""), (102, PAGE.format(open="<div>", close="</div>", n=102)),
                                   (103, "<p>cut <b"), (104, "<div>" * 3000)], "page_id long, html string")
    text = {r.page.page_id: r.text for r in extraction.main_text(pages).collect()}
    for n in (*range(60), 102):
        assert text[n] == f"Head {n} Some text & more of it, number {n}. And a second paragraph, long enough."
    assert text[100] == text[101] == text[104] == ""
    assert extraction.main_text(pages.where("false")).count() == 0


def test_license_notices(spark, odd, none):
    mit = licenses.TEMPLATES[4][1]
    docs = spark.createDataFrame([
        (1, "x. Released under the MIT License; the mit  license"), (2, "Licensed under CC BY-NC 4.0."), (3, f"Foo (c). {mit}!"),
        (4, "we submit license forms"), (5, "GNU General Public License v3, Apache License")], "doc_id long, text string")
    rows = {r.doc.doc_id: r for r in licenses.scan(docs).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].labels) == (2, 4, 7, "mit")
    assert (rows[2].base_labels, rows[2].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert (rows[3].n_base, rows[3].first_word, rows[3].labels) == (0, None, "mit") and rows[3].score > 0.9
    assert rows[4].labels == "" and rows[5].base_labels == "apache,gpl"
    assert licenses.scan(odd).count() == len(ODD) and licenses.scan(none).count() == 0


def test_every_notice_of_a_text_is_found(spark):
    texts = {label: text for label, text, _ in licenses.TEMPLATES}
    pairs = [(a, b) for a in texts for b in texts if a < b]
    docs = spark.createDataFrame([(i, f"{texts[a]}. Parts: {texts[b]}.") for i, (a, b) in enumerate(pairs)]
                                 + [(len(pairs), " and ".join(texts.values()))], "doc_id long, text string")
    for row in licenses.scan(docs).collect():
        assert set(pairs[row.doc.doc_id] if row.doc.doc_id < len(pairs) else texts) <= set(row.labels.split(","))


def test_copies_take_one_place_in_the_language_sample(spark):
    rows = [("en", f"copied text {k}") for k in range(8) for _ in range(40)] + [("en", f"text {i}") for i in range(40)]
    sample = language.sample_labelled(spark.createDataFrame(rows, "lang string, text string"), texts=30)
    assert len(sample) == len(set(sample)) == 30


def test_names_are_replaced_wherever_a_text_repeats_them(spark):
    # Invented people.
    texts = ["Mr John Smith came. Smith said that SMITH and John's dog left; Smithson and a smith stayed.",
             "Dr Anna Smith met Mr. J. Smith, Mrs Smith-Jones and Prof. Dr. Vincent F. van Gogh O'Neil.\nJones agreed.",
             "Herr Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    one, two, three = privacy.replace_entities(docs, "k").orderBy("doc.doc_id").collect()
    given, family = one.surrogates[0].split()[1:]
    assert three.new_text == f"Herr {family}" and family != "Smith" and given != "John"
    assert one.new_text == (f"Mr {given} {family} came. {family} said that {family.upper()} and {given}'s dog left; "
                            "Smithson and a smith stayed.")
    assert one.entities == ["Mr John Smith"] and len(two.entities) == 4
    assert not re.search("Anna|Smith|Jones|Vincent|Gogh|Neil", two.new_text) and " van " in two.new_text
    assert two.new_text.endswith(f"{two.surrogates[2].split('-')[1]} agreed.")


def test_access_keys_without_a_digit_are_replaced(spark):
    # Made-up keys of letters only.
    keys = ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "abcdefghijklmnopqrstuvwx", "sk-" + "abcdefghijklmnopqrstuvwx", "abcdef" * 6]
    docs = spark.createDataFrame([(i, f"the key is {k} here") for i, k in enumerate(keys)], "doc_id long, text string")
    rows = privacy.replace_entities(docs, "k").orderBy("doc.doc_id").collect()
    assert [r.entities for r in rows] == [[k] for k in keys] and not any(k in r.new_text for k, r in zip(keys, rows))


def test_related_documents_are_packed_together_wherever_they_are_stored(spark):
    definition = read_tokenizer("word_bpe_49k.json").decode()
    tokenizer = Tokenizer.from_str(definition)
    words = [w for w in sorted(tokenizer.get_vocab()) if w.isascii() and w.isalpha() and w.islower() and len(w) > 3
             and len(tokenizer.encode(w, add_special_tokens=False).ids) == 1][:2500]
    n = len(words)
    docs = spark.createDataFrame([(i, " ".join([words[i % n]] * 7)) for i in range(2 * n)], "doc_id long, text string")
    sequences = {}
    for r in packing.pack(docs.coalesce(1), definition, 2, window=16).collect():  # a window holds two documents
        sequences.setdefault(r.sequence_id, set()).add(r.doc_id % n)
    assert n > 2000 and sum(len(s) == 1 for s in sequences.values()) > 0.95 * n


def test_ordinary_words_behind_a_title_stay(spark):
    texts = ["We hire a Sr Software Engineer. The Software team builds Software.", "Notre Dame Cathedral and Notre-Dame University",
             "Miss Universe met Miss World", "Sr. Data Scientist, Sr Vice President", "a doctor, the professor and a miss",
             "Dr. No", "Sra. World"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = privacy.replace_entities(docs, "k").orderBy("doc.doc_id").collect()
    assert [r.new_text for r in rows[:5]] == texts[:5]
    assert rows[5].entities == ["Dr. No"] and rows[6].entities == []


def test_very_long_entities_need_no_stack(spark):
    # Made-up texts that repeat what a pattern may repeat.
    names = " ".join(["Anders", "Bert", "Cem"][i % 3] + "abcdefgh"[i % 8] for i in range(3_000))
    texts = [f"Mr {names}", "x@" + "label." * 30_000 + "org", "Mr " * 20_000 + "Smith", "Mr " + "de la " * 20_000 + "Cruz",
             "Dr " + "A. " * 20_000 + "Smith", "Dr Smith" + "-Jones" * 20_000, "1.2.3." * 20_000, "12 34-" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = privacy.replace_entities(docs, "k").orderBy("doc.doc_id").collect()
    assert [len(r.entities) for r in rows[:6]] == [1] * 6
    assert not set(names.split()) & set(rows[0].new_text.split()) and "Smith" not in rows[2].new_text
    assert all(len(r.new_text) == len(text) for r, text in zip(rows[1:], texts[1:]))


def test_hidden_elements_without_an_end_tag(spark):
    lists = "<datalist><option>A<option>B</datalist>", "<div><button>Menu</div>", "<select><option>A<option>B</select>"
    body = PAGE.format(open="{0}<article>", close="</article>", n=1)
    pages = spark.createDataFrame([(i, body.replace("{0}", part)) for i, part in enumerate(["", *lists] * 5)], "page_id long, html string")
    assert {r.text for r in extraction.main_text(pages).collect()} == {
        "Head 1 Some text & more of it, number 1. And a second paragraph, long enough."}


def test_few_marked_pages_among_many_teach_the_trees(spark):
    pages = [(i, PAGE.format(open="<div>", close="</div>", n=i)) for i in range(3_000)]
    pages += [(9_000 + i, PAGE.format(open="<article>", close="</article>", n=i)) for i in range(3)]
    found = extraction.main_text(spark.createDataFrame(pages, "page_id long, html string")).where("page.page_id >= 9000")
    assert {r.text for r in found.collect()} == {
        f"Head {n} Some text & more of it, number {n}. And a second paragraph, long enough." for n in range(3)}


def test_index_finds_every_match_of_a_full_scan():
    """Texts of template parts, changed here and there, against trying every template at every place."""
    rng, words = random.Random(8), sorted({w for _, text, _ in licenses.TEMPLATES for w in text.encode().split()})
    index = licenses.TemplateIndex({w: rng.choice([0.0, 0.3, 2.0, 7.0]) for w in words})
    for _ in range(150):
        text = []
        for _, template, _ in rng.choices(licenses.TEMPLATES, k=3):
            part = template.encode().split()
            part = part[rng.randint(0, 4):len(part) - rng.randint(0, 4)]
            text += [w if rng.random() < 0.95 else rng.choice(words) for w in part] + rng.choices(words, k=rng.randint(0, 5))
        found = {}
        for label, template, first, last, total in index.templates:
            for start in range(-len(template), len(text)):
                there = [i for i, w in enumerate(template) if 0 <= start + i < len(text) and text[start + i] == w]
                share = sum(index.weights[template[i]] for i in there)
                if set(range(first, last)) <= set(there) and share >= 0.6 * total:
                    found[label] = max(found.get(label, 0.0), min(share / total, 1.0) if total else 1.0)
        assert index.matches(text) == pytest.approx(found)
