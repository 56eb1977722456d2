"""The queries' own values, on small tables that the tests write."""

import math
import zlib

import xxhash

from revcast.llm import queries


def test_nearest_vectors_counts_in_64ths(spark, tmp_path):
    rows = [(i, [math.sin(i * 7.3), math.cos(i * 3.1), -0.001 * i]) for i in range(1, 60)]
    odd = [(80, None), (100, [1.0, None, 0.5]), (120, [math.nan, 1.0, 1.0]), (61, [math.inf, 0.0, 0.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").where("vec_id < 60").collect()}
    whole = {i: [math.floor(64 * x) for x in v] for i, v in stored.items()}
    expected = set()
    for q in (20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, str(tmp_path)).collect()} == expected


def test_near_duplicate_fingerprints(spark, tmp_path):
    texts = {1: "One two three four five", 2: "ONE  two\tthree four five", 3: "a b", 4: None, 5: " \n", 6: "x y z w v u t s"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")

    def fingerprint(text):
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4) for i in texts}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, str(tmp_path)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_held_out_documents_teach_nothing(spark, tmp_path):
    words = {"en": "the house and the garden of my friend", "de": "das haus und der garten von meinem freund"}
    rows = [(i, f"{words[lang]} {i}", lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    held = {i for i, *_ in rows if zlib.crc32(str(i).encode()) % 4 == 2}
    # Only held-out rows carry this label, so it must never be predicted.
    rows = [(i, text, "xx" if i in held else lang) for i, text, lang in rows] + [(900, None, "en"), (901, "12 34", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert {i for i, r in found.items() if r.held_out and i < 900} == held
    assert all(found[i].lang_pred == ("en", "de")[i % 2] for i in range(60))
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_site_rules_of_urls(spark, tmp_path):
    urls = {"http://example.com/en/a": ("example.com/en/", "block"), "http://WWW.Example.com/en/a?x": ("www.example.com/en/", "allow"),
            "https://a.example.com/en/": ("example.com/en/", "block"), "https://example.com/EN/": ("com/", "allow"),
            "http://b.net/es/1": ("net/es/", "block"), "http://b.net/fr/#": ("net/fr/", "block"), "http://b.net/de/": (None, None),
            "http://notexample.com/en/": ("com/", "allow"), "example.com/en/": (None, None)}
    rows = list(enumerate(urls)) + [(99, None)]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    for i, url in enumerate(urls):
        rule, verdict = urls[url]
        assert found[i].rule == rule and (found[i].verdict == verdict or rule is None)
    assert (found[99].host, found[99].path, found[99].rule) == ("", "", None)
