"""The corpus operators against brute-force versions, round trips and held-out rows.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from leadlens.llm import decontamination, fingerprints, html, language, pieces, quality, queries, secrets, simhash, substrings, warc
from leadlens.session import checkpoint_root, scratch_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru") for b in ("ta", "so", "vi", "pe", "du", "")]
ODD = [None, "", "   \n\t", "one", "é 🙂 ß", "x" * 5000]


def _texts(seed: int, n: int, longest: int = 200) -> list[str]:
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, longest))) for _ in range(n)]
    for _ in range(n // 2):  # passages and whole texts that repeat
        a, b = rng.sample(range(n), 2)
        words = texts[a].split()
        start = rng.randrange(len(words))
        texts[b] = " ".join(texts[b].split()[:60] + words[start : start + 90]) if rng.random() < 0.7 else texts[a]
    return texts


def _docs(spark, texts):
    # A column that clashes with names the operators use, and one repeated row.
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, first_doc string")


def test_repeated_passages_match_brute_force(spark):
    texts = _texts(1, 60) + ODD
    first, window = {}, 20
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        for s in range(len(words) - window + 1):
            first.setdefault(tuple(words[s : s + window]), i)
    want = {}
    for i, words in enumerate(split):
        gone = [False] * len(words)
        for s in range(len(words) - window + 1):
            if first[tuple(words[s : s + window])] < i:
                gone[s : s + window] = [True] * window
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    rows = substrings.remove_repeated_passages(_docs(spark, texts), window=window, k=4).collect()
    assert len(rows) == len(texts) + 1
    assert {r[0]: tuple(r[1:]) for r in rows} == want
    assert sum(w[1] for w in want.values()) > 0


@pytest.mark.parametrize("block", [4096, 3])
def test_fingerprint_links_match_brute_force(spark, block):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(200)], np.uint64)
    prints = np.unique(rng.choice(base, 200) ^ flips)
    roots = {int(p): int(p) for p in prints}
    find = lambda a: a if roots[a] == a else find(roots[a])
    for a in prints.tolist():
        for b in prints.tolist():
            if (a ^ b).bit_count() <= 4:
                roots[find(a)] = find(b)
    signed = prints.view(np.int64).tolist()
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "print long"), block=block)
    got = {r.node: r.root for r in simhash.components(links).collect()}
    groups = lambda of: {frozenset(p for p in signed if of(p) == g) for g in map(of, signed)}
    assert groups(lambda p: got.get(p, p)) == groups(lambda p: find(p % (1 << 64)))


def test_near_duplicates_of_odd_texts(spark):
    got = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, ODD + ["A b c d e"])).collect()}
    assert [got[i].component_id for i in range(3)] == [0, 0, 0] and got[0].fingerprint == "0" * 16
    assert got[6].fingerprint == f"{simhash.fingerprint('a  b c d e'):016x}"


def test_benchmark_passages_match_brute_force(spark):
    docs, items = _texts(3, 40) + ODD, _texts(4, 8, 30) + ["", None, "kata!", "lo-SO mi"]
    docs[5] += " " + items[0]
    sequences = {str(i): decontamination.benchmark_words(t) for i, t in enumerate(items)}
    rows = decontamination.find_benchmark_passages(_docs(spark, docs), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), window=6).collect()
    for row in rows:
        words = decontamination.benchmark_words(docs[row.doc_id])
        hit, found = [False] * len(words), set()
        for item, seq in sequences.items():
            n = min(6, len(seq))
            for window in {tuple(seq[s : s + n]) for s in range(len(seq) - n + 1)} if n else ():
                for s in range(len(words) - n + 1):
                    if tuple(words[s : s + n]) == window:
                        hit[s : s + n], _ = [True] * n, found.add(item)
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), sum(hit), sorted(found))
        assert row.contaminated == (sum(hit) > 0 and 20 * sum(hit) >= len(words))
        left = decontamination.benchmark_words(row.clean_text)
        assert len(left) <= len(words) - sum(hit) and (row.clean_text == docs[row.doc_id]) == (not found)
        assert decontamination.ItemAutomaton([(str(i), t) for i, t in enumerate(items) if t], 6).matches(left) == ([], set())


@pytest.mark.parametrize("chunk", [17, 300])
def test_pieces_equal_the_library_and_round_trip(spark, chunk):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model())
    texts = _texts(5, 6) + ODD + [" a  b ", "\n\n x\t", "日本語" * 40, "aaaaaaa" * 60, "a" * 40 + " " * 60]
    rows = pieces.decode_pieces(pieces.encode_pieces(_docs(spark, texts), queries.piece_model(), chunk_chars=chunk, fan_in=3), queries.piece_model()).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id]
        assert row.text == text and row.ids == (None if text is None else tokenizer.encode(text))


def test_matrices_combine_in_any_grouping():
    lattice = pieces.lattice_of(Path(queries.piece_model()).read_bytes())
    text, size = "▁" + "▁".join(_texts(3, 1, 60)[0].split()), 7
    cuts = [*range(0, len(text), size), len(text)]
    found = [[((s - a, e - a) if a else (-1, -1)) + (u - b, v - b) for s, e, u, v in pieces.transfer(lattice, text, a, b, a == 0)] for a, b in zip(cuts, cuts[1:])]
    left = pieces.product([pieces.product(found[:2]), pieces.product(found[2:])])
    assert left == pieces.product(found) == pieces.product([pieces.product(found[:-3]), *found[-3:]])
    assert pieces.edges(found)[-1] in {m[2:] for m in left}


def test_language_sums_all_segmentations(spark):
    model = language.LanguageModel(["a", "b"], ["▁", "▁t", "t", "th", "he", "e"], np.array([[0.2, 0.1], [0.1, 0.3], [0.2, 0.2], [0.1, 0.1], [0.2, 0.2], [0.2, 0.1]]), np.zeros(2))
    p = dict(zip(model.pieces, model.table))
    # ▁|t|he, ▁t|he, ▁|th|e and, with single characters of no piece, next to nothing else.
    want = p["▁"] * p["t"] * p["he"] + p["▁t"] * p["he"] + p["▁"] * p["th"] * p["e"]
    assert np.allclose(np.exp(model.words(["the"])[0]), want, rtol=1e-4)
    assert model.predict([None, "", "12 !?", "½ ² ①"]) == [("und", 0.0)] * 4
    for word in ("the" * 12, "th" * 25 + "x", "the" * 2000):
        sums = [np.ones(2)]  # exact sums in whole numbers would not fit, so the logarithms are added up
        logs = np.zeros(2)
        text = "▁" + word
        for end in range(1, len(text) + 1):
            value = language.UNKNOWN * sums[-1] + sum(sums[-n] * p[text[end - n : end]] for n in (1, 2) if n <= len(sums) and text[end - n : end] in p)
            logs, sums = logs + np.log(value.max()), [s / value.max() for s in (sums + [value])[-2:]]
        assert np.allclose(model.words([word])[0], logs + np.log(sums[-1]))
    assert language.train_languages(_docs(spark, ODD).withColumn("lang", F.lit(None)), queries.piece_model()).predict(["the"]) == [("und", 0.0)]


def test_models_hold_on_held_out_documents(spark, small_dir):
    big = os.path.join(os.path.dirname(small_dir), "sf0.01")
    docs = spark.read.parquet(f"{big}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, big).where("held_out").join(docs, "doc_id").where("lang_pred != 'und'").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.98
    labels = spark.read.parquet(f"{big}/labels.parquet")
    found = queries.document_quality(spark, big).where("held_out").join(labels, "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.9


def test_quality_without_labels_is_undecided(spark):
    model = quality.train_quality(_docs(spark, ODD), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score_quality(_docs(spark, ODD), model).collect()} == {0.5}


def test_fingerprints_edit_and_compare(spark):
    texts = _texts(6, 30) + ODD
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(_docs(spark, texts)).where("doc_id > 0").collect()}
    for i, row in rows.items():
        text, after = texts[i] or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert row.n_chars == len(text) and row.edited_text == text[: len(text) - cut] + after[:cut]
        assert 0 <= row.near_edited <= 1 and bool(row.fingerprint) == bool(text.split())
    low, high = spark.range(1).select(fingerprints.containment(F.array(F.lit(-(1 << 63))), F.array(F.lit(-(1 << 63)), F.lit(2))), fingerprints.resemblance(F.array(F.lit(1)), F.array(F.lit(1), F.lit(2)))).first()
    assert (low, high) == (1.0, 0.5)


def test_fingerprints_of_short_texts_merge_and_contain(spark):
    rng = random.Random(8)
    short = [" ".join(rng.choice(WORDS) for _ in range(6)) for _ in range(150)]
    rows = spark.createDataFrame([(t, t + " " + " ".join(rng.choice(WORDS) for _ in range(60))) for t in short], "a string, b string")
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    found = rows.select(a.alias("a"), b.alias("b")).select("a", "b", fingerprints.containment(F.col("a"), F.col("b")).alias("inside"), fingerprints.merge(F.col("a"), F.col("b")).alias("both")).collect()
    assert {r.inside for r in found} == {1.0, None} and all(r.both == r.b for r in found)


def test_archives_round_trip_with_magic_in_payloads(spark):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    texts = ["é" * 700] * 3 + [None, "x" + record * 3, record, "WARC/1.1\r\n" * 5, "short", "short", "\r\n\r\n", record + "é" * 700]
    path = scratch_path(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([(i, "http://a.example", t) for i, t in enumerate(texts)], "page_id long, url string, html string").coalesce(2), path)
    rows = {r.page_id: r for r in warc.archived_pages(spark, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 2) if i < 2 else ("response", None))


def test_archives_of_both_versions_are_read(spark, tmp_path):
    def record(version, kind, block):
        return f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n"

    blocks = ["software: é", "see WARC/1.1, WARC/1.0\r\n and " + record("1.0", "response", "inner"), "", "ends with WARC/1."]
    for version in ("1.0", "1.1"):
        (tmp_path / version).write_bytes("".join(record(version, "resource", b) for b in blocks).encode())
    assert sorted(r.payload for r in warc.read_warc(spark, str(tmp_path)).collect()) == sorted(blocks * 2)


def test_main_text_of_pages():
    page = """<head><title>No</title></head><body><nav><a>Home</a></nav><div class="side-bar ad">Buy</div><article><h1>A &amp; B</h1>
      <p>First   <i>long</i> paragraph<br>of the article.<p>Two.<aside>No</aside><script>var t="</p>";</script></article><section id="comments">Nice!</section><footer>No"""
    assert html.main_text(page) == "A & B First long paragraph of the article. Two."
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>Menu</nav>") == ""


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div class="elementor-widget-container"', 'form action="/"'])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_in_wrappers_with_doubtful_names(wrapper, element):
    story = "A long paragraph of the story that the page is about, with many words and few tags."
    page = f"""<body><nav>Home</nav><{wrapper}><{element}><h1>Title</h1><p>{story}</p><p>{story}</p></{element}>
      <div class="related"><article><a>More</a></article></div><ul class="menu"><li><a>One</a><li><a>Two</a></ul></{wrapper.split()[0]}><footer>No</footer>"""
    if element == "div":
        page = page.replace("<article><a>More</a></article>", "<a>More</a>")
    assert html.main_text(page).startswith(f"Title {story} {story}")
    assert "One" not in html.main_text(page) and "Home" not in html.main_text(page)


def test_secrets_are_found_and_masked(spark, small_dir):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]  # made-up credentials
    texts = [f'The words around token = "{k}" stay.' for k in keys] + ["unterscheidungsmerkmale sind " + "1234567890123456"] * 30 + ODD
    docs = _docs(spark, texts)
    found = secrets.scan_secrets(docs)
    assert {r.value for r in found.where("secret").collect()} == set(keys)
    masked = secrets.redact_secrets(docs, found)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 3").first().text == 'The words around token = "[secret]" stay.'


def test_secrets_of_any_length(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]  # made-up credentials, as are those below
    longest = "".join(hashlib.sha512(str(i).encode()).hexdigest() for i in range(40))
    texts = [f'The words around token = "{k}" stay.' for k in keys] + ["unterscheidungsmerkmale sind " + "1234567890123456"] * 30
    texts += [f'private_key = "{longest}" ends', 'The password = "h7Kp2x" and h7Kp2xy differ.', "pwd=x9!Rt4&z, then", "The key words of this text"]
    texts += ["See postgres://admin:h7Kp2x9q@db.example/main for it", "Passwort: h7Kp2x9r", "contraseña: h7Kp2x9s", "mot de passe : h7Kp2x9t"]
    docs = _docs(spark, texts)
    found = secrets.scan_secrets(docs)
    assert {r.value for r in found.where("secret").collect()} == {*keys, longest, "h7Kp2x", "x9!Rt4&z", "h7Kp2x9q", "h7Kp2x9r", "h7Kp2x9s", "h7Kp2x9t"}
    masked = [r.text for r in secrets.redact_secrets(docs, found).where("doc_id >= 60").orderBy("doc_id").collect()]
    assert masked == ['private_key = "[secret]" ends', 'The password = "[secret]" and h7Kp2xy differ.', "pwd=[secret], then", "The key words of this text",
                      "See postgres://admin:[secret]@db.example/main for it", "Passwort: [secret]", "contraseña: [secret]", "mot de passe : [secret]"]


def test_dictionary_holds_the_parts_of_all_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(12)) for _ in range(4000)]
    docs = spark.createDataFrame([(f"{i} {w.title()}, q{w[::-1]}7",) for i, w in enumerate(words * 2)] + [(None,)], "text string")
    assert {r.gram for r in secrets.word_grams(docs).collect()} == {w[i : i + 4] for w in words for i in range(9)}


def test_secrets_are_masked_in_rows_without_an_id(spark, small_dir):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(9)]  # made-up credentials
    docs = spark.createDataFrame([(None, f'A token = "{k}" here', 0, i) for i, k in enumerate(keys)], "doc_id long, text string, n_chars long, _row int")
    assert {tuple(r) for r in corpus_pipeline.mask_secrets(spark, docs, small_dir).collect()} == {(None, 'A token = "[secret]" here', 25, i) for i in range(9)}


def test_benchmark_passages_are_cut_from_texts_that_stay(spark, tmp_path):
    item = " ".join(f"item{i}" for i in "abcdefghijklmnop")
    spark.createDataFrame([("1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    long = "plain words " * 500
    docs = spark.createDataFrame([(None, f"{long}{item} end", 0, "x"), (2, f"few words {item}", 0, "y"), (2, "clean", 5, "z")], "doc_id long, text string, n_chars long, item string")
    kept = {r.item: r for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()}
    assert set(kept) == {"x", "z"} and "item" not in kept["x"].text and kept["x"].n_chars == len(long) + 4 and kept["z"].text == "clean"


def stored_folders(spark):
    """What jobs have stored under the checkpoint folder so far."""
    return set(Path(checkpoint_root(spark).removeprefix("file:")).glob("leadlens/*/*"))


def test_pipeline_keeps_clean_documents_and_takes_empty_tables(spark, small_dir, tmp_path):
    before = stored_folders(spark)
    assert corpus_pipeline.run(spark, small_dir).count() > 100
    assert {path.parent.name for path in stored_folders(spark) - before} == {"encoded-corpus"}
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
