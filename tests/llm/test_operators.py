"""Small tables with odd rows through the other text-corpus operators, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string

import pytest
import tiktoken
from pyspark.sql import functions as F

from storelens.llm import byte_bpe, fingerprints, html_text, packing, quality_classifier, quality_rules, secret_scan, warc

from .conftest import prose

ODD = [(1, None), (2, ""), (3, " \n "), (4, "one"), (5, "a a a a a a"), (5, "a a a a a a"), (6, "é ü 😀  x\n\n y's 12"), (7, "long " + " ".join(prose(3, 9000)))]


def test_quality_rules_keep_clean_documents(spark, documents):
    clean = [(i, " ".join(prose(i, 80, 5000))) for i in range(100, 160)]
    junk = [(i, " ".join(w + "###" for w in prose(i, 80, 5000))) for i in range(200, 260)]  # made-up junk
    docs = documents(clean + junk + ODD)
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in clean + junk] + [(100, None)], "doc_id long, quality int")
    rules = quality_rules.learn_rules(docs, labels)
    kept = quality_rules.keep_good_documents(docs, rules)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {i for i, _ in clean} | {7}
    counts = {r["doc_id"]: (r["n_words"], r["n_repeat_words"], r["base_failed"]) for r in quality_rules.judge_documents(documents(ODD), rules).collect()}
    assert counts[1] == counts[2] == counts[3] == (0, 0, True) and counts[5] == (6, 6, True)
    assert quality_rules.learn_rules(docs, labels.where("doc_id < 0")) == []


def test_secrets_are_found_and_redacted(documents):
    # All of these are made up for the test.
    hexes, key = "0123456789abcdef01234567", "AKIA" + "Q7" * 8
    rows = ODD + [(20, f"é 😀 Password: 'hunter2x' and {key} {hexes}."), (21, "token=abc secret = abcdef"), (22, "nothing here")]
    found = {r["doc_id"]: r for r in secret_scan.scan_documents(documents(rows), {}).collect()}
    assert (found[20]["n_assign"], found[20]["n_access"], found[20]["n_hex"]) == (1, 1, 1) and found[21]["spans"] == "assign:10:25"
    assert found[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    text = {r["doc_id"]: r["text"] for r in secret_scan.redact_documents(documents(rows), {}).collect()}
    assert text[20] == "é 😀 <secret>' and <secret> <secret>." and text[22] == "nothing here"


def test_random_values_after_a_name_are_found(documents):
    # Random strings made up for the test; none is a real credential.
    rng = random.Random(5)
    kinds = [("AWS_SECRET_ACCESS_KEY=", string.ascii_letters + string.digits + "+/", 40, ""), ("SIGNING_SALT=", "0123456789ABCDEF", 32, ""), ("SEED=", string.ascii_letters + string.digits, 18, "==")]
    for name, letters, n, padding in kinds:
        values = ["".join(rng.choices(letters, k=n)) + padding for _ in range(150)]
        docs = documents([(i, f"export {name}{v} # set") for i, v in enumerate(values)])
        found = secret_scan.scan_documents(docs, secret_scan.random_cutoffs(docs)).collect()
        start = len("export " + name)
        assert sum(r["spans"] == f"random:{start}:{start + n + len(padding)}" for r in found) > 120


def test_a_single_random_string_is_found(documents):
    # Random strings made up for the test; none is a real credential.
    rng = random.Random(6)
    docs = documents([(i, "".join(rng.choices(string.ascii_letters + string.digits, k=40))) for i in range(40)])
    unlikely = docs.where(secret_scan.randomness(F.col("text"))["p"].between(0.1, 0.4)).orderBy("doc_id").limit(1)
    assert [r["spans"] for r in secret_scan.scan_documents(unlikely, secret_scan.random_cutoffs(unlikely)).collect()] == ["random:0:40"]


def test_random_strings_of_letters_or_digits_only_are_found(documents):
    # Random strings made up for the test; none is a real credential.
    rng = random.Random(7)
    for letters in (string.ascii_letters, string.ascii_uppercase, string.digits):
        docs = documents([(i, "x " + "".join(rng.choices(letters, k=22))) for i in range(150)] + [(900 + i, f"an-ordinary-hyphenated-name-{'abcdefghij'[i]}") for i in range(10)])
        found = secret_scan.scan_documents(docs, secret_scan.random_cutoffs(docs)).collect()
        assert sum(r["spans"] == "random:2:24" for r in found) > 110 and not any(r["spans"] for r in found if r["doc_id"] >= 900)


def test_fingerprints(documents):
    rows = [(i, t) for i, t in dict(ODD).items()] + [(8, dict(ODD)[7])]
    found = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(documents(rows)).collect()}
    assert len(found) == len(rows) and found[7]["fingerprint"] == found[8]["fingerprint"] and found[7]["near_next"] == 1.0
    texts = [t or "" for _, t in rows]
    for k, (i, _) in enumerate(rows):
        cut = len(texts[k]) // 4
        edited = texts[k][: len(texts[k]) - cut] + texts[(k + 1) % len(rows)][:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_fingerprints_of_repeated_rows_and_missing_ids(documents):
    texts = [" ".join(prose(i, 40)) for i in range(4)]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[1]), (3, texts[2]), (None, texts[3])]
    found = fingerprints.fingerprint_documents(documents(rows)).collect()
    assert sorted((r["doc_id"] or 0) for r in found) == [0, 1, 2, 2, 3]
    plain = {r["doc_id"]: r for r in fingerprints.fingerprint_documents(documents([(0, texts[3]), *rows[:2], rows[3]])).collect()}
    for r in found:
        assert all(r[c] == plain[r["doc_id"] or 0][c] for c in ("n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_next"))


def test_block_tables_find_all_within_three_bits(spark):
    base = 0x0123456789ABCDEF
    values = [base, base ^ 1, base ^ (1 << 20 | 1 << 40), base ^ (1 << 5 | 1 << 30 | 1 << 60), base ^ 15, ~base]
    stored = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r["fingerprint"], r["near"]) for r in fingerprints.near_fingerprints(stored, stored).collect()}
    assert found == {(a, b) for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_encoding_equals_library_and_round_trips(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(ODD), ranks), ranks).collect()
    assert len(got) == len(ODD)
    for r in got:
        text = dict(ODD)[r["doc_id"]] or ""
        assert r["ids"] == coder.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_encoding_is_the_same_in_many_word_groups(documents, monkeypatch):
    # Every byte is a token of its own in this made-up vocabulary, and a few pairs are merged.
    ranks = {bytes([i]): i for i in range(256)} | {b" w": 256, b"w1": 257, b"12": 258}
    coder = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(ODD)
    monkeypatch.setattr(byte_bpe, "GROUP_BYTES", 500)  # about a hundred groups, many without words
    got = byte_bpe.encode_documents(docs, ranks).collect()
    assert len(got) == len(ODD) and all(r["ids"] == coder.encode_ordinary(dict(ODD)[r["doc_id"]] or "") for r in got)
    assert byte_bpe.encode_documents(docs.where("false"), ranks).count() == 0


def test_packing_keeps_everything_and_respects_conflicts(documents):
    docs = documents([(i, " ".join(prose(i % 40, 20 + i % 90))) for i in range(10, 300)] + ODD[:4] + ODD[7:])
    measured = packing.measured(docs)
    pieces = packing.pack(measured, capacity=200, max_per_source=2).collect()
    want = {r["doc_id"]: r for r in measured.collect()}
    total, bins = {}, {}
    for p in pieces:
        total[p["doc_id"]] = total.get(p["doc_id"], 0) + p["length"]
        if p["bin_id"] is not None:
            bins.setdefault(p["bin_id"], []).append(p)
    assert total == {i: r["length"] for i, r in want.items()}
    for held in bins.values():
        sources, clusters = [[want[p["doc_id"]][c] for p in held] for c in ("source", "cluster")]
        assert sum(p["length"] for p in held) <= 200 and max(map(sources.count, sources)) <= 2 and len(set(clusters)) == len(clusters)


def test_near_copies_do_not_share_a_sequence(documents):
    base = prose(1, 60)
    edited = lambda k: " ".join(base[:k] + ["other"] + base[k + 1 :])
    # The third id stands for two texts; one row has no id.
    docs = documents([(1, " ".join(base)), (2, edited(0)), (3, edited(59)), (3, " ".join(prose(2, 50))), (None, edited(1)), (4, " ".join(prose(3, 40))), (5, None)])
    measured = packing.measured_with_near_copies(docs)
    assert measured.count() == 7
    pieces = packing.pack(measured, capacity=1000, max_per_source=9).collect()
    copies = [p["bin_id"] for p in pieces if p["length"] == 60]
    assert len(pieces) == 7 and len(copies) == len(set(copies)) == 4 == len({p["bin_id"] for p in pieces if p["length"]})


def test_sequences_hold_every_copy_of_repeated_rows(documents):
    docs = documents([(1, "a b c"), (1, "a b c"), (2, "d e"), (3, None)])
    held = packing.assemble(docs, packing.pack(packing.measured(docs), capacity=10), capacity=10).collect()
    assert sorted(t for r in held for t in r["texts"]) == ["a b c", "a b c", "d e"] and sum(r["n_words"] for r in held) == 8


def test_sequences_hold_documents_without_an_id_and_texts_that_share_one(documents):
    large = (1 << 62) + 1
    docs = documents([(large, "a b c"), (large, "d e"), (None, "f g h i"), (None, "j"), (2, "k")])
    held = packing.assemble(docs, packing.pack(packing.measured(docs), capacity=10), capacity=10).collect()
    assert sorted((t, i) for r in held for t, i in zip(r["texts"], r["doc_ids"])) == [("a b c", large), ("d e", large), ("f g h i", None), ("j", None), ("k", 2)]


def test_main_text_without_boilerplate():
    weights = {"<>": 0.5, "<p>": 0.1}
    page = "<nav><a>Home</a></nav><article><h1>T&amp;T</h1><p>Some  <b>bo</b>ld text</p><div class='ad'>Buy now</div><ul><li>x</ul></article><footer>f</footer>"
    assert html_text.main_text(page, weights) == "T&T Some bold text x"
    assert html_text.main_text(None, weights) == html_text.main_text("<p></p>", weights) == ""
    assert html_text.main_text("<script>if (a<b) x</script><div>plain words <3 here", weights) == "plain words <3 here"


def test_main_text_of_pages_whose_classes_name_other_parts():
    weights = {"<>": 0.5, "<p>": 0.1}
    for page in (
        '<body><main class="site-main has-sidebar"><p>The story itself</p></main></body>',
        '<body><article class="post share-enabled"><p>The story itself</p></article></body>',
        '<body class="has-sidebar"><p>The story itself</p></body>',
        '<body class="comments-open"><article><p>The story itself</p></article></body>',
        '<main><article><p>The story itself</p></article><article class="comment"><p>First!</p></article></main>',
        '<article><p>The story itself</p><article class="user-comment"><p>First!</p></article></article>',
    ):
        assert html_text.main_text(page, weights) == "The story itself", page


def test_main_text_of_pages_that_name_no_part(spark):
    def page(i, part, main, ad):
        menu = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in prose(i, 6))
        story = "".join(f"<p>{' '.join(prose(i + k, 5 + (i * k) % 60))}</p>" for k in range(1, 5))
        return f"<body><{part}><ul>{menu}</ul></{part}><div{ad}>Buy <b>now</b> {' '.join(prose(i, i % 9))}</div><{main}><h1>Title {i}</h1>{story}</{main}><{part}>&copy; {' '.join(prose(i, 4))}</{part}></body>"

    named = [page(i, "nav", "article", " class='ad'") for i in range(60)]
    unnamed = [page(i, "div", "div", "") for i in range(60)]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate([*named, *unnamed, None, ""])], "page_id long, url string, html string")
    weights = html_text.learn_weights(pages)
    texts = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages, weights).collect()}
    assert len(texts) == 122 and texts[120] == texts[121] == ""
    for i in range(60):
        assert texts[i] == texts[60 + i] == " ".join([f"Title {i}", *(" ".join(prose(i + k, 5 + (i * k) % 60)) for k in range(1, 5))])
    assert html_text.learn_weights(pages.where("page_id >= 60")) == {"<>": html_text.UNKNOWN_TAG_COST}


def test_region_has_the_best_sum_of_all_stretches():
    pick = random.Random(5)
    weights = {"<>": 2.0, "<p>": 0.5, "<li>": 4.0}
    for _ in range(200):
        parts = [(pick.choice(["p", "li", "td"]), pick.randrange(7)) for _ in range(pick.randrange(1, 9))]
        page = "".join(f"<{tag}>{' '.join(f'w{i}' for _ in range(n))}" for i, (tag, n) in enumerate(parts))
        scores = [n - weights.get(f"<{tag}>", 2.0) if n else -html_text.MARKED_TAG_COST for tag, n in parts]
        best = max(sum(scores[a:b]) for a in range(len(parts)) for b in range(a, len(parts) + 1))
        found = {int(w[1:]) for w in html_text.main_text(page, weights).split()}
        assert (sum(scores[min(found) : max(found) + 1]) if found else 0) == pytest.approx(max(best, 0), abs=0.01)


def test_archives_round_trip(spark, scratch):
    big = "<p>é WARC/1.1\r\n\r\n" + "x" * 1200
    rows = [(1, "http://a", big), (2, "http://b", big), (3, None, "small"), (4, "http://d", "small"), (5, "http://e", None), (6, "http://f", big)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {int(r["metadata"]["fields"]["page-id"]): r for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/warc")).collect()}
    for i, url, html in rows:
        data, response = (html or "").encode(), found[i]["response"]
        assert (response["payload_bytes"], response["payload_digest"], response["target_uri"]) == (len(data), hashlib.sha1(data).hexdigest(), url)
        assert response["record_type"] == ("revisit" if i in (1, 2) else "response") and found[i]["request"] is not None
        assert response["refers_to"] == (found[6]["record_id"] if i in (1, 2) else None)


def test_archives_of_repeated_rows(spark, scratch):
    rows = [(1, "http://a", "x" * 1200), (2, "http://b", "x" * 1200), (2, "http://b", "x" * 1200), (None, None, None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/repeated")
    found = warc.assemble_captures(warc.read_records(spark, f"{scratch}/repeated")).collect()
    assert sorted(r["response"]["record_type"] for r in found) == ["response", "response", "response", "revisit"]


def test_classifier_ranks_held_out_documents(spark, documents):
    text = lambda i: " ".join(w + ("" if i % 2 else "%%%") for w in prose(i, 100, 5000))
    docs = documents([(i, text(i)) for i in range(10, 150)] + ODD)
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 100)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels)).collect()}
    assert min(scores[i] for i in range(101, 150, 2)) > max(scores[i] for i in range(100, 150, 2))
    assert 0 <= scores[1] <= 1 and quality_classifier.fit(docs, labels.where("quality = 1")) is None


def test_classifier_tells_words_apart_that_look_alike(spark, documents):
    # Both kinds of text draw from one pool of made-up five-letter words; only which half they use differs.
    pick = random.Random(8)
    pool = sorted({"".join(pick.choices(string.ascii_lowercase, k=5)) for _ in range(80)})
    docs = documents([(i, " ".join(pick.choices(pool[i % 2 :: 2], k=150))) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["predicted"] for r in quality_classifier.score_documents(docs, quality_classifier.fit(docs, labels, max_passages=2)).collect()}
    assert sum(scores[i] == i % 2 for i in range(200, 300)) >= 95


def test_single_secrets_of_each_length_are_found_and_names_are_not(documents):
    # Random strings made up for the test; none is a real credential.
    rng = random.Random(11)
    letters = string.ascii_letters + string.digits
    secrets = [(n, "".join(rng.choices(letters, k=n))) for n in (24, 34, 50, 90, 150)]
    names = [(1000 + i, "_".join(prose(i, 5)) + "_1000") for i in range(60)]
    docs = documents(secrets + names)
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_documents(docs, secret_scan.random_cutoffs(docs)).collect()}
    assert sum(found[n] == f"random:0:{n}" for n, _ in secrets) >= 4
    assert sum(bool(found[i]) for i, _ in names) <= 2


def test_known_formats_equal_plain_regular_expressions(documents):
    # Texts made up for the test from pieces of secrets and of ordinary text.
    rng = random.Random(12)
    pieces = ["password", "Token", "api_key", "apikey", "=", ": ", ":", '"', "'", " ", "abc", "x" * 7, "AKIA", "Q7" * 9, "0123456789abcdef" * 2, "deadbeef" * 3, "é", "\n", "=="]
    texts = [(i, "".join(rng.choices(pieces, k=rng.randint(1, 25)))) for i in range(400)]
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    }
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_documents(documents(texts), {}).collect()}
    for i, text in texts:
        spans = [(m.start(), k, m.end()) for k, (pattern, keep) in enumerate(forms.values()) for m in re.finditer(pattern, text) if keep(m)]
        assert found[i] == ",".join(f"{list(forms)[k]}:{a}:{b}" for a, k, b in sorted(spans))
