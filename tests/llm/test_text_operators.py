"""Corpus operators against plain versions, and on odd rows. All texts, secrets and pages here are
made up for the tests."""

import base64
import gzip
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scanmart.llm import bpe, fingerprints, html_text, language_model, near_duplicates, packing, quality, secrets, texts, toxicity, warc

DOCS = "doc_id long, text string, source string, lang string, n_chars long, kept string, score string"


def words(seed, count, pool=400):
    rnd = random.Random(seed)
    return " ".join(f"w{rnd.randrange(pool)}" for _ in range(count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = words(1, 30_000)
    rows = [None, "", " \n ", "one", long, words(2, 80), words(2, 80), words(2, 79) + " changed", words(3, 80)]
    return spark.createDataFrame([(i, t, None, None, 0, "x", "y") for i, t in enumerate(rows)], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.default_tokenizer()


def test_words_are_split_at_ascii_white_space():
    column = pa.array(["a  bc\td", None, "", "é\xa0x\n", "end"])
    part = next(texts.chunks(column))
    found = texts.hash_words(part)
    assert [part.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == ["a", "bc", "d", "é\xa0x", "end"]
    assert found.per_text.tolist() == [3, 0, 0, 1, 1]
    upper = texts.hash_words(next(texts.chunks(pa.array(["ABC abc"]))), fold_case=True).hashes
    assert upper[0] == upper[1]


def test_encoding_equals_the_tokenizers_library(tokenizer):
    library, encoder, rnd = Tokenizer.from_file(tokenizer), bpe.Encoder(open(tokenizer, encoding="utf-8").read()), random.Random(3)
    parts = [" ", "  ", "\n", "\xa0", "　", "don't", "x'll", "12", "é", "漢字", "😀", "!?", "ab", "<|endoftext|>", "\x1c"]
    cases = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(12))) for _ in range(3000)] + ["ab" * 2000, " " * 50 + "x", ""]
    for text, ids in zip(cases, encoder.encode_column(pa.array(cases))):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert encoder.decode(ids) == text


def test_packing_keeps_every_token_once(odd_docs, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    pieces = packing.pack_documents(odd_docs.repartition(3), tokenizer, end_id=1, length=64, open_windows=2, min_piece=4).toPandas()
    for row in odd_docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = [i for piece in own.ids for i in np.frombuffer(piece, "<u4").tolist()]
        assert ids == library.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert set(own.doc_tokens) == {len(ids)}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()


def test_empty_table(spark, odd_docs, tokenizer):
    none = odd_docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert packing.pack_documents(none, tokenizer, end_id=1).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty()
    assert quality.judge_documents(none).isEmpty()
    assert toxicity.score_toxicity(none, labels).isEmpty()
    assert language_model.score_texts(none, none).isEmpty()
    assert secrets.scan_secrets(none).isEmpty()


def test_texts_without_likely_duplicates_are_not_shuffled(spark, monkeypatch):
    # Made-up texts: two alike, and 2,000 others.
    docs = spark.range(2002).selectExpr("id AS doc_id", "concat('a b c d e f g h ', IF(id < 2, '', concat_ws(' ', id, id * 7, id * 9, id + 1))) AS text")
    plans, texts_of = [], near_duplicates.texts_of

    def seen(docs, clusters):
        found = texts_of(docs, clusters)
        plans.append(found._jdf.queryExecution().executedPlan().toString())
        return found

    monkeypatch.setattr(near_duplicates, "texts_of", seen)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12KB")
    try:
        linked = near_duplicates.near_duplicates(docs).where("component_id <> doc_id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(r.doc_id, r.component_id) for r in linked] == [(1, 0)]
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_near_duplicates(odd_docs):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8}
    assert [i for i, r in sorted(found.items()) if not r.kept] == [6, 7]
    assert [found[i].n_shingles for i in (0, 1, 2, 3)] == [0, 0, 0, 1]


def test_large_group_is_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    base = words(5, 300, 10**6).split()
    rows = [(i, " ".join(base[: i + 1] + [f"new{i}"] + base[i + 2:]), "s") for i in range(60)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.component_id for r in found.collect()} == {0}


@pytest.mark.parametrize("block", [4, 256])
def test_near_duplicates_equal_a_plain_join(spark, monkeypatch, block):
    """Families of edited copies: chains, groups that only a few members link, and groups that stay apart."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rnd, texts = random.Random(4), []
    for family in range(12):
        own = [words(family, rnd.randrange(20, 120), 10**6).split()]
        for _ in range(rnd.choice([1, 5, 30])):
            copy = list(rnd.choice(own))
            for _ in range(rnd.choice([0, 1, 1, 2, 8])):
                copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(10**6)}"
            own.append(copy)
        texts += own
    rnd.shuffle(texts)
    sets = [{tuple(t[i: i + 3]) for i in range(len(t) - 2)} for t in texts]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 85 * (len(sets[i]) + len(sets[j]) - shared):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = near_duplicates.near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found} == {i: (c, len(sets[i])) for i, c in enumerate(component)}


def test_quality_rules(spark):
    limits = quality.Limits(max_documents=5)
    line = "All rights are reserved by the host of this page"
    rows = [(i, f"{line}\n{words(i, 30 + 12 * i, 10**6)}", "h") for i in range(12)]
    rows += [(20, f"{line}\n" * 3, "h"), (21, None, None), (22, words(9, 40) + " " + words(9, 40), None)]
    rows += [(30 + i, "the same text in many copies " + words(77, 40), "h") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality.judge_documents(docs, limits).collect()}
    assert [i for i, r in sorted(found.items()) if not r.kept] == [20, 21, 22]
    assert (found[20].n_dup_lines, found[22].n_repeat_words, found[21].n_words) == (2, 80, 0)
    kept = {r.doc_id: r.text for r in quality.filter_documents(docs, limits).collect()}
    assert kept[3] == rows[3][1].split("\n")[1] and kept[31] == rows[-1][1]


def test_shared_lines_are_removed_from_texts_of_equal_length(spark):
    line = "All rights are reserved by the host of this page"
    rows = [(i, f"{line}\n{words(i, 100, 10**6)}", "h") for i in range(30)]
    rows += [(100 + i, f"{words(99, 40)}\n{words(98, 40)}", "h") for i in range(30)]
    cleaned = {r.doc_id: r.text for r in quality.filter_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert cleaned == {i: text.removeprefix(f"{line}\n") for i, text, _ in rows}


def test_only_shared_lines_are_removed(spark):
    """A menu in every document of a host goes; a table in one document stays, and nothing else decides."""
    rows = [(i, f"Home|News|Sport|Contact\n{words(i, 60)}\n| a | {i} |", "h") for i in range(30)]
    rows += [(50, "| name | age |\n| ann | 3 |\n" * 9 + words(50, 20), "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in quality.filter_documents(docs).collect()}
    assert cleaned == {i: text.removeprefix("Home|News|Sport|Contact\n") for i, text, _ in rows if i < 50}  # 50 repeats itself
    off = quality.judge_documents(docs, quality.Limits(max_documents=10**9)).collect()
    assert all(r.kept != r.base_failed and r.removed == [] for r in off)


def test_toxicity_learns_words(spark):
    rnd = random.Random(2)
    rows = [(i, words(i, 60, 3000) + (f" you {rnd.choice(['blorp', 'snark', 'grunk'])}!" * 3 if i % 4 == 0 else ""), i % 4 == 0) for i in range(800)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 600], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == y for i, _, y in rows if i >= 600) and scores[900] < 0.7


def test_secrets():
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=")
    token = f"{header}.{base64.urlsafe_b64encode(b'{}').decode().rstrip('=')}.c2ln"
    numbers = b"\x02\x01\x00" + b"\x02\x10" + bytes(range(1, 17)) + b"\x02\x01\x03" * 7
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    text = f"é Password: 'abc' token=abcdef1 AKIA{'A' * 16} {'0a' * 12} {token} eyJub.eyJ.x {key} {'Zz09' * 12}"
    found = [(kind, text[a:b]) for a, kind, b in secrets.find_secrets(text)]
    assert found == [
        ("assign", "token=abcdef1"), ("access", "AKIA" + "A" * 16), ("hex", "0a" * 12), ("signed_token", token), ("key", key.rstrip("=") + "=" * key.count("=")),
    ]
    assert "abcdef1" not in secrets.redact(text) and secrets.redact("clean") == "clean"


def test_key_blocks_with_escaped_breaks_and_headers():
    # The keys are made up for the test.
    numbers = b"\x02\x01\x00" + b"\x02\x40" + bytes(range(1, 65)) + b"\x02\x01\x03" * 7
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    lines = [key[i: i + 64] for i in range(0, len(key), 64)]
    block = lambda *inner: ["-----BEGIN RSA PRIVATE KEY-----", *inner, "-----END RSA PRIVATE KEY-----"]
    sealed = base64.b64encode(bytes(range(48))).decode()
    headers = "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF", ""
    for parts in (block(*lines), block(*headers, sealed), block("Comment: mine", "", *lines)):
        for end in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n"):
            assert secrets.redact(f'"key": "{end.join(parts)}{end}"') == f'"key": "[key_block]{end}"'
    assert secrets.find_secrets("\n".join(block("no key at all"))) == []


def test_fingerprints_are_order_free_sums():
    a, b, ab, ba, near, other = fingerprints.fingerprints(pa.array(
        [words(1, 50), words(2, 50), words(1, 50) + "\n" + words(2, 50), words(2, 50) + "\n" + words(1, 50), words(1, 45) + " x", words(3, 50, 10**6)]
    ))
    assert ab == ba and a != b
    assert fingerprints.combined(pa.array([a.as_py()]), pa.array([b.as_py()]))[0] == ab
    assert fingerprints.combined(pa.array([ab.as_py()]), pa.array([b.as_py()]), sign=-1)[0] == a
    pair = lambda x, y: fingerprints.likenesses(pa.array([x.as_py()]), pa.array([y.as_py()]))[0].as_py()
    assert pair(ab, ba) == 1 and pair(a, near) > 0.7 and pair(a, other) < 0.4
    assert len(set(fingerprints.fingerprints(pa.array([None, ""])).to_pylist())) == 1


def test_main_text():
    page = (
        "<html><head><title>t</title><script>var p='</p>'</script></head><body><nav><a>menu</a></nav><div class='ad'>buy</div>"
        "<article><h1>Head</h1><p><b>First &amp; long   text of the page, which goes on.<br><p>short</article>"
        "<div class='comments'><p>me too</div><footer>&copy; x</footer>"
    )
    assert html_text.main_text(page) == "Head\n\nFirst & long text of the page, which goes on.\n\nshort"
    assert [html_text.main_text(t) for t in ("", "<nav>only</nav>", "plain")] == ["", "", "plain"]


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>{}</article><div class=sidebar><p>{}</div></div>",
    "<article class='post comments-open'>{}</article><section class=comments><article>{}</article></section>",
    "<div id=search-page><div>{}</div><div class=related><p>{}</div></div>",
    "<div>{}</div><div class=comments><p>{}</div>",
])
def test_names_around_the_content_are_no_noise(page):
    text = [words(i, 40) for i in range(3)]
    noise = "<p>".join(words(i, 30) for i in range(5, 9))
    assert html_text.main_text(page.format("<p>" + "<p>".join(text), noise)) == "\n\n".join(text)


@pytest.mark.parametrize("page", [
    "<div id=content><h1>{}</h1><div><p>{}</div><div><p>{}<p>{}</div></div>",
    "<div id=content><h1>{}</h1><div><p>{}<p>{}<p>{}</div></div>",
    "<div><h1>{}</h1><p>{}<blockquote><p>{}<p>{}</blockquote></div>",
])
def test_all_of_an_article_without_its_own_element(page):
    text = ["Head", words(1, 60), words(2, 70), words(3, 70)]
    menu = "<div><a>One</a><a>Two</a></div>" * 5
    assert html_text.main_text(f"<body><nav>{menu}</nav>{page.format(*text)}<footer>{menu}</footer>") == "\n\n".join(text)


@pytest.mark.parametrize("start", ["</head><body>", "<body>", "<p>", ""])
def test_head_may_be_left_open(start):
    head = "<html><head><meta content='a > b'><title>A <b> tag</title><script>w('<div>')</script><link href=x>\n"
    page = f"{head}{start}The text of the page<p>and more"
    assert html_text.main_text(page) == "The text of the page\n\nand more"
    assert warc.plain_text(page) == "The text of the page\nand more"


@pytest.mark.parametrize("named", [
    "<h2 id='related-work'>{}</h2><p>{}", "<section id='social-impact'><h2>{}</h2><p>{}</section>", "<section id='search'><p>{}<p>{}</section>",
    "<div class='notice'><p>{}<p>{}</div>", "<h2 class='menu-title' id='login'>{}</h2><p>{}",
])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>"])
def test_parts_of_an_article_with_telling_names_stay(around, named):
    start, title, text = words(1, 60), "A part", words(2, 40)
    noise = (
        "<div class=share><a>Post</a> <a>Send</a></div><ul class=related><li><a>Next text</a><li><a>Last text</a></ul>"
        f"<div class=ad>Buy this</div><section id=comments><h2>Comments</h2><p>{words(3, 30)}</section>"
    )
    page = around.format(f"<p>{start}{named.format(title, text)}{noise}")
    assert html_text.main_text(f"<body><nav><a>Home</a></nav>{page}") == f"{start}\n\n{title}\n\n{text}"


@pytest.mark.parametrize("page", ["<div>" * 30_000 + "text", "<div>a" * 30_000, "<b>" * 30_000 + "<p>a</i>" * 30_000])
def test_deeply_nested_pages_take_little_time(page):
    start = time.process_time()
    assert html_text.main_text(page)
    assert time.process_time() - start < 3


def test_null_and_clashing_page_columns(spark):
    rows = [(1, None, None, "a"), (1, "u", "", "b"), (None, "u", "<p>text", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_text.extract_main_text(pages).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, None, "", 0), (1, "u", "", 0), (None, "u", "text", 4)], key=str)
    assert html_text.extract_main_text(pages.limit(0)).isEmpty()


def test_derived_records_refer_to_the_response():
    body = "<html><title>T</title><p>Café <a href='/x'>link</a></p>".encode("latin-1")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Payload-Digest: {warc.digest(body)}\r\nContent-Length: {len(http)}\r\n\r\n"
    about, text = (dict(zip(warc._FIELDS, r)) for r in warc.derived_records(head.encode() + http + b"\r\n\r\n"))
    assert about["refers_to"] == text["refers_to"] == "<urn:a>" and about["record_id"] != text["record_id"]
    assert text["record"].endswith("T\nCafé link\r\n\r\n".encode()) or text["record"].endswith("Café link\r\n\r\n".encode())
    assert text["source_digest_ok"] and b'"links": ["/x"]' in about["record"]
    assert [warc.derived_records(r) for r in (None, b"", b"\x1f\x8bbad", b"WARC/1.0\r\n\r\n")] == [[]] * 4


def capture(body, *fields):
    """A made-up response record."""
    http = "\r\n".join(("HTTP/1.1 200 OK", *fields)).encode() + b"\r\n\r\n" + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: {len(http)}\r\n\r\n"
    return head.encode() + http + b"\r\n\r\n"


@pytest.mark.parametrize("fields,body,text", [
    (["Content-Type: text/html", "Content-Encoding: gzip"], gzip.compress(b"<p>Hello<p>you"), "Hello\nyou"),
    (["content-type: text/html", "transfer-encoding: chunked"], b"5\r\n<p>He\r\n7;x=y\r\nllo you\r\n0\r\n\r\n", "Hello you"),
    (["Content-Type: text/plain"], b"a < b\nc", "a < b\nc"),
    ([], b"<p>no type", "no type"),
    (["Content-Type: text/html", "Content-Encoding: gzip"], b"", ""),
    (["Content-Type: text/html", "Content-Encoding: gzip"], gzip.compress(b"<p>cut")[:-9], None),
    (["Content-Type: image/png"], b"\x89PNG\r\n", None),
])
def test_bodies_are_decoded_before_conversion(fields, body, text):
    records = [dict(zip(warc._FIELDS, r)) for r in warc.derived_records(capture(body, *fields))]
    assert [r["warc_type"] for r in records] == ["metadata"] + ["conversion"] * (text is not None)
    if text is not None:
        assert records[1]["record"].partition(b"\r\n\r\n")[2] == text.encode() + b"\r\n\r\n"


@pytest.mark.parametrize("page", ["<!--", "<a ", "<a>", "<title>", "<a", "</p", "<a href=x ", "<style>"])
def test_unclosed_markup_takes_little_time(page):
    start = time.process_time()
    assert len(warc.derived_records(capture((page * 60_000).encode(), "Content-Type: text/html"))) == 2
    assert secrets.find_secrets("eyJ" * 60_000) == []
    assert time.process_time() - start < 3


def test_records_of_odd_rows(spark):
    rows = [(None, "a"), (b"", "b"), (capture(b"<p>x"), "c"), (capture(b"<p>x"), "c")]
    responses = spark.createDataFrame(rows, "record binary, record_id string")
    assert warc.derive_records(responses).groupBy("warc_type").count().orderBy("warc_type").collect() == [("conversion", 2), ("metadata", 2)]
    assert warc.derive_records(responses.limit(0)).isEmpty()


def test_language_model_prefers_known_order(spark):
    rows = [(i, "the cat sat on the mat and the dog lay by the door") for i in range(40)] + [(50, None), (51, "unseen words only")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(docs, docs.where("doc_id < 40")).collect()}
    assert (found[50].n_tokens, found[50].n_known, found[51].n_known, found[0].train_tokens) == (1, 1, 1, 40 * 14)
    assert found[0].score > found[0].base_score and found[51].score < 0


@pytest.fixture(scope="module")
def repeated_docs(spark):
    """Repeated rows, null ids, nulls in every column, and columns named like those of results."""
    long = words(4, 60)
    rows = [(1, long), (1, long), (2, words(5, 60)), (None, words(6, 60)), (None, words(7, 60)), (None, long), (None, None), (3, None)]
    schema = "doc_id long, text string, source string, removed string, key string, row string, score string, features string, kept string"
    return spark.createDataFrame([(i, t, None, "a", "b", "c", None, "d", "e") for i, t in rows], schema)


def test_filters_keep_repeated_rows_null_ids_and_columns(spark, repeated_docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    everything = sorted(map(repr, repeated_docs.collect()))
    clean = toxicity.drop_toxic(repeated_docs, labels)
    assert clean.columns == repeated_docs.columns and sorted(map(repr, clean.collect())) == everything
    good = quality.filter_documents(repeated_docs)
    assert good.columns == repeated_docs.columns
    assert sorted(map(repr, good.collect())) == sorted(map(repr, repeated_docs.where("text is not null").collect()))
    left = near_duplicates.drop_near_duplicates(repeated_docs)
    assert left.columns == repeated_docs.columns
    texts_left = [r.text for r in left.collect()]
    assert len(texts_left) == 6 and len(set(texts_left)) == 5  # both documents without a text stay


def test_repeated_rows_get_equal_results(spark, repeated_docs):
    line = "This line stands in all of the documents here"
    rows = [(i // 2, f"{line}\n{words(i // 2, 30 + 12 * (i // 2), 10**6)}", "h") for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = quality.filter_documents(docs, quality.Limits(max_documents=5)).collect()
    assert len(cleaned) == 24 and not any(line in r.text for r in cleaned)
    scored = language_model.score_texts(repeated_docs, repeated_docs).where("doc_id = 1").collect()
    assert len(scored) == 2 and scored[0] == scored[1] and scored[0].n_known == 61
