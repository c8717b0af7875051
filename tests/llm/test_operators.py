"""The corpus operators against brute force, exact round trips and hand-made rows (all texts are made up)."""

import functools
import hashlib
import os
import pickle
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depotflow.llm import decontaminate, embeddings, extraction, jobs, lines, ordering, packing, pii, quality, simhash, warc
from depotflow.llm.tokens import TextEncoder, encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [a + b for a in "ba ce di fo gu ha je ki lo mu".split() for b in "rn st lk mp nd xt".split()]
SCHEMA = "doc_id long, text string, row string, h long, key string"  # the last names also occur inside the operators


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and long texts, repeated rows, copies and clashing column names."""
    first = prose(60, 1)
    texts = [first, first, first.replace("barn", "zorn", 1), None, "", " \n\t ", prose(40_000, 2), "x" * 50_000, "short", prose(50, 3)]
    rows = [(i, t, "r", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, first, None, None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_pairs_equal_brute_force():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [base ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(6)]
    prints = np.unique(np.concatenate([base, *flips]))
    group = rng.integers(0, 3, len(prints))
    for radius in (1, 2, 3):
        got = {tuple(sorted(p)) for i, j in simhash.close_pairs(prints, group, radius) for p in zip(i.tolist(), j.tolist())}
        want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
                if group[i] == group[j] and (int(prints[i]) ^ int(prints[j])).bit_count() <= radius}
        assert got == want and want


def test_simhash_groups(docs, nothing):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    roots = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    assert roots[1] == 0 and roots[4] == roots[5] == 3 and roots[9] == 9
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.group_fp for r in rows})
    assert simhash.near_duplicates(nothing).count() == 0


def test_simhash_parts_of_a_large_group_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_ROWS", 16)
    prints = spark.createDataFrame([((1 << i) - 1,) for i in range(63)], "fp long")  # a chain of single flips
    links = simhash.fingerprint_links(prints, 1)
    assert simhash.connected_components(links).select("root").distinct().count() == 1


def test_decontamination_finds_replaced_words(spark, docs, nothing):
    item = prose(30, 7).split()
    changed = [*item]
    changed[5], changed[14], changed[23] = "other", "words", "here"
    text = "Before, " + " ".join(changed).upper() + "! after"
    found = spark.createDataFrame([(1, text), (2, prose(200, 8)), (3, None), (4, " ".join(item[:11])), (1, text)], "doc_id long, text string")
    bench = spark.createDataFrame([(70, " ".join(item)), (71, None), (72, "too short"), (70, " ".join(item))], "item_id long, text string")
    rows = decontaminate.contaminated_passages(found, bench).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.end_word, r.n_equal) for r in rows] == [(1, 70, 1, 31, 27)]
    assert sorted(r.doc_id for r in decontaminate.without_contamination(found, bench).collect()) == [2, 3, 4]
    assert decontaminate.contaminated_passages(nothing, bench).count() == 0
    assert decontaminate.without_contamination(docs, bench.limit(0)).count() == docs.count()


def test_any_two_replaced_words_leave_a_seed():
    size = decontaminate.MIN_WORDS
    for a in range(size):
        for b in range(a):
            assert any(not {a - s, b - s} & set(mask) for mask in decontaminate.MASKS for s in range(size - max(mask)))
            words = np.arange(size, dtype=np.uint64) * np.uint64(977) + np.uint64(5)
            changed = np.where(np.isin(np.arange(size), (a, b)), np.uint64(3), words)
            assert {*zip(*map(np.ndarray.tolist, decontaminate.seeds(words)))} & {*zip(*map(np.ndarray.tolist, decontaminate.seeds(changed)))}


def test_tokens_equal_the_library():
    texts = ["", "\n", " a", "a ", "a  b", "a\n\nb", "x\t y", "don't 's it's", "é ñ 日本 語", "12 3,4 !! ??", "<|endoftext|> x", prose(500, 4)]
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    assert encoder(TOKENIZER).fast is not None
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder(TOKENIZER).encode(texts)] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_gives_written_special_tokens_their_id(spark):
    texts = ["<|endoftext|>", "a  <|endoftext|> b<|endoftext|><|endoftext|>\n", "<|endoftext|", prose(300, 5)]
    library = Tokenizer.from_file(TOKENIZER)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    slow = TextEncoder(TOKENIZER)
    slow.fast = None
    for encodes in (encoder(TOKENIZER), slow):
        assert [np.frombuffer(i, "<u4").tolist() for i in encodes.encode(texts, special=True)] == want
    rows = packing.pack_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), TOKENIZER).collect()
    assert {r.doc_id: r.ids_crc32 for r in rows} == {i: zlib.crc32(np.array([*ids, 0], "<u4").tobytes()) for i, ids in enumerate(want)}


def test_packing_keeps_every_token_and_fills_sequences(docs, nothing):
    rows = packing.pack_documents(docs, TOKENIZER).toPandas()
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert part["offset"].tolist() == [0, *part["length"].cumsum().tolist()[:-1]] and part["length"].sum() <= 2048
    long_one = rows[rows["doc_id"] == 6].sort_values("piece")
    ids = np.frombuffer(encoder(TOKENIZER).encode([docs.filter("doc_id = 6").first().text])[0] + b"\0\0\0\0", "<u4")
    assert long_one["length"].sum() == len(ids) and set(long_one["length"][1:]) == {2048}
    assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(long_one["start"], long_one["length"])] == long_one["ids_crc32"].tolist()
    assert packing.pack_documents(nothing, TOKENIZER).count() == 0


def test_best_fit_takes_the_tightest_bin():
    where, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10)
    assert where.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_training_order_round_trip(spark, docs, nothing, scratch):
    for n in (1, 2, 5, 1000, 4097):
        assert sorted(ordering.slots(np.arange(n), n, 7).tolist()) == list(range(n))
    placed = ordering.write_in_order(docs, TOKENIZER, f"{scratch}/a", 3, length=64, shard_sequences=100)
    read = {r.slot: r.ids for r in ordering.read_in_order(spark, f"{scratch}/a", 0, 64, 100).collect()}
    assert sorted(read) == sorted(r.slot for r in placed.collect()) == list(range(len(read)))
    staged = spark.read.parquet(f"{scratch}/a/sequences").collect()
    assert sorted(bytes(r.ids) for r in staged) == sorted(np.array(ids, "<u2").tobytes() for ids in read.values())
    assert ordering.read_in_order(spark, f"{scratch}/a", 150, 64, 100).count() == len(read) - 150
    assert ordering.write_in_order(nothing, TOKENIZER, f"{scratch}/b", 3).count() == 0


def test_quality_on_held_out_documents(spark, nothing):
    good = [(i, prose(80, i), 1) for i in range(300)]
    bad = [(i, " ".join(w + "%%%" for w in prose(80, i).split()), 0) for i in range(300, 400)]
    rows = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    scores = quality.quality_scores(rows.select("doc_id", "text"), rows.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    score = {r.doc_id: r.score for r in scores.collect()}
    assert len(score) == 402 and all(0 <= s <= 1 for s in score.values())
    right = [(score[i] >= 0.3) == bool(y) for i, _, y in [*good, *bad] if i % 2]
    assert np.mean(right) > 0.97
    assert quality.quality_scores(nothing, rows.select("doc_id", "quality")).count() == 0


def test_quality_learns_from_every_label(spark):
    # made-up texts: one poor document among 100,000
    poor = 77
    while spark.range(1).select(F.pmod(F.xxhash64(F.lit(poor).cast("long")), F.lit(1_000_000)) < 500_000).first()[0] or (
            spark.range(1).select(F.pmod(F.xxhash64(F.lit(poor).cast("long")), F.lit(5)) == 0).first()[0]):
        poor += 1
    rows = spark.range(100_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") == poor, "buy cheap buy cheap").otherwise("a plain line of text").alias("text"),
        (F.col("id") != poor).cast("int").alias("quality"))
    scores = quality.quality_scores(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    found = scores.groupBy((F.col("doc_id") == poor).alias("poor")).agg(F.max("score").alias("high"), F.min("score").alias("low"))
    score = {r.poor: r for r in found.collect()}
    assert score[True].high < score[False].low - 0.1


def test_quality_shuffles_few_tables_however_many_partitions(spark, monkeypatch):
    summed, parts, counts = quality.summed, [], []

    def watched(rows, table_of):
        parts.append(rows.rdd.getNumPartitions())
        counts.append(rows.count())
        return summed(rows, table_of)

    monkeypatch.setattr(quality, "summed", watched)
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    rows = spark.createDataFrame([(i, prose(20, i) + " %%%" * (i % 2), i % 2) for i in range(200)], "doc_id long, text string, quality int")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert quality.quality_scores(rows.select("doc_id", "text"), rows.select("doc_id", "quality")).count() == 200
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert max(parts) <= spark.sparkContext.defaultParallelism and counts[0] == 200 == counts[1] + counts[-1]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_line_edits_equal_brute_force():
    rng = random.Random(1)
    left = ["".join(rng.choices("abc", k=rng.randrange(6, 40))) for _ in range(600)]
    right = []
    for line in left:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(line))
            line = rng.choice([line[:at] + line[at + 1:] or "a", line[:at] + "b" + line[at:], line[:at] + "c" + line[at + 1:]])
        right.append(line)
    for edits in (1, 2, 3):
        want = [_distance(a, b) <= edits for a, b in zip(left, right)]
        assert lines.within_edits(left, right, edits).tolist() == want
        for a, b in ((a, b) for a, b, near in zip(left, right, want) if near):
            assert {*np.frombuffer(lines.segment_keys(a, edits), "<u8")} & {*np.frombuffer(lines.segment_keys(b, edits), "<u8")}
            assert (lines.pair_signature(a) ^ lines.pair_signature(b)).bit_count() <= 4 * edits


def test_repeated_lines_stay_once(spark, docs, nothing):
    shared, near = prose(12, 20), prose(12, 20)[:-1] + "s!"
    rows = spark.createDataFrame([(1, f"{shared}\nown one\n\nend"), (2, f"own two\n{near}"), (3, f"{shared}\nend"), (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.without_repeated_lines(rows).collect()}
    assert got == {1: (f"{shared}\nown one\n\nend", 0), 2: ("own two", 1), 3: ("", 2), 4: (None, 0)}
    assert lines.without_repeated_lines(docs).count() == docs.count()
    assert lines.without_repeated_lines(nothing).count() == 0


def test_archives_round_trip(spark, scratch):
    page = "<p>" + "é" * 3000 + "</p>"
    rows = [(1, "http://a/x y", page), (2, None, page), (3, "http://a/", "WARC/1.1\r\n\r\n"), (4, "http://b", None), (4, "http://b", None),
            (None, "http://c", page), (5, "http://d", "z" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/w", "2024-01-31T00:00:00Z", segment_bytes=1000)
    read = warc.read_archives(spark, f"{scratch}/w").collect()
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert sorted((r.page_id or 0, r.payload_digest) for r in read) == sorted((i or 0, digest(h)) for i, _, h in rows)
    assert [(r.page_id, r.refers_to) for r in read if r.record_type == "revisit"] == [(1, 2)]
    assert all(digest(bytes(r.payload).decode()) == r.payload_digest for r in read if r.payload is not None)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "INTERVAL", 50)
    monkeypatch.setattr(embeddings, "TILE", 3)
    monkeypatch.setattr(embeddings, "LEAF", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    x = np.repeat(centres, 8, axis=0) + rng.normal(scale=0.15, size=(320, 8))
    x[5] = x[4]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    frame = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.where(near, root, len(x)).min(axis=1)
    assert [got[i] for i in range(len(x))] == [(int(near[i].sum()) - 1, int(root[i])) for i in range(len(x))]
    assert all(got[i] == (0, i) for i, _ in odd)
    assert embeddings.near_duplicates(frame.limit(0)).count() == 0


def test_vectors_of_every_length_link(spark):
    rows = [(i, [1.0, i / 100, 0.0][:n]) for i, n in enumerate([3, 3, 3, 2, 2, 1, 1, 1])] + [(8, [-1.0]), (9, [0.0, 1.0]), (10, None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (2, 5), 6: (2, 5), 7: (2, 5), 8: (0, 8), 9: (0, 9), 10: (0, 10)}


def test_personal_data_maps_back_to_the_source(docs, nothing):
    text = "é write x.y@mail.example.org, jo (at) host [dot] com or ｊｏｅ＠ａ．ｄｅ; ip 10.0.0.255 not 10.0.0.256; +1 (578) 555-6437; 4111 1111 1111 1111."
    plain = pii.plain_spans(text)
    assert [(k, text[a:b]) for k, a, b in plain] == [("email", "x.y@mail.example.org"), ("ip", "10.0.0.255"), ("phone", "+1 (578) 555-6437"),
                                                    ("card", "4111 1111 1111 1111")]
    assert [text[a:b] for _, a, b in pii.disguised_spans(text, plain)] == ["jo (at) host [dot] com", "ｊｏｅ＠ａ．ｄｅ"]
    card = "pay four one one one one one one one one one one one one one one one now"
    assert [card[a:b] for _, a, b in pii.disguised_spans(card, [])] == [card[4:-4]]
    assert pii.disguised_spans("look at example.com, the dot is red", []) == []
    assert pii.find_personal_data(docs).count() == docs.count() and pii.find_personal_data(nothing).count() == 0


def test_disguised_ends_are_added_to_plain_beginnings():
    for kind, plain, whole in (("email", "jane@mail.example", "jane@mail.example dot com"), ("email", "jo@mail.c", "jo@mail.cоm"),
                               ("phone", "+1 578 555 64", "+1 578 555 64 three seven")):  # made-up addresses and numbers
        text = f"write {whole}, now"
        known = pii.plain_spans(text)
        assert [(k, text[a:b]) for k, a, b in known] == [(kind, plain)]
        assert [(k, text[a:b]) for k, a, b in pii.disguised_spans(text, known)] == [(kind, whole)]
    text = "jane@mail.example and zero\u200bwidth"
    assert pii.disguised_spans(text, pii.plain_spans(text)) == []


def test_personal_data_counts_and_digest(spark, scratch):
    text = "a@b.example 10.0.0.1 and 10.0.0.2, +1 (578) 555-6437; jo (at) host [dot] com; 1.2.3." + "0" * 5000  # made-up addresses
    rows = [(1, text), (2, None), (3, "nothing")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/pii/documents.parquet")
    got = {r.doc_id: r for r in jobs.personal_data(spark, f"{scratch}/pii").collect()}
    digest = lambda spans: hashlib.sha256(spans.encode()).hexdigest()
    base = [("email", "a@b.example"), ("ip", "10.0.0.1"), ("ip", "10.0.0.2"), ("phone", "+1 (578) 555-6437"), ("ip", "1.2.3." + "0" * 5000)]
    listed = [f"{kind}:{text.index(found)}:{text.index(found) + len(found)}" for kind, found in base]
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone, got[1].n_disguised) == (1, 3, 0, 1, 1)
    assert got[1].base_sha256 == digest(",".join(listed))
    assert {*got[1].spans.split(",")} > {*listed} and len(got[1].spans.split(",")) == 6
    assert all((got[i].n_email, got[i].base_sha256, got[i].spans) == (0, digest(""), "") for i in (2, 3))


def test_page_headers_go_and_article_titles_stay():
    def text(page):
        return extraction.main_text(page, extraction.decisions(extraction.page_wrapper(page)))
    assert text("<body><header>Site</header><p>One two three</p><div class=site-header>Site</div><p>Four</p></body>") == "One two three\n\nFour"
    assert text("<header>Site</header><article><header><h1>Title</h1></header><p>One</p></article>") == "Title\n\nOne"


def host_texts(pages):
    """The texts of pages that share a host."""
    rules = extraction.decisions(functools.reduce(extraction.merge, map(extraction.page_wrapper, pages)))
    return [extraction.main_text(page, rules) for page in pages]


def test_each_page_keeps_its_own_layout():
    layouts = ["<article><p>{}</article>", "<main><p>{}</main>", "<div class=text><p>{}</div>", "<div class=story><div class=body><p>{}</div></div>"]
    for used in (layouts, layouts[1:], layouts[2:]):
        texts = [prose(20 + i, i) for i in range(30)]
        pages = [f"<body><div class=top>Site</div>{used[i % 7 % len(used)].format(t)}<div class=end>Made up</div></body>" for i, t in enumerate(texts)]
        assert host_texts(pages) == texts


def test_names_of_asides_count_whole_and_never_around_the_article():
    for page in ("<body class='page no-sidebar'><article><p>One</p></article>", "<body class=sidebar><p>One</p></body>",
                 "<div class='layout with-sidebar'><div class=sidebar>Menu</div><main><p>One</p></main></div>",
                 "<div class='layout sidebar'><nav>Menu</nav><article class=share><p class=share-price>One</p></article></div>",
                 "<body><form id=page><div class=main-nav>Menu</div><div class=text><p>One</p></div></form></body>",
                 "<article><p>One</p><div class=share-buttons>Send</div><section id=comments-7><article>Nice</article></section></article>",
                 "<div class=text><p>One</p></div><div class=comments><article>Nice and long</article><article>Nice</article></div>",
                 "<main><p>One</p></main><aside><article>Another one</article></aside>"):
        assert host_texts([page]) == ["One"], page


def test_the_wrapper_rejects_an_article_element_that_is_template():
    # made-up pages: each host repeats the same teaser in an article element
    teaser = f"<article class=teaser><p>{prose(15, 1)}</p></article>"
    for layout in ("<div class=text><p>{}</p></div>", "<main><p>{}</p></main>", "<article class=story><p>{}</p></article>"):
        texts = [prose(60, i) for i in range(10, 30)]
        assert host_texts([f"<body>{teaser}{layout.format(t)}</body>" for t in texts]) == texts
    copies = [f"<body>{teaser}</body>"] * 20
    assert host_texts(copies) == [prose(15, 1)] * 20


def test_wrappers_of_varied_pages_stay_small():
    def page(i):
        rng = random.Random(i)
        names = ("p", "ul", "table", "h2", "pre", "section", *(f"p class={a}{b}" for a in "abcdefghijkl" for b in "mnopqrstuvwx"))
        parts = [(name, prose(8, rng.random())) for name in rng.choices(names, k=rng.randrange(5, 120))]
        body = "".join(f"<{name}>{text}</{name.split()[0]}>" for name, text in parts)
        return f"<body><div class=top>Site</div><div class=story>{body}</div><div class=end>Made up</div></body>", "\n\n".join(t for _, t in parts)

    pages = [page(i) for i in range(400)]
    sizes = []
    for n in (100, 400):
        wrapper = functools.reduce(extraction.merge, (extraction.page_wrapper(p) for p, _ in pages[:n]))
        sizes.append(len(pickle.dumps(wrapper)))
    assert sizes[1] < 1.5 * sizes[0] and len(wrapper.expression()) < 20_000
    rules = extraction.decisions(wrapper)
    assert [extraction.main_text(p, rules) for p, _ in pages] == [text for _, text in pages]


def test_texts_that_articles_share_stay():
    for tag in ("article", "main", "div class=text"):
        pages = [f"<body><div class=top>Site</div><{tag}><h2>Summary</h2><p>{prose(20, i)}</p></{tag.split()[0]}>" for i in range(20)]
        copy = f"<body><div class=top>Site</div><{tag}><h2>Summary</h2><blockquote>{prose(30, 99)}</blockquote></{tag.split()[0]}>"
        assert host_texts([*pages, *[copy] * 9]) == [*(f"Summary\n\n{prose(20, i)}" for i in range(20)), *[f"Summary\n\n{prose(30, 99)}"] * 9]


def test_wrapper_has_slots_options_and_repeats(spark):
    def page(i, items, advert):
        menu = "".join(f"<li><a href=/{k}>Menu {k}</a>" for k in range(items))
        return (f"<html><body><div id=menu><ul>{menu}</ul></div>{'<div class=ad>Buy</div>' * advert}<div class=x><h2>Title {i}</h2>"
                f"<p>Fish &amp; chips {i}<br>number  {i}.<p>More {i}</div><div class='comment list'><p>Nice {i}</p></div></body>")
    pages = spark.createDataFrame([(i, "http://h.example/a", page(i, 2 + i % 3, i % 2)) for i in range(12)] + [(50, None, None), (51, "http://e", "")],
                                  "page_id long, url string, html string")
    text = {r.page_id: r.text for r in extraction.extract_articles(pages.repartition(40)).collect()}  # more partitions than pages
    assert text[3] == "Title 3\n\nFish & chips 3 number 3.\n\nMore 3" and text[50] == text[51] == "" and len(text) == 14
    rules = extraction.infer_wrappers(pages.filter("page_id < 12").select(F.lit("h").alias("host"), "html")).first()
    assert re.search(r"\(<li><a>#</a></li>\)\+", rules.expression) and re.search(r"\(<div\.ad>text</div>\)\?", rules.expression)
    assert extraction.extract_articles(pages.limit(0)).count() == 0
