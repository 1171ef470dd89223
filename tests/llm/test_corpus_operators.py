"""Corpus operators against brute-force versions, library results and round trips.

Texts and vectors are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import gzip
import hashlib
import random
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from policybook.llm import (
    archives, decontamination, graph, languages, mixing, near_duplicates, page_text, queries, repeated_bytes,
    token_counts, token_files, vector_links,
)
from policybook.llm.batches import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = [a + b for a in "ba ke li mo nu ra se ti".split() for b in "n r st lo ma vi".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text: str, every: int) -> str:
    return " ".join("other" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def rows():
    """Odd rows: nulls, empty, repeated, long, shared passages, near copies and an extra column."""
    base, passage = prose(1, 200), prose(2, 40)
    texts = [base, base, changed(base, 90), changed(base, 9), None, "", " ", "a  b \n c", passage, f"{prose(3, 30)} {passage} {prose(4, 30)}",
             prose(5, 20_000), "ééé ▁ <|endoftext|> </s> 中文", "1234 !!", prose(6, 3)]
    out = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None)[i % 3], 0, "x") for i, t in enumerate(texts)]
    return [*out, out[0], (None, base, "en", "a", 0, "x"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def counted(found):
    return collections.Counter(map(tuple, found))


def test_token_counts_equal_the_tokenizer(docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_path("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    expected = counted((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows)
    assert counted(token_counts.count_tokens(docs, path).collect()) == expected
    lengths, chars = token_counts.PieceLengths(path, {}), random.Random(1)
    for _ in range(5000):
        text = "".join(chars.choice("ab  ▁\n\té<s>中1.") for _ in range(chars.randrange(12)))
        assert lengths.count(text) == len(model.encode(text)), repr(text)


def test_token_files_round_trip(spark, docs, rows, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", path, end_id=0)
    found = queries.token_file_digest(token_files.read_token_files(spark, f"{scratch_dir}/tokens")).orderBy("start").collect()
    start, expected = 0, []
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        expected.append((row[0], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert list(map(tuple, found)) == expected
    dictionary = bytes(spark.read.parquet(f"{scratch_dir}/tokens/dictionary").first()[0])
    shards = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch_dir}/tokens/shards/part-*").collect()]
    shard = next(s for s in shards if 8 in token_files.shard_index(s)[3]["doc_id"])
    assert token_files.read_document(shard, dictionary, 8).tolist() == [*tokenizer.encode(rows[8][1], add_special_tokens=False).ids, 0]
    encoder, chars = token_files.WordEncoder(path), random.Random(1)
    for _ in range(300):
        texts = ["".join(chars.choice(["a", "b", " ", " ", "\n", "\xa0", "é", "1", "'s", "<|endoftext|>"]) for _ in range(chars.randrange(12))) for _ in range(9)]
        assert encoder.encode(texts) == encoder.whole(texts)


def test_page_text_keeps_the_article_only(spark):
    page = ('<html><head><title>x</title></head><body><div id="header">Site</div><nav><a href=a>Home</a></nav>'
            '<div class="content"><h2>Title</h2><p>First &amp; long  paragraph,\nwith <a href=b>a link</a> in it.'
            '<p>Second paragraph, also of some length.<ul><li>one<li>two</ul><script>var a="<p>no</p>"</script></div>'
            '<aside>more</aside><div class="comments"><p>A reader says many words here, at length.</p></div>'
            '<form>name</form><footer>bye</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "a < b"), (4, "u", "a < b")],
                                  "page_id long, url string, html string")
    text = "Title\nFirst & long paragraph, with a link in it.\nSecond paragraph, also of some length.\none\ntwo"
    assert counted(page_text.extract_text(pages).collect()) == counted(
        [(1, "u", text, len(text)), (2, None, "", 0), (3, "u", "", 0), (4, "u", "a < b", 5), (4, "u", "a < b", 5)])


@pytest.mark.parametrize("wrapper", [
    'div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div class="no-sidebar"', 'div class="site header-fixed"',
    'div class="sidebar right"', 'div id="header"', 'form id="page"'])
@pytest.mark.parametrize("inner", ["main", "article", "div"])
def test_wrappers_named_after_other_parts_keep_the_article(wrapper, inner):
    article = ('<div class="post-header"><h1>Headline</h1></div><p>First paragraph of the article, of some length.</p>'
               '<p>Second paragraph of the article, also of some length.</p>')
    page = (f'<body><div class="site-header">Site</div><{wrapper}><{inner}>{article}</{inner}><div class="sidebar-primary">More to read</div>'
            f'</{wrapper.split()[0]}><div id="comments"><article>A reader says this.</article>{"<p>Another reader says more.</p>" * 9}</div></body>')
    assert page_text.main_text(page) == ("Headline\nFirst paragraph of the article, of some length.\n"
                                         "Second paragraph of the article, also of some length.")


#: Made-up pages; the text is HEADLINE and the paragraphs of STORY each time.
STORY = "".join(f"<p>Paragraph {i} tells a long and quiet story about the river, the bridge and the town.</p>" for i in range(5))
LINKS = "<ul>" + "".join(f"<li><a href='/{i}'>Another page {i}</a></li>" for i in range(8)) + "</ul>"


@pytest.mark.parametrize("page", [
    f"<div><h1>Headline</h1><div>{STORY}</div></div>{LINKS}",
    f"<div><div><h1>Headline</h1></div><div>{STORY}</div>{LINKS}<div>(c) The firm</div></div>",
    f"<article><h1>Headline</h1>{STORY}<div class='adsbygoogle'>Buy</div><div class='wp-block-ad'>Buy</div></article>",
    f"<article><h1>Headline</h1>{STORY}<div class='reader-comments'><p>First!</p></div><div id='user-comments'>No</div></article>",
    f"<main><div><h1>Headline</h1>{STORY}</div><div>{LINKS}</div></main>",
    f"<article><div class='entry comments-open'><h1>Headline</h1>{STORY}</div></article>",
], ids=["headline beside", "headline apart", "adverts", "comments", "link column", "name of the wrapper"])
def test_headline_and_text_without_the_rest(page):
    lines = page_text.main_text(f"<body>{page}</body>").split("\n")
    assert lines[0] == "Headline" and len(lines) == 6 and lines[5].startswith("Paragraph 4")


@pytest.mark.parametrize("page", ["<a " * 300_000, "<!" * 500_000, "<a \"x" * 200_000 + ">", "<span>" * 80_000 + "</b>" * 80_000],
                         ids=["open tags", "declarations", "quotes", "stray end tags"])
def test_long_broken_markup_takes_seconds(page):
    began = time.process_time()
    page_text.main_text(page)
    assert time.process_time() - began < 20


def test_languages_on_held_out_documents(spark, sf001, docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001).join(table.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 200 and sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    filters = languages.fit_languages(table.select("doc_id", "text", "lang"))
    odd = languages.identify_languages(docs, filters, keep=("doc_id", "text")).collect()
    assert len(odd) == docs.count()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r.score <= 1 for r in odd)
    none = languages.identify_languages(docs, languages.fit_languages(docs.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_mixing_reaches_its_targets(spark, sf001, docs):
    planned = queries.document_mixture(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source"), "doc_id")
    by_source = planned.groupBy("source").agg(F.first("target").alias("target"), F.sum("taken").alias("taken"),
                                              F.first("source_size").alias("size"), F.sum("size").alias("sum")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target and r.size == r.sum for r in by_source)
    assert planned.where("taken > 3 * size").isEmpty()
    assert counted(queries.document_mixture(spark, sf001).collect()) == counted(queries.document_mixture(spark, sf001).collect())
    assert mixing.fill_targets(np.array([1.0, 9.0]), np.array([9.0, 1.0])).tolist() == [3.0, 7.0]
    quotas = np.array([70, 0, 33])
    assert (mixing.split_quotas(quotas, 7, np.random.default_rng(1)).sum(axis=0) == quotas).all()
    assert mixing.plan_mixture(docs).count() == docs.count() and mixing.mix(docs).columns == docs.columns


def test_repeated_bytes_equal_brute_force(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "RUN_BYTES", 20_000)
    late = 1 << 62
    texts = [(late if r[0] is None else r[0], r[0], (r[1] or "").encode()) for r in rows]
    first: dict[bytes, int] = {}
    for rank, _, text in texts:
        for at in range(len(text) - 49):
            first[text[at:at + 50]] = min(rank, first.get(text[at:at + 50], late))
    expected = []
    for rank, doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < rank:
                gone[at:at + 50] = True
        expected.append((doc_id, len(text), np.frombuffer(text, np.uint8)[~gone].tobytes()))
    found = repeated_bytes.remove_repeats(docs).select("doc_id", "n_bytes", "kept").collect()
    assert counted((r[0], r[1], bytes(r[2])) for r in found) == counted(expected)


def test_loser_tree_merges_and_keeps_prefixes():
    chars = random.Random(2)
    for _ in range(200):
        runs = []
        for _ in range(chars.randrange(1, 7)):
            run = sorted(bytes(chars.choices(b"ab", k=5)) for _ in range(chars.randrange(9)))
            runs.append((run, repeated_bytes.shared_prefixes(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5)).tolist()))
        order, prefixes = repeated_bytes.merge_runs(runs)
        left = [iter(r[0]) for r in runs]
        merged = [next(left[i]) for i in order]
        assert merged == sorted(x for r in runs for x in r[0])
        assert prefixes == repeated_bytes.shared_prefixes(np.frombuffer(b"".join(merged), np.uint8).reshape(-1, 5)).tolist()


def test_near_duplicates_form_groups(docs, rows):
    found = {(r.doc_id, r.group_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    groups = {d: g for d, g, _ in found}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[3] == 3 and groups[4] == 4
    assert all(kept == (d == g) for d, g, kept in found)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sum(r.text == rows[0][1] for r in kept.collect()) == 1


def test_groups_of_a_family_equal_brute_force(spark, monkeypatch):
    """Edited copies of one text, some just too far from the others, in groups of several blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = np.random.default_rng(3)
    base = [f"word{i}" for i in range(120)]
    texts = []
    for _ in range(90):
        words = list(base)
        for at in rng.choice(120, rng.integers(1, 5), replace=False):
            words[at] = f"edit{rng.integers(10_000)}"
        texts.append(" ".join(words))
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similarity(texts[i], texts[j]) >= near_duplicates.SIMILARITY:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == dict(enumerate(group))


def test_shared_shingles_bound_the_similarity():
    """A pair is ruled out only if it is not similar, also for texts of more shingles than are kept."""
    long = [f"w{i}" for i in range(3000)]
    texts = [" ".join(long), " ".join(long[:2700]), " ".join(long[:1500]), " ".join(long[:100]), " ".join(long[:85]), "one two"]
    shared = near_duplicates.SharedShingles(near_duplicates.signed(texts)[1])
    i, j = (x.ravel() for x in np.indices((6, 6)))
    keep = dict(zip(zip(i.tolist(), j.tolist()), shared.enough(i, j).tolist()))
    assert {pair for pair, near in keep.items() if near and pair[0] < pair[1]} == {(0, 1), (3, 4)}


def test_alignment_equals_the_full_table():
    chars = random.Random(3)
    for _ in range(300):
        a = [chars.randrange(9) for _ in range(chars.randrange(30))]
        b = [x for x in a if chars.random() > 0.1] + [1] * chars.randrange(3)
        row = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b, 1):
                above = row[j]
                row[j] = before + 1 if x == y else max(row[j], row[j - 1])
                before = above
        assert near_duplicates.aligned(a, b, 99) == row[-1]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101)]
    found = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_benchmark_passages_are_found(spark, docs, rows):
    passage = rows[8][1]
    items = spark.createDataFrame([(1, passage), (2, None), (3, ""), (4, changed(passage, 41)), (5, prose(9, 30))], "item_id long, text string")
    found = {(r.doc_id, m.item_id) for r in decontamination.match_benchmark(docs, items, ["doc_id"]).collect() for m in r.matches}
    assert found == {(8, 1), (9, 1), (8, 4), (9, 4)}
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    near = spark.createDataFrame([(1, f"{prose(7, 50)} {changed(prose(8, 60), 50).upper()}! {prose(6, 50)}")], "doc_id long, text string")
    item = spark.createDataFrame([(7, prose(8, 60))], "item_id long, text string")
    assert [m.item_id for m in decontamination.match_benchmark(near, item, ["doc_id"]).first().matches] == [7]


def test_benchmark_copies_with_a_foreign_end_are_found():
    for seed in range(20):
        words = prose(seed, 200).split()
        copy = [*words[:-20], *(f"foreign{i}" for i in range(20))]
        assert decontamination.ItemIndex([(1, " ".join(words))]).matches(" ".join(copy)), seed


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = [*(centres[i % 40] + 0.15 * rng.standard_normal(16) for i in range(600)), *[centres[0]] * 5]
    made = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16)]
    found = {r.vec_id: r for r in vector_links.link_vectors(spark.createDataFrame(made + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(len(made))])
    assert (links <= true).all() and links.sum() >= 0.97 * true.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in odd)


def test_links_of_a_large_dense_group(spark, monkeypatch):
    """A third of the vectors are close but different, a third form small groups, and the rest are alone."""
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((701, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    group = np.r_[np.zeros(10_000, int), 1 + np.arange(10_000) % 700]
    vectors = np.r_[centres[group] + 0.04 * rng.standard_normal((20_000, 64)), rng.standard_normal((10_000, 64))]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = np.concatenate([(unit[at:at + 1000] @ unit.T >= 0.9).sum(axis=1) - 1 for at in range(0, len(unit), 1000)])
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.array(list(vectors))})
    monkeypatch.setattr(vector_links, "BLOCK", 3_000)
    found = vector_links.link_vectors(spark.createDataFrame(table)).orderBy("vec_id").toPandas()
    links = found["n_links"].to_numpy()
    assert (links <= true).all()
    for part in (slice(0, 10_000), slice(10_000, 20_000)):
        assert links[part].sum() >= 0.97 * true[part].sum()
    dense = found["component_id"][:10_000][true[:10_000] > 0]
    assert (dense == dense.min()).all()


def test_linked_blocks_take_no_memory_per_pair():
    vectors = pa.array(list(np.ones((12_000, 8)) + 0.01 * np.random.default_rng(7).standard_normal((12_000, 8))))
    nodes = [b"%05d" % (i % 6_000) for i in range(12_000)]
    rows = pa.table({"node": nodes, "home": np.arange(12_000) < 6_000, "vector": vectors, "copies": np.ones(12_000, int)})
    tracemalloc.start()
    found = vector_links.block_links(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 6_000 ** 2 * 8  # one index per pair
    assert set(found["other"].to_pylist()) == {b"00000"} and found["links"].to_numpy().sum() == 6_000 ** 2


def test_arc_archives_become_warc(spark, scratch_dir):
    payloads = [b"same", b"same", b"", b"other\r\n\r\nWARC/1.1\r\n"]
    members = []
    for version in ("1", "2"):
        about = f"{version} 0 test\nfields\n\n".encode()
        parts = [b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about]
        for number, payload in enumerate(payloads):
            block = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n" % (number + 10 * int(version)) + payload
            more = " 200 - - 0 a.arc" if version == "2" else ""
            parts.append(f"http://a.example/{number} 192.0.2.1 20200102030405 text/html{more} {len(block)}\n".encode() + block + b"\n")
        members.append((bytearray(b"".join(map(archives.gzip_member, parts))),))
    archives.write_members(spark.createDataFrame(members, "m binary").repartition(2), f"{scratch_dir}/arc")
    archives.convert_arc(spark, f"{scratch_dir}/arc", f"{scratch_dir}/warc", rank_header="X-Id")
    found = archives.read_warc(spark, f"{scratch_dir}/warc").collect()
    assert len(found) == 8 and {r.date for r in found} == {"2020-01-02T03:04:05Z"}
    assert sorted(bytes(r.payload) for r in found if r.record_type == "response") == sorted(set(payloads))
    ids = {r.record_id: r for r in found}
    for r in found:
        if r.record_type == "revisit":
            assert ids[r.refers_to].payload_digest == r.payload_digest and ids[r.refers_to].payload_bytes == r.payload_bytes
    same = next(r for r in found if r.record_type == "response" and r.payload == b"same")
    assert "X-Id: 21" in same.http_headers
    assert same.payload_digest == base64.b32encode(hashlib.sha1(b"same").digest()).decode()
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/warc/part-*").collect()
    assert all(gzip.decompress(bytes(f.content)).startswith(b"WARC/1.1") for f in files)


def test_pipeline_writes_tokens_in_the_order_of_the_mixture(spark, scratch_dir):
    ids = random.Random(3).choices(range(50), k=400)
    made = spark.createDataFrame([(i, prose(i, 1 + 40 * (n % 100 < i))) for n, i in enumerate(ids)], "doc_id long, text string")
    made.write.parquet(f"{scratch_dir}/mixture")
    found = corpus_pipeline.tokenized(spark, spark.read.parquet(f"{scratch_dir}/mixture"), scratch_dir)
    assert [r.doc_id for r in found.orderBy("start").collect()] == ids


def test_pipeline_keeps_columns_and_handles_empty_tables(spark, docs, scratch_dir):
    spark.createDataFrame([(1, prose(2, 40))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            made = stage(spark, table, scratch_dir)
            assert made.columns == table.columns, name
            table = made.checkpoint()
        last = corpus_pipeline.STAGES[-1][1](spark, table, scratch_dir)
        assert last.count() == table.count()


def test_pipeline_stages_keep_columns_named_like_their_own(spark, rows, scratch_dir):
    names = ["_score", "_text", "_language", "_b", "_s", "_block", "_size", "_text_key", "_taken", "a.b"]
    spark.createDataFrame([(1, prose(2, 40))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    made = spark.createDataFrame([(*r[:4], *names) for r in rows if r[0] is not None and r[1]], ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, made, scratch_dir).collect()
        assert kept and kept[0].__fields__ == made.columns and all(r[4:] == tuple(names) for r in kept)


def test_archives_of_any_name_and_with_spaces_in_their_headers(spark, scratch_dir):
    """A plain and a compressed file, as other tools name them."""
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n\n"
    first = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
    page = b"HTTP/1.1 200 OK\r\n\r\nsame"
    record = b"http://a.example/a page 192.0.2.1 20200102030405 text/html; charset=utf-8 %d\n" % len(page) + page + b"\n"
    with open(f"{scratch_dir}/IA-001.arc.gz", "wb") as packed, open(f"{scratch_dir}/IA-002.arc", "wb") as plain:
        packed.write(gzip.compress(first) + gzip.compress(record))
        plain.write(first + record)
    archives.convert_arc(spark, f"{scratch_dir}/*", f"{scratch_dir}/out/warc")
    found = {r.record_type: r for r in archives.read_warc(spark, f"{scratch_dir}/out/warc").collect()}
    assert found["response"].target_uri == "http://a.example/a page" and found["revisit"].refers_to == found["response"].record_id
