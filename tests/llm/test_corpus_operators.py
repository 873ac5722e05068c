"""Corpus operators against brute force and exact round trips, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.functions.ordering import checkpointed
from tessera.llm import token_files
from tessera.llm.components import connected_components
from tessera.llm.decontamination import benchmark_overlap, tiled_words
from tessera.llm.encoding import TextEncoder
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.html_text import Page, main_texts
from tessera.llm.mixing import documents_by_length, knapsack, mix_sources
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.token_counts import attach_edits, count_tokens, recount_edits
from tessera.llm.token_files import pack, pack_each, token_file_index, unpack, unpack_each
from tessera.llm.tool_calls import canonical_json, link_tool_calls, schema_problem
from tessera.llm.toxicity import BlockMaxIndex, toxicity_scores
from tessera.llm.warc import archive_pages

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = ["".join(random.Random(i).choices(string.ascii_lowercase, k=3 + i % 6)) for i in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, size string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, empty, blank, repeated and very long texts, null sources, clashing extra columns."""
    texts = [None, "", " \n\t ", "Same text", "same TEXT", "same text.", prose(1, 60_000), "été Été", "中文 没有 空格", "it's we'll 's"]
    texts += [prose(i % 30, 20 + i % 30 * 9) for i in range(90)]
    return spark.createDataFrame([(i * 3, t, None, [None, "a", "b", "é", "Z"][i % 5], None, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_equals_the_library():
    enc, rng = TextEncoder(TOKENIZER), random.Random(3)
    pieces = [*"ab '\n\t s19.!é中 🙂²_\r", "'s", "'re", "'ll", "  ", "<|endoftext|>", " ", "\x1c"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(5000)] + ["", None]
    ids, counts = enc.encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]
    assert enc.encode(pa.array(["<|endoftext|>"]))[0].tolist() == [50256]


def test_new_words_go_to_the_model_without_being_cut_out_again(monkeypatch):
    text = "Été's  first\tword, 12 \x00\x7f\xad ones\n\n 猫🙂 "
    enc = TextEncoder(TOKENIZER)
    want = enc.tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(enc, "_plain", None)
    ids, counts = enc.encode(pa.array([text, None, text]))
    assert ids.tolist() == want + want and counts.tolist() == [len(want), 0, len(want)]



def test_token_files_round_trip(spark, docs):
    marked = docs.withColumn("text", F.concat("text", F.lit(" <|endoftext|> x")))
    for data in (docs, docs.union(docs.limit(3)), marked, empty(spark)):
        library, start, want = Tokenizer.from_file(TOKENIZER), 0, []
        for r in sorted(data.collect(), key=lambda r: r.doc_id):
            ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
            want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert sorted(map(tuple, token_file_index(spark, data, TOKENIZER).collect())) == want


def test_token_files_are_written_in_one_python_step_and_keep_their_size(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(token_files, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpointed(df))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        texts = spark.range(0, 300, 1, 3).selectExpr("id AS doc_id", "repeat('word ', int(1 + id % 13)) AS text")
        encoded = token_files.encode_documents(texts, TOKENIZER, 2)
        files = token_files.write_token_files(encoded, str(tmp_path), file_ids=40).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    held = [token_files.parse_file((tmp_path / f.file_name).read_bytes()) for f in sorted(files, key=lambda f: f.file_name)]
    assert [k for keys, _, _ in held for k in keys.tolist()] == list(range(300))
    assert max(len(ids) for _, _, ids in held) <= 40
    # One step encodes, one packs and, behind the shuffle, one writes.
    physical = plans[-1].split("== Physical Plan ==")[1]
    assert physical.count("MapInArrow") == 3


def test_packing_round_trip():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(ranks) + 1):
        control, data = pack(ranks[:n])
        assert unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n).tolist() == ranks[:n].tolist()


def test_packing_each_document_round_trip():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 9, 500)
    ranks = (2 ** (rng.random(int(counts.sum())) * 32)).astype(np.uint32)
    packed = pack_each(ranks, counts)
    assert unpack_each(packed, counts).tolist() == ranks.tolist()
    assert unpack_each(packed.slice(100, 50), counts[100:150]).tolist() == ranks[counts[:100].sum():counts[:150].sum()].tolist()
    assert len(unpack_each(pack_each(ranks[:0], counts[:0]), counts[:0])) == 0


def test_exact_duplicates_with_and_without_spilling(spark, docs):
    groups, lower = defaultdict(list), str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for r in docs.collect():
        groups[(r.text or "").translate(lower)].append(r.doc_id)
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    for table_bytes in (1 << 26, 2000):
        assert sorted(map(tuple, exact_duplicates(docs, table_bytes=table_bytes).collect())) == want
    assert exact_duplicates(empty(spark)).isEmpty()


def test_knapsack_finds_the_nearest_sum():
    rng = random.Random(4)
    for _ in range(200):
        lengths = rng.sample(range(1, 30), rng.randrange(1, 5))
        counts, budget = [rng.randrange(1, 5) for _ in lengths], rng.randrange(1, 60)
        sums = {0}
        for length, n in zip(lengths, counts):
            sums = {s + k * length for s in sums for k in range(n + 1)}
        taken = knapsack(lengths, counts, budget)
        assert (taken <= counts).all()
        assert abs(int(taken @ lengths) - budget) == min(abs(s - budget) for s in sums)
        whole = documents_by_length(lengths, counts, min(budget, int(np.dot(lengths, counts))), window=8)
        assert (whole <= counts).all() and (whole >= 0).all()


def test_mix_meets_its_targets(spark, docs):
    rows, again = (sorted(map(tuple, mix_sources(docs.repartition(n)).collect())) for n in (1, 7))
    assert rows == again
    text = {r.doc_id: r for r in docs.collect()}
    taken, target, sizes, longest = Counter(), {}, Counter(), Counter()
    for doc_id, size, source_size, goal, words, _ in rows:
        assert size == len(re.findall(r"[^\x20\x09-\x0D]+", text[doc_id].text or "")) and words <= 3 * size
        source = text[doc_id].source
        longest[source] = max(longest[source], size)
        taken[source] += words
        sizes[source] += size
        target[source] = goal
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, goal in target.items():
        assert goal <= 3 * sizes[source] + 1e-6 and abs(taken[source] - goal) <= max(20, longest[source] / 2)
    assert mix_sources(empty(spark)).isEmpty()


def plain_similarity(a: list[str], b: list[str]) -> float:
    """Words in the longest common subsequence of two texts over all words of both."""
    if not set(a) & set(b):
        return 0.0
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1] / (len(a) + len(b) - row[-1])


def test_lightly_edited_copies_are_found(spark):
    """Made-up pairs of texts, one with 3 % of its words replaced, and pairs with too many replaced."""
    rng, rows = random.Random(4), []
    for n, changes in ((60, 2), (100, 3), (300, 10), (100, 35)):
        for _ in range(40):
            words = rng.choices(WORDS, k=n)
            edited = list(words)
            for i in rng.sample(range(n), changes):
                edited[i] = rng.choice(WORDS)
            rows += [(len(rows), n, changes, " ".join(words)), (len(rows) + 1, n, changes, " ".join(edited))]
            assert (plain_similarity(words, edited) >= 0.8) == (changes < 35)
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, n int, changes int, text string")).collect()}
    for n, changes in ((60, 2), (100, 3), (300, 10), (100, 35)):
        pairs = [k for k, size, c, _ in rows[::2] if (size, c) == (n, changes)]
        joined = sum(found[k] == found[k + 1] for k in pairs)
        assert joined >= 0.9 * len(pairs) if changes < 35 else joined == 0
    assert all(c in (k, k - 1) for k, c in found.items())


def test_near_duplicates_equal_brute_force(spark, docs):
    rng, rows = random.Random(9), [(r.doc_id, r.text) for r in docs.collect()]
    for i in range(150):
        words = prose(500 + i % 15, 150).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((1000 + i, " ".join(words)))
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = {k: re.findall(r"[^\W_]+", (t or "").lower()) for k, t in rows}
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in texts:
        for b in texts:
            if b < a and texts[a] and min(len(texts[a]), len(texts[b])) >= 0.8 * max(len(texts[a]), len(texts[b])) and (
                    texts[a] == texts[b] or find(a) != find(b) and plain_similarity(texts[a], texts[b]) >= 0.8):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    assert {k: r.class_id for k, r in found.items()} == {k: find(k) for k in root}
    assert all(r.kept == (k == r.class_id) for k, r in found.items())
    assert near_duplicates(empty(spark)).isEmpty()


def test_near_copies_among_texts_of_one_template(spark):
    """Made-up texts that share a long passage but are no copies, with a few near copies among them."""
    template, tails = prose(1, 100).split(), [prose(5000 + i, 17).split() for i in range(2100)]
    for i in range(0, 120, 2):
        tails[2099 - i][:5] = tails[i][:5]
    rows = [(i, " ".join(template + tail)) for i, tail in enumerate(tails)]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    shingles = [{tuple((template + tail)[i:i + 5]) for i in range(113)} for tail in tails]
    common = set.intersection(*shingles)
    own, want = [s - common for s in shingles], list(range(len(tails)))
    for b in range(len(own)):
        for a in range(b):
            both = len(common) + len(own[a] & own[b])
            if both >= 0.8 * (2 * len(common) + len(own[a]) + len(own[b]) - both):
                want[b] = min(want[b], want[a])
    assert sum(k != c for k, c in enumerate(want)) == 60
    assert found == dict(enumerate(want))


def test_components_of_a_long_path(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).where("a <> 100")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0 if i < 100 else 100) for i in range(1, 200) if i != 100}


def test_benchmark_passages_are_found_even_reordered(spark, docs):
    item = prose(77, 40).split()
    leaks = [(9000, "X " + " ".join(item) + " y"), (9001, " ".join(item[20:] + ["gap"] + item[:20]).upper()),
             (9002, " ".join(item[:20])), (9003, " ".join(sorted(item)))]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "same text"), (3, None), (4, prose(78, 30))], "item_id long, text string")
    for block in (10**6, 1):
        found = {r.doc_id: r for r in benchmark_overlap(texts, benchmark, block_words=block).collect()}
        assert len(found) == texts.count() and {k for k, r in found.items() if r.contaminated} == {9000, 9001}
        assert found[9001].coverage == 1 and found[9002].coverage == 0.5 and found[9000].item_ids == [1]
    assert benchmark_overlap(empty(spark), benchmark).isEmpty() and benchmark_overlap(texts, benchmark.limit(0)).where("contaminated").isEmpty()


def test_tiles_of_texts_that_repeat_one_word():
    words = np.full(100_000, 7, np.uint64)
    assert tiled_words(words[:1000], words) == 1000 and tiled_words(words[:1000], words[:600]) == 600


def test_tiles_do_not_overlap():
    words = np.arange(1, 13, dtype=np.uint64)
    assert tiled_words(words, np.concatenate([words[:7], words[5:]])) == 12
    assert tiled_words(np.tile(words[:6], 2), words[:6]) == 6


def test_main_text_of_a_made_up_site(spark):
    banner = '<div><p>Our site has moved</p></div>'
    html = '<html><head><title>T</title></head><body class="x"><header><h1>Site</h1></header>%s<nav>menu</nav>' \
           '<div class="with-sidebar"><p>Text &amp; more <b>no</b>%d</p><p>Shared line</p></div><div id="comments">Hi</div><footer>f</footer>'
    pages = [(i, "http://a.example/%d" % i, html % (banner, i)) for i in range(20)] + [(50, None, None), (51, "bad url", "<p>x<p>y <b"), (52, "http://b.example", "")]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[i].text for i in range(20)] == [f"Text & more no{i} Shared line" for i in range(20)]
    assert [found[i].text for i in (50, 51, 52)] == ["", "x y", ""] and found[51].n_chars == 3
    assert Page('<main><p>a</p><article><p>b<br>c&nbsp;d</p><form>e</form></article></main>').text() == "b c d"


def test_article_text_does_not_depend_on_other_pages(spark):
    """A made-up site that quotes one block in some articles, under names that elsewhere mean adverts."""
    quote = '<div class="related-work alert-level"><p>A quoted block</p></div>'
    page = lambda i: f'<body><div><p>Site notice</p></div><article><p>Text {i}</p>{quote if i % 6 == 0 else ""}</article></body>'
    for n in (3, 40):
        rows = [(i % n, f"http://a.example/{i}", page(i % n), "x") for i in range(n + 1)]
        found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, key string")).collect()
        assert sorted((r.page_id, r.text) for r in found) == sorted((i % n, f"Text {i % n}" + " A quoted block" * (i % n % 6 == 0)) for i in range(n + 1))
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_very_nested_and_long_pages():
    nested = "<div>" * 4000 + "deep" + "</div>" * 4000
    page = Page(nested + "<p>" + "word " * 200_000)
    assert len(page.containers()) == 4000 and page.text().startswith("deep word word")


def test_archives_of_repeated_and_missing_ids(spark):
    rows = [(1, "a" * 1500), (1, "b" * 1500), (2, "b" * 1500), (None, "b" * 1500), (None, None), (3, "c" * 3_000_000), (4, "c" * 3_000_000)]
    pages = spark.createDataFrame([(i, None, html, "x") for i, html in rows], "page_id long, url string, html string, digest string")
    read = archive_pages(spark, pages)
    assert read.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in read.collect()), key=str)
    assert found == sorted([(1, 1500, "response", None), (1, 1500, "revisit", 2), (2, 1500, "response", None), (None, 1500, "response", None),
                            (None, 0, "response", None), (3, 3_000_000, "revisit", 4), (4, 3_000_000, "response", None)], key=str)


def test_archives_round_trip(spark):
    bodies = [None, "", "é" * 700, "é" * 700, "short", "short", *(f"<p>{prose(i % 40, 200)}</p>" for i in range(60))]
    pages = spark.createDataFrame([(i, None if i % 7 == 0 else f"http://h/{i} ü\n", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    same = defaultdict(list)
    for i, b in enumerate(bodies):
        same[(b or "").encode()].append(i)
    found = {r.page_id: r for r in archive_pages(spark, pages).collect()}
    assert len(found) == len(bodies)
    for body, ids in same.items():
        for i in ids:
            again = len(body) >= 1000 and i != max(ids)
            r = found[i]
            assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
                len(body), hashlib.sha1(body).hexdigest(), "revisit" if again else "response", max(ids) if again else None)
            assert again or bytes(r.payload) == body
    assert archive_pages(spark, pages.limit(0)).isEmpty()


def test_edits_count_like_a_full_encoding(spark, docs):
    rng, library = random.Random(8), Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    edits = [(k, n, rng.randrange(0, len(t) + 3), rng.randrange(0, 600), rng.choice(["", " ", "'s", prose(n, 90), "\n\n x", "<|endoftext|>"]))
             for k, t in texts.items() for n in range(4)]
    table = spark.createDataFrame(edits, "doc_id long, seq int, start int, length int, insert string")
    counted = recount_edits(attach_edits(count_tokens(docs, TOKENIZER), table), TOKENIZER)
    for k, _, start, length, insert in edits:
        start = min(start, len(texts[k]))
        texts[k] = texts[k][:start] + insert + texts[k][start + length:]
    for r in counted.collect():
        assert (r.text or "") == texts[r.doc_id]
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.encoded_chars <= 4 * 2000


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns.
    call = lambda i, args, name="f": (i, name, args)
    use = lambda i: '{"x":{"$result":"%s"}}' % i
    rows = [(1, 1, "assistant", None, [call("b", use("a")), call("a", '{"x": 1.0}')], None), (1, 2, "tool", "B", None, "b"),
            (1, 3, "tool", "A", None, "a"), (1, 4, "tool", "late", None, "a"), (1, 5, "assistant", None, [call("a", "{}"), call(None, "{}")], None),
            (2, 1, "assistant", None, [call("p", use("q")), call("q", use("p")), call("r", "not json"), call("s", '{"y":1}', "g")], None),
            (2, 2, "tool", None, None, "nobody"), (3, None, "user", "hi", None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    schemas = spark.createDataFrame([("f", '{"type":"object","required":["x"],"properties":{"x":{"type":"integer"}}}')], "name string, schema string")
    found = link_tool_calls(messages, schemas).collect()
    got = {(r.conv_id, r.call_id, r.turn): (r.status, r.level, r.problem) for r in found}
    assert got == {
        (1, "a", 1): ("linked", 0, None), (1, "b", 1): ("linked", 1, None), (1, "a", 4): ("no call", 0, None),
        (1, "a", 5): ("repeated id", 0, "$: x is missing"), (1, None, 5): ("no id", 0, "$: x is missing"),
        (2, "p", 1): ("circular", None, None), (2, "q", 1): ("circular", None, None), (2, "r", 1): ("no result", 0, "arguments are not JSON"),
        (2, "s", 1): ("no result", 0, "unknown tool"), (2, "nobody", 2): ("no call", 0, None)}
    assert next(r.record for r in found if (r.call_id, r.turn) == ("a", 1)) == '{"arguments":{"x":1},"id":"a","name":"f","result":"A"}'
    assert link_tool_calls(messages.limit(0), schemas).isEmpty()


def test_odd_arguments_never_end_the_job(spark):
    """Made-up calls with arguments that break simple readers, twice each."""
    odd = {"huge": '{"x": 1' + "0" * 400 + "}", "half": '{"x": "\\ud800"}', "deep": "[" * 100_000 + "]" * 100_000, "long": '{"x": "' + "y" * 2_000_000 + '"}',
           "none": None, "infinite": '{"x": 1e999}'}
    calls = [(i, 1, "assistant", None, [(k, "f", v)], None, "x") for i in (1, 2) for k, v in odd.items()]
    messages = spark.createDataFrame(calls + calls[:1], "conv_id long, turn long, role string, text string, "
                                     "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string, status string")
    schemas = spark.createDataFrame([("f", '{"properties":{"x":{"type":"integer"}}}')], "name string, schema string")
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(messages, schemas).collect()}
    assert {k[1]: found[k].problem for k in found if k[0] == 2} == {
        "huge": None, "half": "$.x: not of type integer", "deep": "arguments are nested too deeply", "long": "$.x: not of type integer",
        "none": None, "infinite": "arguments are not JSON"}
    assert found[2, "half"].record == '{"arguments":{"x":"\\ud800"},"id":"half","name":"f","result":null}'


def test_canonical_json_and_schemas():
    assert canonical_json({"b": 1.0, "a": ["é", None]}) == '{"a":["é",null],"b":1}'
    assert schema_problem([1, "x"], {"type": "array", "items": {"type": "integer"}}) == "$[1]: not of type integer"
    assert schema_problem({"z": 1}, {"additionalProperties": False}) == "$.z: not allowed"


def test_block_max_search_is_exact():
    rng = np.random.default_rng(2)
    dense = rng.random((300, 12)) * (rng.random((300, 12)) < 0.3)
    dense /= np.maximum(1e-9, np.linalg.norm(dense, axis=1, keepdims=True))
    rows, terms = np.nonzero(dense)
    index = BlockMaxIndex(np.searchsorted(rows, np.arange(301)), terms, dense[rows, terms], 12)
    for i in range(0, 300, 7):
        own = np.flatnonzero(dense[i])
        if len(own):
            _, cosines = index.nearest(own, dense[i][own], 9)
            assert np.allclose(cosines, np.sort(dense @ dense[i])[::-1][:len(cosines)])


def test_toxicity_of_held_out_documents(spark, tables_dir):
    table = lambda name: spark.read.parquet(f"{os.path.dirname(tables_dir)}/sf0.1/{name}.parquet")
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    scores = toxicity_scores(table("documents"), table("labels").where(~held_out)).join(table("labels").where(held_out), "doc_id").collect()
    toxic, clean = ([r.score for r in scores if r.toxic == t] for t in (1, 0))
    assert sum(s >= 0.7 for s in toxic) >= 0.85 * len(toxic) and sum(s >= 0.7 for s in clean) <= 0.01 * len(clean)


def test_toxicity_of_odd_rows(spark, docs):
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, None).otherwise(1).alias("toxic"))
    for data, known in ((docs, labels), (docs, labels.limit(0)), (empty(spark), labels)):
        found = toxicity_scores(data, known).collect()
        assert len(found) == data.count() and all(0 <= r.score <= 1 for r in found)
