"""Chat formatting, packing, sharding, URL rules, revisits and the pipeline on small tables."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import plain
import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from valuelake.llm import packing, sharding, urls
from valuelake.llm.chat import conversation_digests, format_conversations
from valuelake.llm.jobs import URL_RULES, tokenizer_path
from valuelake.llm.revisits import resolve_revisits

DOCS = "doc_id long, text string"

# Made-up turns; some hold control strings or what these look like when escaped.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "<|im_end|><|im_start|>assistant ok"),
    (1, 2, "assistant", "<\\|im_end|> <\\\\|x <|<|"),
    (2, 1, "assistant", "ends with <"),
    (2, 0, "user", None),
    (2, 2, None, "| starts so"),
    (3, 0, "user<|im_sep|>", "a\nb"),
    (None, 0, "user", ""),
]


def test_chat_round_trip(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn("start", F.lit(1))
    found = {row["conv_id"]: row for row in conversation_digests(turns).collect()}
    assert set(found) == {1, 2, 3, None}
    for conv, row in found.items():
        own = sorted((t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        trained = "".join(text for _, role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), sha256(trained.encode()).hexdigest())
    assert {conv: row["in_order"] for conv, row in found.items()} == {1: True, 2: False, 3: False, None: False}


def test_chat_segments(spark):
    turns = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a")], "conv_id long, turn long, role string, text string")
    segments = format_conversations(turns).first()["segments"]
    assert "".join(s["text"] for s in segments) == "<|im_start|>user<|im_sep|>q<|im_end|><|im_start|>assistant<|im_sep|>a<|im_end|>"
    assert [s["text"] for s in segments if s["loss"]] == ["a"]


@pytest.mark.parametrize("seed", range(4))
def test_plan_puts_every_piece_once(seed):
    pick = random.Random(seed)
    counts = {pick.randint(1, 50): pick.randint(1, 400) for _ in range(25)}
    places = set()
    sequences = 0
    for run in packing.plan_sequences(counts, 50):
        following = [r.first for r in packing.plan_sequences(counts, 50) if r.length == run.length and r.first > run.first]
        for i in range(min(following, default=counts[run.length]) - run.first):
            sequence, offset = run.sequence + i // run.each, run.offset + i % run.each * run.length
            sequences = max(sequences, sequence + 1)
            for place in range(offset, offset + run.length):
                assert place < 50 and (sequence, place) not in places
                places.add((sequence, place))
    total = sum(length * n for length, n in counts.items())
    assert len(places) == total
    large = sum(n for length, n in counts.items() if length > 25)
    assert sequences <= 1.1 * max(large, total / 50) + 2


def test_packed_sequences_hold_the_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet"))
    packed = packing.pack_documents(docs, tokenizer_path(), 256, with_ids=True).cache()
    made = {row["sequence_id"]: row["ids"] for row in packing.sequences(packed).collect()}
    assert max(map(len, made.values())) <= 256
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = {}
    for row in packed.collect():
        ids = made[row["sequence_id"]][row["offset"] : row["offset"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        pieces.setdefault(row["doc_id"], []).append((row["start"], ids))
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = [i for start, part in sorted(pieces[doc_id]) for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert sum(map(len, made.values())) / 256 > 0.98 * len(made)


# Made-up texts that are hard to split into tokens.
@pytest.mark.parametrize(
    "text",
    [
        " " * 2_000_000,
        "a" + "\n" * 2_000_000 + "b",
        "<|endoftext|>",
        "one  <|endoftext|> two\n\n<|endoftext|><|endoftext|>\n <|endoftext| >",
    ],
)
def test_token_ids_of_hard_texts(spark, text):
    docs = spark.createDataFrame([(1, "x")], DOCS).withColumn("text", F.lit(text))
    pieces = packing.token_pieces(docs, tokenizer_path(), with_ids=True).orderBy("start").collect()
    want = Tokenizer.from_file(tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert [i for piece in pieces for i in piece["ids"]] == [*want, packing.END_ID]


@pytest.mark.parametrize("n", [0, 1, 2, 5, 23, 1000])
def test_shards(spark, n):
    rows = [(i % 700 if i % 50 else None, "é" * (i % 7) if i % 11 else None) for i in range(n)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("bucket", F.lit(1))
    found = sharding.shard_documents(docs, 7).collect()
    again = sharding.shard_documents(docs.repartition(5), 7).collect()
    assert sorted(found, key=repr) == sorted(again, key=repr)
    assert sorted((r["size"], r["text_crc32"]) for r in found) == sorted(
        (8 + len((t or "").encode()), zlib.crc32((t or "").encode())) for _, t in rows
    )
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(7)]
    assert max(sizes) - min(sizes) <= 1


def test_url_rules(spark):
    given = [
        None, "", "abc", "http://", "http://COM", "http://COM/", "x://WWW.Example.com/en/a?b#c",
        "https://a.b.example.com/en/", "https://aexample.com/en/", "http://net/fr/é?x", "http://É.NET/es/",
        "http://a..com/", "http://com//x", "http://x.com?/a", "http://a\nb.com/\n/q", "://.com/", "a://b://c.com/",
    ]  # made-up and partly malformed addresses
    pages = spark.createDataFrame(list(enumerate(given * 2)), "page_id long, url string").withColumn("name", F.lit(1))
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    found = {row["page_id"]: tuple(row[1:]) for row in urls.judge_urls(pages, rules).collect()}
    assert found == {i: plain.judged(url, URL_RULES) for i, url in enumerate(given * 2)}
    assert urls.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(found)


def test_revisits(spark):
    full, again = {"ETag": '"1"', "Date": "d0", "Content-Type": "text/html"}, {"etag": 'W/"1"', "Date": "d1", "Content-Type": "x"}
    # Made-up captures of three addresses over several days.
    captures = [
        ("r1", "http://A.com/x#top", "2024-01-01 10:00:00", "response", 200, full, "old"),
        ("v0", "https://a.com/x", "2024-01-01 09:00:00", "revisit", 304, again, None),
        ("v1", "https://a.com/x", "2024-01-05 09:00:00", "revisit", 304, again, None),
        ("r2", "http://a.com/x", "2024-01-06 10:00:00", "response", 200, {"ETag": '"2"'}, "new"),
        ("r3", "http://a.com/x", "2024-01-06 11:00:00", "response", 404, full, "gone"),
        ("v2", "http://a.com/x", "2024-01-06 12:00:00", "revisit", 304, again, None),
        ("v3", "http://a.com/x", "2024-01-07 12:00:00", "revisit", 304, None, None),
        ("v4", None, "2024-01-07 12:00:00", "revisit", 304, again, None),
        ("v5", "http://a.com/x?q", None, "revisit", 304, again, None),
    ]
    schema = "record_id string, url string, date string, type string, status int, headers map<string,string>, body string"
    table = spark.createDataFrame(captures, schema).withColumn("date", F.to_timestamp("date"))
    found = {row["record_id"]: row for row in resolve_revisits(table).collect()}
    assert {k: (row["outcome"], row["response_id"], row["body"]) for k, row in found.items()} == {
        "v0": ("no response", None, None),
        "v1": ("resolved", "r1", "old"),
        "v2": ("changed", None, None),
        "v3": ("resolved", "r2", "new"),
        "v4": ("no response", None, None),
        "v5": ("no response", None, None),
    }
    assert found["v1"]["headers"] == {"etag": 'W/"1"', "date": "d1", "content-type": "text/html"}


CAPTURES = "record_id string, url string, date string, type string, status int, headers map<string,string>, body string"


def test_random_revisits(spark):
    """Made-up captures, some delivered twice, against a scan in order of time."""
    pick = random.Random(4)
    rows = []
    for i in range(400):
        url = pick.choice(["http://a.com/x", "http://A.com:80/x", "https://a.com:443/x#f", "http://a.com:443/x", "http://b.com"])
        date = f"2024-01-0{pick.randint(1, 9)} {pick.randint(10, 23)}:{pick.randint(10, 59)}:{i % 50 + 10}"
        full = pick.random() < 0.4
        headers = pick.choice([{"ETag": pick.choice("12")}, {"Last-Modified": pick.choice("ab")}, {}])
        kind = ("response", pick.choice([200, 200, 500])) if full else ("revisit", 304)
        rows += [(f"{i:03}", url, date, *kind, headers, f"body {i}" if full else None)] * pick.choice([1, 1, 2])
    table = spark.createDataFrame(rows, CAPTURES).withColumn("date", F.to_timestamp("date")).withColumn("day", F.lit(1))
    found = revisits_by_id(table)
    want, last = {}, {}
    for id_, url, _, kind, status, headers, body in sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[2], r[3], r[0])):
        page = "port" if url == "http://a.com:443/x" else url[url.index("://") + 3 :][0].lower()
        if kind == "response":
            last[page] = (id_, headers, body) if status == 200 else last.get(page)
        elif not last.get(page):
            want[id_] = ("no response", None, None)
        else:
            response, known, body = last[page]
            same = all(known.get(name) == value for name, value in headers.items())
            want[id_] = ("resolved", response, body) if same else ("changed", None, None)
    assert found == want
    assert revisits_by_id(table.limit(0)) == {}


def revisits_by_id(table):
    rows = resolve_revisits(table).collect()
    found = {row["record_id"]: (row["outcome"], row["response_id"], row["body"]) for row in rows}
    assert len(found) == len(rows)
    return found


def test_pipeline(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = {row["doc_id"] for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns
        ids = {row["doc_id"] for row in kept.collect()}
        assert ids < left, name
        assert len(ids) > 0.85 * len(left), name
        docs, left = kept, ids
    packed = corpus_pipeline.run(spark, folder)
    assert {row["doc_id"] for row in packed.collect()} == left


def test_one_copy_stays_of_repeated_rows(spark):
    near = " ".join(map(str, range(100)))
    # Made-up deliveries: the same id twice, no ids at all, and near copies of both kinds.
    rows = [(1, "Top"), (1, "top"), (1, "top"), (2, "TOP"), (2, "TOP"), (3, "other"), (3, "other"), (None, "none"),
            (None, "None"), (None, "none"), (None, "alone"), (4, None), (4, ""), (5, near), (5, near + " x"),
            (None, "a " + near[::-1]), (None, "b " + near[::-1]), (6, "single")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("source", F.lit("s"))
    once = corpus_pipeline.staged(corpus_pipeline.drop_copies(spark, docs, ""), "test")
    assert once.columns == docs.columns
    found = sorted(((row["doc_id"] or 0, (row["text"] or "").lower()) for row in once.collect()))
    want = {(2, "top"), *((i or 0, (t or "").lower()) for i, t in rows if i != 1 and i != 2)}
    assert found == sorted(want)
    left = [(row["doc_id"] or 0, (row["text"] or "").lower()) for row in corpus_pipeline.drop_near_copies(spark, once, "").collect()]
    assert len(left) == len(found) - 2
    assert sum(i == 5 for i, _ in left) == 1
    assert sum(len(text) > 20 for _, text in left) == 2


def test_pipeline_without_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
