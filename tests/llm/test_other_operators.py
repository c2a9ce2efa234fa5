"""Pages, chats, vectors and SentencePiece: round trips, brute force and held-out pages."""

import base64
import hashlib
import json
import os

import numpy as np
from pyspark.sql import functions as F

from panelkit.llm import html_text, sentencepiece_codec, tool_calls, vector_search, warc


def test_archive_gives_records_back(spark, scratch):
    html = {1: "<p>a</p>", 2: "é\r\n\r\nb", 3: "<p>a</p>", 4: None, 5: "", 6: "<p>a</p>"}
    pages = spark.createDataFrame([(i, f"http://x/{i}", h, 0) for i, h in html.items()], "id long, url string, payload string, digest int")
    warc.write_archive(pages, f"{scratch}/archive")
    payloads = {i: (h or "").encode() for i, h in html.items()}
    records = warc.read_archive(spark, f"{scratch}/archive").withColumn("record", warc.record_bytes()).collect()
    assert {r.id: bytes(r.payload) for r in records} == payloads
    for r in records:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert len(body) - 4 == int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
    for r in warc.read_index(spark, f"{scratch}/archive").collect():
        last = max(i for i, p in payloads.items() if p == payloads[r.id])
        assert r.sha1 == base64.b32encode(hashlib.sha1(payloads[r.id]).digest()).decode()
        assert (r.bytes, r.type, r.refers_to) == (len(payloads[r.id]), "response" if last == r.id else "revisit", None if last == r.id else str(last))


def test_tool_calls(spark):
    # Chat turns made up for the test; the first result is logged before its call.
    rows = [
        (1, 0, "tool", "a", None, "42"),
        (1, 1, "assistant", "a", "add", '{"y": 2, "x": 1}'),
        (1, 2, "assistant", "b", "add", '{"x": "one", "z": 0}'),
        (1, 3, "tool", "c", None, "lost"),
        (1, 4, "user", None, None, None),
        (None, None, None, None, None, None),
        (2, 0, "assistant", "a", "add", "no json"),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, tool_call_id string, tool string, content string")
    number = {"type": "integer"}
    schemas = {"add": {"properties": {"x": number, "y": number}, "required": ["x", "y"], "additionalProperties": False}}
    found = tool_calls.link_tool_calls(messages, schemas).orderBy("conv_id", "after_turn", "step", "turn").collect()
    assert [(r.turn, r.kind) for r in found] == [(None, "message"), (1, "call"), (0, "result"), (2, "call"), (3, "orphan"), (4, "message"), (0, "call")]
    assert found[1].message == '{"arguments":{"x":1,"y":2},"role":"assistant","tool":"add","tool_call_id":"a"}'
    assert (found[1].answered, found[1].errors) == (True, [])
    assert (found[3].answered, sorted(found[3].errors)) == (False, ["missing y", "unknown z", "x is no integer"])
    assert found[6].errors == ["arguments are not a JSON object"] and json.loads(found[6].message)["content"] == "no json"


def test_vector_search_equals_full_comparison(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.integers(-9, 9, 6).astype(float).tolist()) for i in range(400)]
    odd = [(1000, None), (1001, []), (1002, [float("nan")] * 6), (1003, [None] * 6), (None, [1.0] * 6), (1004, [5.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    asked = table.where("vec_id % 20 = 0")
    # A query that is there twice is answered once.
    found = vector_search.top_k(table, asked.union(asked.where("vec_id < 50"))).collect()
    full = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows + [odd[-1]]}
    for q in range(0, 400, 20):
        want = sorted(((-float(full[q] @ v), i) for i, v in full.items() if i != q))[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert vector_search.top_k(table, table.where("false")).count() == 0
    assert vector_search.top_k(table.where("false"), asked).count() == 0


def test_sentencepiece_parity():
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    original = SentencePieceProcessor(model_proto=model)
    texts = ["", " ", "  two  blanks ", "\n\nlines\n", "日本語 \U0001f600 é́", "<s> a </s>", "tab\tand\r\n", "word " * 5000]
    codec = sentencepiece_codec.Codec(model, original=original)
    ids, same = codec.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == original.encode(texts)
    assert all(same) and codec.decode(ids) == texts


def test_whole_texts_are_encoded_in_batches_on_several_threads(spark, monkeypatch):
    """Every text reaches both libraries whole, null and empty ones too."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = ["two words", "", "two words", " a\nb "]
    seen = []

    class Watched:
        def __init__(self, inner):
            self.inner = inner

        def encode_batch_fast(self, batch, **options):
            seen.append(batch)
            return self.inner.encode_batch_fast(batch, **options)

    codec = sentencepiece_codec.Codec(model, original=SentencePieceProcessor(model_proto=model))
    assert isinstance(codec.tokenizer, Tokenizer) and os.environ["TOKENIZERS_PARALLELISM"] == "true"
    codec.tokenizer = Watched(codec.tokenizer)
    assert all(codec.encode(texts)[1])
    assert seen == [[codec.prepare(t) for t in texts]]

    monkeypatch.setattr(sentencepiece_codec, "BATCH_CHARACTERS", 10)
    assert [texts[part] for part in sentencepiece_codec._batches(texts)] == [texts[:2], texts[2:3], texts[3:]]
    docs = spark.createDataFrame([*enumerate(texts), (9, None)], "doc_id long, text string")
    found = sentencepiece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), verify=True).collect()
    assert {r.doc_id: r.decoded for r in found} == {**dict(enumerate(texts)), 9: ""}
    assert all(r.parity for r in found)


def test_page_text_on_unseen_pages(spark):
    pages = html_text.labelled_pages(100, seed=1234)
    table = spark.createDataFrame([(h, i) for i, (h, _) in enumerate(pages)] + [(None, -1), ("", -2)], "html string, id int")
    found = {r.id: r.text for r in html_text.extract_text(table).collect()}
    assert found[-1] == found[-2] == ""
    assert sum(found[i] == text for i, (_, text) in enumerate(pages)) >= 80
    assert html_text.extract_text(table.where(F.lit(False))).count() == 0


def test_formulas_count_and_open_drawings_end():
    """Text inside formulas is text; a drawing that is never closed does not swallow the page."""
    from panelkit.llm.html_blocks import leaf_blocks

    texts = lambda html: [b.text for b in leaf_blocks(html)]
    assert texts("<p>so <math><mi>x</mi><mo>+</mo><mi>y</mi></math> it is</p>") == ["so x+y it is"]
    assert texts("<p>a</p><svg><path d='M0'><p>b</p>") == ["a", "b"]
    assert texts("<p>a</p><svg><text>drawn</text></svg><p>b</p><script>if (a < b) <p>c</p>") == ["a", "b"]
